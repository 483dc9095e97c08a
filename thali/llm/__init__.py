"""Preparing text documents for language-model training: encoding, packing, filtering and near-duplicate search."""
