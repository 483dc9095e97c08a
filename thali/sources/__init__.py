"""Readers and writers of the order star."""
