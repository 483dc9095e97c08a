"""Column expressions: exact rounding, bands, calendar attributes and name keys."""
