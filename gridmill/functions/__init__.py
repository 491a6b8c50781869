"""Column-level functions: name parsing and CSV splitting."""
