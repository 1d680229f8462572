"""End-to-end jobs: each reads landed tables, runs one analysis and returns (or writes) its table."""
