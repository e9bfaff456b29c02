"""Column expressions: parsing, geometry, time arithmetic and score ordering."""
