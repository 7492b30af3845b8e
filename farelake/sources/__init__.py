"""Storage I/O for the landing zone, catalog tables and scratch space."""
