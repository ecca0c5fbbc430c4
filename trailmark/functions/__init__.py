"""Column expressions for UTC time, geometry, parsing of loosely typed strings, and hashing."""
