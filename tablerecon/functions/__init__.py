"""Column expressions: equality, canonical strings, SQL literals, hashes and key ranges."""
