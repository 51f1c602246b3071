"""Column expressions: seeded draws, exact money rounding and labels."""
