"""Column expressions: text parsing, wall-clock arithmetic, expiry labels and dated file names."""
