"""Column expressions: frame decoding, addresses, timestamps, counter rules."""
