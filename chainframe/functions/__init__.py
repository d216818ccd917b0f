"""Column functions: log decoding, exact amounts, time buckets and keys."""
