"""Column expressions: payload decoding, time bucketing, JSON text and device folding."""
