"""Column-level helpers: strict casts, decoders, keys and CSV text."""
