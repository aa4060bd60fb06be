"""Column expressions: casts, keys, durations, calendar parts, names."""
