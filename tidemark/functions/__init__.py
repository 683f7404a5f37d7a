"""Column expressions: strict backup dates, line and typed-row fingerprints, caret packing."""
