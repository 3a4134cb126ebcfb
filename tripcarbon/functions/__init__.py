"""Column expressions: wall-clock time, calendar labels, casts and validation rules."""
