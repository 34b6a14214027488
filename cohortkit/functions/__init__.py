"""Column expressions: bands, intervals, readable labels, number text, JSON documents."""
