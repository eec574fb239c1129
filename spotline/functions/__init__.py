"""Column expressions: hour parsing, week labels, name folding, CSV value checks."""
