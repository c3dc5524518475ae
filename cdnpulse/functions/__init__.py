"""Column expressions: the log grammar, time labels, IP arithmetic, JSON."""
