"""Column expressions: exact arithmetic, date labels, report text, JSON values and XML."""
