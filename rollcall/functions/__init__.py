"""Column expressions: text, numbers, dates and times."""
