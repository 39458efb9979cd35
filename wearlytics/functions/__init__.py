"""Column expressions: date and time parsing, labels and measures."""
