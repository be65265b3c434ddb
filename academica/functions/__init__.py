"""Column expressions: the letter-grade rule, score parsing and audit text."""
