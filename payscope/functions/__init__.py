"""Column expressions for parsing text, numbers, money, timestamps, CSV and JSON."""
