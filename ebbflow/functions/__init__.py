"""Column expressions: text normalization, time parsing, period formats and JSON encoding."""
