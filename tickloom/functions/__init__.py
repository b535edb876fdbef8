"""Column expressions for time, numbers, indicators, the wire format and report text, using only Spark built-ins."""
