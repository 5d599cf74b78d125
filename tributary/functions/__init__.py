"""Column expressions: JSON, text, time and money. All run inside Spark's generated code."""
