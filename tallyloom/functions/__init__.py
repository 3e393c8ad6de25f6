"""Column expressions: numbers, text, arrays, dates, strict JSON and p-values."""
