"""Column expressions: calendar parts, holidays and guarded statistics."""
