"""Column expressions: text parsing and small numeric helpers."""
