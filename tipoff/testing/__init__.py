"""Helpers for checking a Spark result against a DuckDB restatement of it."""
