"""Readers and writers at the edges of the jobs: Parquet tables, CSV extracts and versioned tables."""
