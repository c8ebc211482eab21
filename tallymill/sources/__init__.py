"""Readers and writers for text folders, small files, Parquet tables and versioned tables."""
