"""Parquet, CSV and streaming readers for the library's tables."""
