"""Readers and writers for shop data and results: Parquet, CSV, raw exports and keyed tables."""
