"""Readers and writers for Parquet tables, TSV files and incrementally loaded tables."""
