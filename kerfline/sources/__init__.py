"""Readers for Parquet tables, date-partitioned logs and message topics."""
