"""Readers for the star schema: Parquet or CSV folders with declared schemas."""

from retailpulse.sources.csv import DEFAULT_NULL_TOKENS, csv_scan
from retailpulse.sources.star import MissingTableError, load_star, read_table, star_row_counts

__all__ = [
    "DEFAULT_NULL_TOKENS",
    "MissingTableError",
    "csv_scan",
    "load_star",
    "read_table",
    "star_row_counts",
]
