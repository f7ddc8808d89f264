"""Readers and writers: Parquet tables, text lines, CSV files and key/value reports."""

from plinth.sources.csv import (
    read_csv_typed,
    scan_csv_inferred,
    scan_csv_strings,
    serialize_record,
    sink_csv,
    sink_csv_by_segment,
)
from plinth.sources.tables import cleaned_lines, count_report_lines, listing_lines, listing_records, read_table
from plinth.sources.text import parse_keyed_counts, scan_keyed_counts, scan_text_lines, sink_key_value_text

__all__ = [
    "cleaned_lines", "count_report_lines", "listing_lines", "listing_records",
    "parse_keyed_counts", "read_csv_typed", "read_table", "scan_csv_inferred", "scan_csv_strings",
    "scan_keyed_counts", "scan_text_lines", "serialize_record", "sink_csv", "sink_csv_by_segment",
    "sink_key_value_text",
]
