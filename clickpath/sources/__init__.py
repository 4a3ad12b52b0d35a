"""Readers that turn stored click data into the five-column event schema."""

from clickpath.sources.csv import CSV_OPTIONS, parse_csv_lines, read_events_csv
from clickpath.sources.tables import read_event_stream, read_shop_events, read_table

__all__ = [
    "CSV_OPTIONS",
    "parse_csv_lines",
    "read_event_stream",
    "read_events_csv",
    "read_shop_events",
    "read_table",
]
