"""Readers: the raw export, typed records, headerless flight lines and
catalog tables."""

from tarmac.sources.lines import flight_line_rejects, parse_flight_lines, read_flight_lines, read_lines
from tarmac.sources.raw import read_raw_export, select_flight_columns
from tarmac.sources.records import read_clean_csv, read_records, register_external_table, register_view

__all__ = [
    "flight_line_rejects",
    "parse_flight_lines",
    "read_clean_csv",
    "read_flight_lines",
    "read_lines",
    "read_raw_export",
    "read_records",
    "register_external_table",
    "register_view",
    "select_flight_columns",
]
