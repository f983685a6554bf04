"""Sources and sinks: Parquet tables, headed CSV, plain text and save modes."""

from tabletext.sources.csv import read_csv_text, write_csv_text
from tabletext.sources.tables import read_table, read_table_stream
from tabletext.sources.text import read_lines, read_written_lines, write_lines

__all__ = [
    "read_csv_text",
    "read_lines",
    "read_table",
    "read_table_stream",
    "read_written_lines",
    "write_csv_text",
    "write_lines",
]
