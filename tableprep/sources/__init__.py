"""Readers and writers: declared-schema tables, staged copies and CSV exchange files."""

from tableprep.sources.csv import read_csv, write_csv
from tableprep.sources.tables import (
    path_exists, read_table, read_written, register_view, stage_copy, table_path, write_table,
)

__all__ = [
    "path_exists", "read_csv", "read_table", "read_written", "register_view", "stage_copy", "table_path",
    "write_csv", "write_table",
]
