"""Readers and writers: declared-schema table scans, CSV manifests and submission files."""

from keelson.sources.tables import read_table, read_passengers, read_csv_table, table_path

__all__ = [
    "read_table",
    "read_passengers",
    "read_csv_table",
    "table_path",
]
