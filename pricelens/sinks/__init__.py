"""Sinks: one-file CSV reports, line folders and Parquet tables."""

from pricelens.sinks.delimited import CSV_OPTIONS, read_delimited, write_delimited, write_lines
from pricelens.sinks.files import shared_dir
from pricelens.sinks.tables import write_table

__all__ = ["CSV_OPTIONS", "read_delimited", "shared_dir", "write_delimited", "write_lines", "write_table"]
