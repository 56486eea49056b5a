"""Sources: text files, in-memory lists and the landed-line tables."""

from pricelens.sources.tables import (
    AD_LINES_SCHEMA,
    PAIR_LINES_SCHEMA,
    QUOTE_LINES_SCHEMA,
    read_ad_lines,
    read_pair_lines,
    read_quote_lines,
    read_table,
    table_path,
)
from pricelens.sources.text import LINES_SCHEMA, from_lists, from_values, read_lines

__all__ = [
    "AD_LINES_SCHEMA",
    "LINES_SCHEMA",
    "PAIR_LINES_SCHEMA",
    "QUOTE_LINES_SCHEMA",
    "from_lists",
    "from_values",
    "read_ad_lines",
    "read_lines",
    "read_pair_lines",
    "read_quote_lines",
    "read_table",
    "table_path",
]
