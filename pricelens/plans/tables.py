"""Keeping current tables: the latest content of every ad file, and the
corrected daily quote table.

A merge only rewrites the partitions its new deliveries touch (see
``pricelens.sinks.merge``): buckets of ad files, and months of quotes, so that a
new day of quotes for all tickers leaves earlier months alone.  Merging deliveries
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import latest_delivery
from pricelens.plans.stocks import QUOTE_COLUMNS, latest_quotes
from pricelens.plans.validation import valid_quotes
from pricelens.sinks.merge import merge_into_table, read_merged

AD_FILE_COLUMNS = ("file", "line_no", "value", "landed_at", "source")


def update_latest_delivery_table(
    lines: DataFrame, table_path: str, num_buckets: int = 256
) -> None:
    """Merge newly landed ad lines into the table of each file's current
    content: a later delivery replaces all lines of the file, identical
    copies collapse, and an older or repeated delivery changes nothing.

    ``num_buckets`` is fixed when the table is made; another number later is
    refused.  Choose it so that a bucket holds a few hundred megabytes."""
    bucket = F.pmod(F.xxhash64("file"), F.lit(num_buckets))
    merge_into_table(
        lines.select(*AD_FILE_COLUMNS), table_path, bucket, f"file-{num_buckets}", latest_delivery
    )


def upsert_quotes(quotes: DataFrame, table_path: str) -> None:
    """Merge typed quote rows (as ``valid_quotes`` gives them) into the
    quote table keyed by ticker and trade date; per key the row delivered
    last wins (greatest ``landed_at``, then ``line_no``)."""
    rows = quotes.select(*QUOTE_COLUMNS, "file", "line_no", "landed_at")
    month = F.date_format("trade_date", "yyyy-MM")
    merge_into_table(rows, table_path, month, "month", latest_quotes)


def upsert_quote_lines(lines: DataFrame, table_path: str) -> None:
    """Validate raw quote lines and merge the valid ones into the quote table."""
    upsert_quotes(valid_quotes(lines), table_path)


def read_quote_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The quote table with its published columns."""
    return read_merged(spark, table_path).select(*QUOTE_COLUMNS, "landed_at")


def read_latest_delivery_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path).select(*AD_FILE_COLUMNS)
