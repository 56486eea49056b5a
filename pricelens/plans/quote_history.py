"""Every version of each daily quote, with the time span in which it was the known one.

The kept table has one row per ticker, date and landing time: the quote that won among
the lines landed then.  Spans follow from these rows when they are read, so files may
be merged in any order and again without harm.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import QUOTE_HEADER
from pricelens.operators import latest_per_key
from pricelens.plans.stocks import QUOTE_COLUMNS
from pricelens.plans.validation import QUOTE_CLASSIFIED_SQL, valid_quotes
from pricelens.sinks.merge import merge_into_table, read_merged

_KEY = ["ticker", "trade_date"]
_VALUES = [c for c in QUOTE_COLUMNS if c not in _KEY]


def landed_versions(quotes: DataFrame) -> DataFrame:
    """Typed quote rows that were the known ones when they landed: per ticker, date and
    ``landed_at`` the row with the greatest ``line_no``, then ``file``."""
    return latest_per_key(quotes, [*_KEY, "landed_at"], ["line_no", "file"])


def history_of(versions: DataFrame) -> DataFrame:
    """One row per unbroken span in which a quote's numbers stayed equal: the quote,
    ``known_from`` and ``known_to`` (null while it is still known)."""
    times = Window.partitionBy(*_KEY).orderBy("landed_at")
    values = F.struct(*_VALUES)
    before = F.lag(values).over(times)
    changes = versions.withColumn("new", before.isNull() | (values != before)).where("new")
    return changes.select(*QUOTE_COLUMNS, F.col("landed_at").alias("known_from"), F.lead("landed_at").over(times).alias("known_to"))


def quote_history(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """The history computed from all quote lines at once."""
    return history_of(landed_versions(valid_quotes(lines, header)))


def quotes_known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """All quotes as they were known at ``moment``; what landed at that very time counts."""
    at = F.lit(moment).cast("timestamp_ntz")
    known = history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    return known.select(*QUOTE_COLUMNS)


def update_quote_history(lines: DataFrame, table_path: str, header: str = QUOTE_HEADER) -> None:
    """Merge newly landed quote lines into the kept table; merging them again changes nothing."""
    rows = landed_versions(valid_quotes(lines, header)).select(*QUOTE_COLUMNS, "file", "line_no", "landed_at")
    merge_into_table(rows, table_path, F.date_format("trade_date", "yyyy-MM"), "month", landed_versions)


def read_quote_history(spark: SparkSession, table_path: str) -> DataFrame:
    return history_of(read_merged(spark, table_path))


# ---- reference SQL (DuckDB dialect) for tests --------------------------------

QUOTE_HISTORY_SQL = f"""
WITH {QUOTE_CLASSIFIED_SQL},
versions AS (
    SELECT * FROM quote_classified WHERE reason = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date, landed_at ORDER BY line_no DESC, file DESC) = 1
),
changes AS (
    SELECT *, (open, high, low, close, adj_close, volume) AS quote FROM versions
    QUALIFY quote IS DISTINCT FROM lag(quote) OVER (PARTITION BY ticker, trade_date ORDER BY landed_at)
)
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, landed_at AS known_from,
       lead(landed_at) OVER (PARTITION BY ticker, trade_date ORDER BY landed_at) AS known_to
FROM changes
"""
