"""Jobs over short two-field lists (``make,price`` or ``month,mean``).

The lists are small, but there are many; each job runs over all lists at
once, keyed by ``list_id`` where the answer is per list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelens.functions import as_column, field, finite_decimal, require
from pricelens.operators import count_by_value, frequency_lines, mean_by_key
from pricelens.plans.validation import field_sql, finite_decimal_sql


def value_tokens(lines: DataFrame, index: int = 1, name: str = "token", keep: tuple = ()) -> DataFrame:
    """Field ``index`` of each line as text (compared as text, so ``4200``
    and ``4200.0`` differ); a line without it fails the job."""
    line = as_column("value")
    return lines.select(*keep, require(field(line, index), line, f"no field {index}").alias(name))


def token_frequency(lines: DataFrame, index: int = 1) -> DataFrame:
    """``'token:count'`` lines over field ``index`` of all lines together."""
    return frequency_lines(value_tokens(lines, index), "token", ":")


def pair_price_frequency_by_list(lines: DataFrame, index: int = 1) -> DataFrame:
    """Per list and distinct field-``index`` text, its number of lines."""
    return count_by_value(value_tokens(lines, index, keep=("list_id",)), ["list_id", "token"])


def pair_mean_by_key(lines: DataFrame) -> DataFrame:
    """Mean of the numeric field 1 per exact field 0 over ``make,price``
    lines; unreadable measures are skipped."""
    pairs = lines.select(
        field("value", 0).alias("car"), finite_decimal(field("value", 1)).alias("price")
    )
    return mean_by_key(pairs, "car", "price", "avg_price")



# ---- reference SQL (DuckDB dialect) for tests --------------------------------

_TOKEN = field_sql("value", 1)

PAIR_PRICE_FREQUENCY_BY_LIST_SQL = (
    f"SELECT list_id, {_TOKEN} AS token, count(*) AS n FROM pair_lines "
    "WHERE kind = 'make_price' GROUP BY ALL"
)
CAR_PRICE_FREQUENCY_SQL = (
    f"SELECT concat({_TOKEN}, ':', count(*)) AS value FROM pair_lines "
    f"WHERE kind = 'make_price' GROUP BY {_TOKEN}"
)
STOCK_VALUE_FREQUENCY_SQL = (
    f"SELECT concat({_TOKEN}, ':', count(*)) AS value FROM pair_lines "
    f"WHERE kind = 'month_mean' GROUP BY {_TOKEN}"
)
MEAN_BY_KEY_SQL = (
    f"SELECT {field_sql('value', 0)} AS car, avg({finite_decimal_sql(_TOKEN)}) AS avg_price "
    "FROM pair_lines WHERE kind = 'make_price' GROUP BY 1"
)
PARSE_KEY_VALUE_SQL = (
    f"SELECT {field_sql('value', 0)} AS car, TRY_CAST(trim({_TOKEN}) AS DOUBLE) AS price "
    "FROM pair_lines WHERE kind = 'make_price'"
)
KEEP_PRICE_AT_MOST_SQL = (
    "SELECT value FROM pair_lines WHERE kind = 'make_price' "
    f"AND TRY_CAST(trim({_TOKEN}) AS DOUBLE) <> 0 AND TRY_CAST(trim({_TOKEN}) AS DOUBLE) <= 10000.0"
)
FROM_VALUES_SQL = "SELECT value FROM pair_lines"
