"""Keyed aggregates.  Each is one partial + final hash aggregate, so a hot
key is combined map-side before the shuffle and never lands whole in one
task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.projections import pair_text


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def mean_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    name: str = "avg_price",
) -> DataFrame:
    """Unweighted mean of ``value`` per key; NULL values are skipped, NaN
    makes the mean NaN, duplicates and zeros count."""
    return df.groupBy(*_keys(key)).agg(F.avg(value).alias(name))


def count_by_value(df: DataFrame, column: str | Sequence[str], name: str = "n") -> DataFrame:
    """Number of rows per distinct value; NULL forms a group of its own."""
    return df.groupBy(*_keys(column)).agg(F.count(F.lit(1)).alias(name))


def frequency_lines(df: DataFrame, column: str, sep: str = ":", name: str = "value") -> DataFrame:
    """``'token:count'`` text lines, one per distinct value of ``column``."""
    counts = count_by_value(df, column, "n")
    return counts.select(pair_text(column, "n", sep).alias(name))
