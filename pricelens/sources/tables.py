"""Landed-line tables, read with explicit schemas (no inference).

Each table holds raw text lines exactly as they landed, with their lineage:

* ``ad_lines``    — car advertisement files: file, line_no, value, landed_at, source
* ``quote_lines`` — daily stock quote files: file, line_no, value, landed_at
* ``pair_lines``  — short two-field lists: list_id, kind, line_no, value
* ``quote_resends`` — quote files sent again: same columns as ``quote_lines``

``trading_days`` is the exchange calendar: day, is_open.

A ``(file, line_no, landed_at)`` triple identifies one line of one delivery;
whole rows can repeat when a delivery is listed twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

AD_LINES_SCHEMA = (
    "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ, source STRING"
)
QUOTE_LINES_SCHEMA = "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ"
PAIR_LINES_SCHEMA = "list_id BIGINT, kind STRING, line_no BIGINT, value STRING"

SCHEMAS = {
    "ad_lines": AD_LINES_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
    "pair_lines": PAIR_LINES_SCHEMA,
    "quote_resends": QUOTE_LINES_SCHEMA,
    "trading_days": "day DATE, is_open BOOLEAN",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_ad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_lines")


def read_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_lines")


def read_pair_lines(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    """``pair_lines``, optionally only the lists of one kind
    (``make_price`` or ``month_mean``); the kind filter reaches the scan."""
    pairs = read_table(spark, tables_dir, "pair_lines")
    return pairs if kind is None else pairs.where(pairs.kind == kind)
