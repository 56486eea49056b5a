"""Validation of raw ad and quote lines into typed columns plus a reason.

Every line gets exactly one reason, the first that applies, so the typed
table and the quarantine of a job always partition its data lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import (
    CAR_HEADER,
    QUOTE_HEADER,
    field,
    finite_decimal,
    int64,
    is_blank,
    iso_date,
    split_fields,
    ticker_of_file,
)
from pricelens.operators.once import compute_once

# Reasons given to ad lines, in the order they are tested.
AD_REASONS = ("blank", "header", "no_price", "bad_price", "ok")
# Reasons given to quote lines, in the order they are tested.
QUOTE_REASONS = ("blank", "header", "field_count", "bad_date", "bad_number", "ok")
# Names of the seven comma-separated fields of a daily quote line.
QUOTE_FIELDS = ("trade_date", "open", "high", "low", "close", "adj_close", "volume")


def classify_ad_lines(
    lines: DataFrame, header: str = CAR_HEADER, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``car``, ``price_text``, ``price`` and ``reason`` to ad lines.

    ``car`` is field 0 as it is, ``price_text`` field 1 as it is (NULL when
    the line has no field 1) and ``price`` its value when it is a finite
    decimal literal; a header has none.  ``reason`` is ``blank``, ``header``, ``no_price``,
    ``bad_price`` or ``ok``.  ``columns`` keeps only those columns, so rows
    carried to later steps stay narrow (the raw line can be kilobytes).
    """
    value = F.col("value")
    price_text = field(value, 1)
    classified = (
        lines.withColumn("car", field(value, 0))
        .withColumn("price_text", price_text)
        .withColumn("price", F.when(~value.contains(header), finite_decimal(F.col("price_text"))))
        .withColumn(
            "reason",
            F.when(is_blank(value), F.lit("blank"))
            .when(value.contains(header), F.lit("header"))
            .when(F.col("price_text").isNull(), F.lit("no_price"))
            .when(F.col("price").isNull(), F.lit("bad_price"))
            .otherwise(F.lit("ok")),
        )
    )
    if columns is not None:
        classified = classified.select(*columns)
    return compute_once(classified)


def classify_quote_lines(
    lines: DataFrame, header: str = QUOTE_HEADER, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``ticker``, the seven typed fields and ``reason`` to quote lines.

    A data line is valid when it splits at commas into exactly seven
    fields, field 0 is a real date ``yyyy-MM-dd``, fields 1 to 5 are finite
    decimals and field 6 a 64-bit integer, white space around fields
    ignored.  ``reason`` is ``blank``, ``header``, ``field_count``,
    ``bad_date``, ``bad_number`` or ``ok``; typed fields of a line that is
    not ``ok`` may be NULL.  ``columns`` keeps only those columns.
    """
    value = F.col("value")
    parts = split_fields(value)
    typed = lines.withColumn("_parts", parts).withColumn("ticker", ticker_of_file(F.col("file")))
    typed = typed.withColumn("trade_date", iso_date(F.get(F.col("_parts"), 0)))
    for i, name in enumerate(QUOTE_FIELDS[1:6], start=1):
        typed = typed.withColumn(name, finite_decimal(F.get(F.col("_parts"), i)))
    typed = typed.withColumn("volume", int64(F.get(F.col("_parts"), 6)))
    numbers_ok = F.lit(True)
    for name in QUOTE_FIELDS[1:]:
        numbers_ok = numbers_ok & F.col(name).isNotNull()
    reason = (
        F.when(is_blank(value), F.lit("blank"))
        .when(value.contains(header), F.lit("header"))
        .when(F.size(F.col("_parts")) != 7, F.lit("field_count"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(~numbers_ok, F.lit("bad_number"))
        .otherwise(F.lit("ok"))
    )
    classified = typed.withColumn("reason", reason).drop("_parts")
    if columns is not None:
        classified = classified.select(*columns)
    return compute_once(classified)


def valid_quotes(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Typed rows of the valid quote lines, with lineage."""
    columns = ("ticker", "file", "line_no", "landed_at", *QUOTE_FIELDS)
    return (
        classify_quote_lines(lines, header, (*columns, "reason"))
        .where(F.col("reason") == "ok")
        .select(*columns)
    )


# ---- reference SQL (DuckDB dialect) for tests --------------------------------
# The same classification written as plain SQL over the landed-line tables,
# used to check the DataFrame jobs against an independent engine.

_DECIMAL_RE = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
_DATE_RE = r"\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*"
_INT_RE = r"\s*[+-]?[0-9]+\s*"


def finite_decimal_sql(expr: str) -> str:
    """SQL for the strict number reading of ``expr`` (NULL when unreadable)."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_RE}') "
        f"AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


def field_sql(expr: str, index: int, sep: str = ",") -> str:
    """SQL for field ``index`` of ``expr`` after trailing separators are removed."""
    body = f"rtrim({expr}, '{sep}')"
    if index == 0:
        return f"CASE WHEN {body} <> '' OR {expr} = '' THEN split_part({body}, '{sep}', 1) END"
    return (
        f"CASE WHEN len(string_split({body}, '{sep}')) > {index} "
        f"THEN split_part({body}, '{sep}', {index + 1}) END"
    )


def ad_classified_sql(source: str = "ad_lines") -> str:
    """CTEs ending in ``ad_classified``: the rows of ``source`` with car,
    price_text, price and reason, as classify_ad_lines gives them."""
    return f"""
ad_fields AS (
  SELECT *, {field_sql('value', 0)} AS car, {field_sql('value', 1)} AS price_text FROM {source}
), ad_classified AS (
  SELECT *, CASE WHEN NOT contains(value, 'car,price') THEN {finite_decimal_sql('price_text')} END AS price,
    CASE WHEN value = '' THEN 'blank'
         WHEN contains(value, 'car,price') THEN 'header'
         WHEN price_text IS NULL THEN 'no_price'
         WHEN {finite_decimal_sql('price_text')} IS NULL THEN 'bad_price'
         ELSE 'ok' END AS reason
  FROM ad_fields
)"""


AD_CLASSIFIED_SQL = ad_classified_sql()

# The latest delivery of every ad file, identical copies collapsed.
LATEST_ADS_SQL = """
latest_ads AS (
  SELECT DISTINCT * FROM ad_lines
  WHERE (file, landed_at) IN (SELECT file, max(landed_at) FROM ad_lines GROUP BY file)
)"""

# Quote lines with ticker, the seven typed fields and reason.
QUOTE_CLASSIFIED_SQL = f"""
quote_parts AS (
  SELECT *, string_split(value, ',') AS parts,
         regexp_extract(file, 'quotes/([^/]*)', 1) AS ticker
  FROM quote_lines
), quote_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts[1], '{_DATE_RE}') THEN TRY_CAST(trim(parts[1]) AS DATE) END
      AS trade_date,
    {finite_decimal_sql('parts[2]')} AS open,
    {finite_decimal_sql('parts[3]')} AS high,
    {finite_decimal_sql('parts[4]')} AS low,
    {finite_decimal_sql('parts[5]')} AS close,
    {finite_decimal_sql('parts[6]')} AS adj_close,
    CASE WHEN regexp_full_match(parts[7], '{_INT_RE}') THEN TRY_CAST(trim(parts[7]) AS BIGINT) END
      AS volume
  FROM quote_parts
), quote_classified AS (
  SELECT *,
    CASE WHEN value = '' THEN 'blank'
         WHEN contains(value, 'Date,Open,High,Low,Close,Adj Close,Volume') THEN 'header'
         WHEN len(parts) <> 7 THEN 'field_count'
         WHEN trade_date IS NULL THEN 'bad_date'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
              OR adj_close IS NULL OR volume IS NULL THEN 'bad_number'
         ELSE 'ok' END AS reason
  FROM quote_typed
)"""

# Latest valid line per ticker and date, ties broken as latest_per_key does.
QUOTE_LATEST_SQL = f"""{QUOTE_CLASSIFIED_SQL}, quote_latest AS (
  SELECT * FROM quote_classified WHERE reason = 'ok'
  QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY landed_at DESC, line_no DESC, file DESC, open DESC, high DESC, low DESC,
             close DESC, adj_close DESC, volume DESC) = 1
)"""
