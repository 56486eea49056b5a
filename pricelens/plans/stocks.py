"""Daily stock quote jobs: monthly mean close, rows per date, opening-price
filters, typed ingest with quarantine, and the corrected quote table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import QUOTE_HEADER, field, finite_decimal, first_field, iso_date, month_of_line, ticker_of_file
from pricelens.operators import (
    BUDGET_CEILING,
    compute_once,
    count_by_value,
    drop_header,
    extract_field,
    keep_price_at_most,
    latest_delivery,
    latest_per_key,
    mean_by_key,
    parse_month_value,
    split_header,
)
from pricelens.plans.pairs import token_frequency
from pricelens.plans.validation import (
    QUOTE_CLASSIFIED_SQL,
    QUOTE_FIELDS,
    QUOTE_LATEST_SQL,
    classify_quote_lines,
    field_sql,
    finite_decimal_sql,
    valid_quotes,
)

OPEN_CEILING = BUDGET_CEILING
QUOTE_COLUMNS = ("ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume")


def stock_monthly_avg_close(
    lines: DataFrame, header: str = QUOTE_HEADER, year: str | None = None
) -> DataFrame:
    """Mean close per month number, years and files pooled, strictly: a
    data line without a month or a numeric close (NaN and Infinity count
    as numbers) fails the job.  With ``year`` only lines
    starting with that text are read."""
    data = drop_header(lines, header)
    if year is not None:
        data = data.where(F.col("value").startswith(year))
    return mean_by_key(parse_month_value(data), "month", "close_price")


def month_close(
    lines: DataFrame, header: str = QUOTE_HEADER, columns: Sequence[str] | None = None
) -> DataFrame:
    """Data lines with ``month``, ``close`` (finite decimal field 4 or NULL)
    and ``reason``: ``no_month``, ``no_close``, ``bad_close`` or ``ok``.
    ``columns`` keeps only those columns; each line is parsed once."""
    rows = (
        drop_header(lines, header)
        .withColumn("month", month_of_line("value"))
        .withColumn("_close_text", field("value", 4))
        .withColumn("close", finite_decimal("_close_text"))
        .withColumn(
            "reason",
            F.when(F.col("month").isNull(), F.lit("no_month"))
            .when(F.col("_close_text").isNull(), F.lit("no_close"))
            .when(F.col("close").isNull(), F.lit("bad_close"))
            .otherwise(F.lit("ok")),
        )
        .drop("_close_text")
    )
    if columns is not None:
        rows = rows.select(*columns)
    return compute_once(rows)


def stock_monthly_avg_close_valid(
    lines: DataFrame, header: str = QUOTE_HEADER, year: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(means, left_out)``: mean close per month number over readable
    lines, and the lines left out with their reason.

    With ``year`` only lines starting with that text count, so every month
    of 2020 is ``year='2020'``.
    """
    if year is not None:
        lines = lines.where(F.col("value").startswith(year))
    rows = month_close(lines, header)
    used = rows.where(F.col("reason") == "ok")
    left_out = rows.where(F.col("reason") != "ok").drop("month", "close")
    return mean_by_key(used, "month", "close", "avg_price"), left_out


def stock_rows_per_date(lines: DataFrame, header: str = QUOTE_HEADER) -> tuple[DataFrame, DataFrame]:
    """``(counts, rejected)``: quote lines per date text (field 0 as it is;
    prices never read) and the rejected blank and header lines."""
    kept, rejected = split_header(lines, header)
    return count_by_value(extract_field(kept, 0, "trade_date"), "trade_date"), rejected


def stock_value_frequency(pairs_lines: DataFrame) -> DataFrame:
    """``'value:count'`` lines over the mean text (field 1, compared as
    text) of ``month,mean`` lines."""
    return token_frequency(pairs_lines)


def stock_open_at_most(
    lines: DataFrame, ceiling: float = OPEN_CEILING, header: str = QUOTE_HEADER
) -> DataFrame:
    """Raw quote lines whose Open (field 1) is non-zero and at most
    ``ceiling``; an unreadable Open fails the job.  No shuffle."""
    return keep_price_at_most(drop_header(lines, header), ceiling, index=1).select("value")


def stock_open_at_most_valid(
    lines: DataFrame, ceiling: float = OPEN_CEILING, header: str = QUOTE_HEADER
) -> DataFrame:
    """Like ``stock_open_at_most`` but unreadable Opens are skipped."""
    # Every data line's Open is read, so parse it in a projection, once.
    opens = compute_once(
        drop_header(lines, header).select("value", finite_decimal(field("value", 1)).alias("open"))
    )
    kept = opens.where(F.coalesce(F.nullif("open", F.lit(0.0)) <= F.lit(float(ceiling)), F.lit(False)))
    return kept.select("value")


def quote_ingest(lines: DataFrame, header: str = QUOTE_HEADER) -> tuple[DataFrame, DataFrame]:
    """``(quotes, quarantine)``: typed rows of valid quote lines with
    lineage, and the invalid data lines with their reason."""
    classified = classify_quote_lines(lines, header)
    quotes = classified.where(F.col("reason") == "ok").select(
        "ticker", "file", "line_no", "landed_at", *QUOTE_FIELDS
    )
    quarantine = classified.where(~F.col("reason").isin("ok", "blank", "header")).select(
        "file", "line_no", "landed_at", "value", "reason"
    )
    return quotes, quarantine


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One row per ticker and trade date from typed quote rows: the one
    delivered last (greatest ``landed_at``, then greatest ``line_no``)."""
    return latest_per_key(quotes, ["ticker", "trade_date"], ["landed_at", "line_no", "file"])


def quote_upsert_latest(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """The corrected daily quote table computed from all lines at once."""
    return latest_quotes(valid_quotes(lines, header)).select(*QUOTE_COLUMNS, "landed_at")


def ticker_monthly_avg_close(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Mean close and number of trading days per ticker and calendar month
    (``yyyy-MM``) over the corrected quotes, each day counted once."""
    days = latest_quotes(valid_quotes(lines, header))
    return days.groupBy("ticker", F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        F.avg("close").alias("avg_close"), F.count(F.lit(1)).alias("n_days")
    )


def ticker_monthly_ohlc(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Monthly candles per ticker over the corrected quotes: the open of the
    month's first trading day, the highest high, the lowest low, the close
    of its last trading day, and the number of trading days.

    One aggregate keyed by (ticker, month); first and last days are picked
    with ``min_by`` / ``max_by`` on the date, combined map-side."""
    days = latest_quotes(valid_quotes(lines, header))
    return days.groupBy("ticker", F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.count(F.lit(1)).alias("n_days"),
    )


def ticker_quote_flags(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per ticker, over the corrected quotes: trading days, days with High
    below Low, days whose Close lies outside [Low, High], and days with zero
    volume -- the usual signs of a bad quote feed."""
    days = latest_quotes(valid_quotes(lines, header))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    high, low, close = F.col("high"), F.col("low"), F.col("close")
    return days.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        n(high < low).alias("n_high_below_low"),
        n((close > high) | (close < low)).alias("n_close_outside"),
        n(F.col("volume") == 0).alias("n_zero_volume"),
    )


def quote_file_summary(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per delivery (file, landed_at) of a quote file: lines, blank lines,
    header lines, valid lines, and invalid lines by reason (``field_count``,
    ``bad_date``, ``bad_number``).  One aggregate, combined map-side."""
    classified = classify_quote_lines(lines, header, ["file", "landed_at", "reason"])
    reason = F.col("reason")

    def n(name: str):
        return F.count(F.when(reason == name, F.lit(1))).alias(f"n_{name}")

    return classified.groupBy("file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n("blank"),
        n("header"),
        F.count(F.when(reason == "ok", F.lit(1))).alias("n_valid"),
        n("field_count"),
        n("bad_date"),
        n("bad_number"),
    )


def duplicate_trade_dates(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Dates that occur on more than one data line of one delivery (file at
    one landing time), with their number of lines."""
    dates = drop_header(lines, header).select("file", "landed_at", first_field().alias("trade_date"))
    return count_by_value(dates, ["file", "landed_at", "trade_date"]).where(F.col("n") >= 2)


def stock_monthly_avg_close_by_file(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Mean close and number of used lines per file and month number over
    each file's latest delivery (all its rows) and readable lines only."""
    used = month_close(lines, header, ["file", "landed_at", "month", "close", "reason"])
    used = used.where(F.col("reason") == "ok").drop("reason")
    current = latest_delivery(used, dedupe=False, deliveries=lines.select("file", "landed_at"))
    return current.groupBy("file", "month").agg(
        F.avg("close").alias("avg_close"), F.count(F.lit(1)).alias("n")
    )


def market_daily_breadth(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per trading date: how many tickers closed above, below or at their previous
    close, and their unweighted mean return.  Days without a positive close are
    left out before closes are compared."""
    closes = latest_quotes(valid_quotes(lines, header)).where("close > 0").select("ticker", "trade_date", "close")
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    moves = closes.withColumn("before", before).where(F.col("before").isNotNull())

    def n(condition):
        return F.count(F.when(condition, F.lit(1)))

    close, before = F.col("close"), F.col("before")
    return moves.groupBy("trade_date").agg(
        n(close > before).alias("n_up"), n(close < before).alias("n_down"), n(close == before).alias("n_flat"),
        F.avg(close / before - 1).alias("mean_return"),
    )


def ticker_max_drawdown(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per ticker that ever fell: the deepest fall of the close from an earlier
    peak, the first day with that peak, the first day with that fall, and the
    first later day at the peak again (null if none)."""
    closes = latest_quotes(valid_quotes(lines, header)).where("close > 0").select("ticker", "trade_date", "close")
    # Of equal closes the earliest day is the greatest, so both peak and trough are first days.
    early = -F.unix_date("trade_date")
    so_far = Window.partitionBy("ticker").orderBy("trade_date")
    days = closes.withColumn("peak", F.max(F.struct("close", early.alias("early"))).over(so_far))
    fall = (F.col("peak.close") - F.col("close")) / F.col("peak.close")
    worst = days.groupBy("ticker").agg(F.max(F.struct(fall.alias("fall"), early.alias("early"), "peak")).alias("w")).where("w.fall > 0")
    found = worst.select(
        "ticker", F.col("w.fall").alias("drawdown"), F.date_from_unix_date(-F.col("w.peak.early")).alias("peak_date"),
        F.date_from_unix_date(-F.col("w.early")).alias("trough_date"), F.col("w.peak.close").alias("top"),
    )
    again = (F.col("trade_date") > F.col("trough_date")) & (F.col("close") >= F.col("top"))
    return found.join(closes, "ticker").groupBy("ticker", "drawdown", "peak_date", "trough_date").agg(
        F.min(F.when(again, F.col("trade_date"))).alias("recovered_on")
    )


def ticker_daily_gaps(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading dates that the latest delivery of each quote file lacks, between its
    first and last date.

    Any line that starts with a real date counts for that date, readable prices or
    not.  ``calendar`` has one row per ``day`` with ``is_open``.  Files meet the
    calendar month by month, which keeps this an equality join."""
    dated = lines.select("file", "landed_at", iso_date(first_field()).alias("trade_date")).where("trade_date is not null")
    current = latest_delivery(dated, dedupe=False, deliveries=lines.select("file", "landed_at")).distinct()
    spans = current.groupBy("file", "landed_at").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    open_days = calendar.where("is_open").select(F.col("day").alias("trade_date"), F.trunc("day", "month").alias("month")).distinct()
    expected = spans.withColumn("month", month).join(open_days, "month").where("trade_date between first and last")
    missing = expected.join(current, ["file", "landed_at", "trade_date"], "left_anti")
    return missing.select(ticker_of_file("file").alias("ticker"), "file", "landed_at", "trade_date")


# ---- reference SQL (DuckDB dialect) for tests --------------------------------

_MONTH = "CASE WHEN strpos(rtrim(value, '-'), '-') > 0 THEN split_part(rtrim(value, '-'), '-', 2) END"
_QUOTE_DATA = "value <> '' AND NOT contains(value, 'Date,Open,High,Low,Close,Adj Close,Volume')"


def _month_close_sql(source: str = "quote_lines") -> str:
    return f"""
month_close AS (
  SELECT *, {_MONTH} AS month, {finite_decimal_sql(field_sql('value', 4))} AS close
  FROM {source} WHERE {_QUOTE_DATA}
)"""


_MONTH_CLOSE = _month_close_sql()
_LATEST_QUOTES = """
latest_quotes AS (
  SELECT * FROM quote_lines
  WHERE (file, landed_at) IN (SELECT file, max(landed_at) FROM quote_lines GROUP BY file)
)"""

QUOTE_INGEST_SQL = (
    f"WITH {QUOTE_CLASSIFIED_SQL} SELECT ticker, file, line_no, landed_at, trade_date, open, high, "
    "low, close, adj_close, volume FROM quote_classified WHERE reason = 'ok'"
)
QUOTE_QUARANTINE_SQL = (
    f"WITH {QUOTE_CLASSIFIED_SQL} SELECT file, line_no, landed_at, value, reason "
    "FROM quote_classified WHERE reason NOT IN ('ok', 'blank', 'header')"
)
QUOTE_UPSERT_LATEST_SQL = (
    f"WITH {QUOTE_LATEST_SQL} SELECT ticker, trade_date, open, high, low, close, adj_close, volume, "
    "landed_at FROM quote_latest"
)
TICKER_MONTHLY_AVG_CLOSE_SQL = (
    f"WITH {QUOTE_LATEST_SQL} SELECT ticker, strftime(trade_date, '%Y-%m') AS month, "
    "avg(close) AS avg_close, count(*) AS n_days FROM quote_latest GROUP BY ALL"
)
STOCK_MONTHLY_AVG_CLOSE_VALID_SQL = (
    f"WITH {_MONTH_CLOSE} SELECT month, avg(close) AS avg_price FROM month_close "
    "WHERE month IS NOT NULL AND close IS NOT NULL GROUP BY month"
)
STOCK_MONTHLY_AVG_CLOSE_2020_SQL = (
    f"WITH {_MONTH_CLOSE} SELECT month, avg(close) AS avg_price FROM month_close "
    "WHERE starts_with(value, '2020') AND month IS NOT NULL AND close IS NOT NULL GROUP BY month"
)
TICKER_MONTHLY_OHLC_SQL = (
    f"WITH {QUOTE_LATEST_SQL} SELECT ticker, strftime(trade_date, '%Y-%m') AS month, "
    "arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, "
    "arg_max(close, trade_date) AS close, count(*) AS n_days FROM quote_latest GROUP BY ALL"
)
TICKER_QUOTE_FLAGS_SQL = (
    f"WITH {QUOTE_LATEST_SQL} SELECT ticker, count(*) AS n_days, "
    "count(*) FILTER (WHERE high < low) AS n_high_below_low, "
    "count(*) FILTER (WHERE close > high OR close < low) AS n_close_outside, "
    "count(*) FILTER (WHERE volume = 0) AS n_zero_volume FROM quote_latest GROUP BY ticker"
)
QUOTE_FILE_SUMMARY_SQL = f"""WITH {QUOTE_CLASSIFIED_SQL}
SELECT file, landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'header') AS n_header,
       count(*) FILTER (WHERE reason = 'ok') AS n_valid,
       count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
       count(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number
FROM quote_classified GROUP BY file, landed_at"""
STOCK_ROWS_PER_DATE_SQL = (
    f"SELECT {field_sql('value', 0)} AS trade_date, count(*) AS n FROM quote_lines "
    f"WHERE {_QUOTE_DATA} GROUP BY 1"
)
STOCK_OPEN_AT_MOST_VALID_SQL = (
    f"SELECT value FROM quote_lines WHERE {_QUOTE_DATA} "
    f"AND {finite_decimal_sql(field_sql('value', 1))} <> 0 "
    f"AND {finite_decimal_sql(field_sql('value', 1))} <= 10000.0"
)
DUPLICATE_TRADE_DATES_SQL = (
    f"SELECT file, landed_at, {field_sql('value', 0)} AS trade_date, count(*) AS n FROM quote_lines "
    f"WHERE {_QUOTE_DATA} GROUP BY ALL HAVING count(*) >= 2"
)
STOCK_MONTHLY_AVG_CLOSE_BY_FILE_SQL = f"""
WITH {_LATEST_QUOTES}, {_month_close_sql('latest_quotes')}
SELECT file, month, avg(close) AS avg_close, count(*) AS n FROM month_close
WHERE month IS NOT NULL AND close IS NOT NULL GROUP BY file, month"""
MARKET_DAILY_BREADTH_SQL = f"""
WITH daily AS ({QUOTE_UPSERT_LATEST_SQL}),
moves AS (
    SELECT trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS before
    FROM daily WHERE close > 0
)
SELECT trade_date, count(*) FILTER (close > before) AS n_up, count(*) FILTER (close < before) AS n_down,
       count(*) FILTER (close = before) AS n_flat, avg(close / before - 1) AS mean_return
FROM moves WHERE before IS NOT NULL GROUP BY trade_date
"""
TICKER_MAX_DRAWDOWN_SQL = f"""
WITH daily AS ({QUOTE_UPSERT_LATEST_SQL}),
days AS (
    SELECT ticker, trade_date, close, max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
    FROM daily WHERE close > 0
),
worst AS (
    SELECT ticker, trade_date AS trough_date, peak, (peak - close) / peak AS drawdown FROM days WHERE close < peak
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY (peak - close) / peak DESC, trade_date) = 1
)
SELECT w.ticker, w.drawdown, min(d.trade_date) FILTER (d.close = w.peak) AS peak_date, w.trough_date,
       min(d.trade_date) FILTER (d.trade_date > w.trough_date AND d.close >= w.peak) AS recovered_on
FROM worst w JOIN days d USING (ticker) GROUP BY w.ticker, w.drawdown, w.trough_date
"""
TICKER_DAILY_GAPS_SQL = r"""
WITH lines AS (
    SELECT file, landed_at, value FROM quote_lines UNION ALL SELECT file, landed_at, value FROM quote_resends
),
dates AS (
    SELECT DISTINCT file, landed_at, TRY_CAST(trim(split_part(value, ',', 1)) AS DATE) AS trade_date FROM lines
    WHERE (file, landed_at) IN (SELECT file, max(landed_at) FROM lines GROUP BY file)
      AND regexp_full_match(split_part(value, ',', 1), '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*')
),
spans AS (SELECT file, landed_at, min(trade_date) AS first, max(trade_date) AS last FROM dates GROUP BY ALL)
SELECT DISTINCT split_part(split_part(file, 'quotes/', 2), '/', 1) AS ticker, file, landed_at, day AS trade_date
FROM spans JOIN trading_days ON is_open AND day BETWEEN first AND last
WHERE (file, day) NOT IN (SELECT file, trade_date FROM dates WHERE trade_date IS NOT NULL)
"""
