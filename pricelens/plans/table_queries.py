"""Every job bound to a folder of landed-line Parquet tables.

Each function takes ``(spark, tables_dir)``, reads ``ad_lines``,
``quote_lines`` or ``pair_lines`` from ``tables_dir`` with its declared
schema and returns the job's result as a lazy DataFrame.  The strict jobs
fail on unreadable data when their result is evaluated, quoting the first
bad line they meet.

Jobs that need a place to write (reports read back, the ``tap`` metric
run) use a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions import QUOTE_HEADER
from pricelens import operators as ops
from pricelens import sinks
from pricelens.plans import car_prices, cars, make_typos, pairs, stocks, ticker_series
from pricelens.plans import delivery_diff as diffs
from pricelens.plans import quote_history as histories
from pricelens.sinks.files import fresh_path, shared_dir
from pricelens.sources import read_ad_lines, read_pair_lines, read_quote_lines, read_table


def _ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_lines(spark, tables_dir)


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_quote_lines(spark, tables_dir)


def _make_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pair_lines(spark, tables_dir, "make_price")


def _month_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pair_lines(spark, tables_dir, "month_mean")


def make_counts(lines: DataFrame) -> DataFrame:
    """Per-make line counts (``car``, ``n``) over the data lines of ``lines``."""
    return ops.count_by_value(ops.extract_field(ops.drop_header(lines), 0, "car"), "car")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All two-field lines, passed on unchanged and written to the log."""
    return ops.pass_logged(read_pair_lines(spark, tables_dir).select("value"))


def market_daily_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.market_daily_breadth(_quotes(spark, tables_dir))


def ticker_max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.ticker_max_drawdown(_quotes(spark, tables_dir))


def ticker_daily_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the quote files and those sent again."""
    lines = _quotes(spark, tables_dir).unionByName(read_table(spark, tables_dir, "quote_resends"))
    return stocks.ticker_daily_gaps(lines, read_table(spark, tables_dir, "trading_days"))


def car_make_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_make_spellings(_ads(spark, tables_dir))


def car_monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_monthly_price_trend(_ads(spark, tables_dir))


# ---- car advertisement lines -------------------------------------------------


def ad_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_ingest(_ads(spark, tables_dir))[0]


def ad_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_ingest(_ads(spark, tables_dir))[1]


def ad_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_latest_delivery(_ads(spark, tables_dir))


def car_avg_price_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_avg_price_latest(_ads(spark, tables_dir))


def car_listing_counts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_listing_counts_latest(_ads(spark, tables_dir))


def car_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_avg_price(_ads(spark, tables_dir))


def car_avg_price_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_avg_price_valid(_ads(spark, tables_dir))


def car_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_listing_counts(_ads(spark, tables_dir))[0]


def car_budget_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_budget_listings(_ads(spark, tables_dir))


def car_budget_listings_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_budget_listings_valid(_ads(spark, tables_dir))


def car_make_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_make_summary(_ads(spark, tables_dir))


def ad_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_reject_counts(_ads(spark, tables_dir))


def ad_price_token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_price_token_frequency(_ads(spark, tables_dir))


def ad_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_file_summary(_ads(spark, tables_dir))


def car_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_price_outliers(_ads(spark, tables_dir))


def ad_price_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return car_prices.ad_price_cube(_ads(spark, tables_dir))


def car_fair_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return car_prices.car_fair_price(_ads(spark, tables_dir))


def car_make_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return make_typos.car_make_typos(make_typos.make_counts_folded(_ads(spark, tables_dir)))


def ad_price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.ad_price_corrections(_ads(spark, tables_dir))


def extract_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extract_field(ops.drop_header(_ads(spark, tables_dir)), 0, "car")


def format_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.format_pairs(make_counts(_ads(spark, tables_dir)), "car", "n", ",")


def tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all ad lines through ``tap`` into a no-op sink and return the
    recorded ``n_rows`` as one row."""
    passed, observation = ops.tap(_ads(spark, tables_dir), "ad_lines_tap")
    passed.write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(observation.get["n_rows"],)], "n_rows BIGINT")


def count_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_by_value(_ads(spark, tables_dir).select("source"), "source")


def write_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-make counts as one CSV report and read it back."""
    prefix = fresh_path(shared_dir(spark), "make_counts") + "/make_counts"
    path = sinks.write_delimited(make_counts(_ads(spark, tables_dir)), prefix, ["car", "n"])
    return sinks.read_delimited(spark, path, "car STRING, n BIGINT")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.preview_rows(ops.drop_header(_ads(spark, tables_dir)).select("value"), 20)


def drop_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_header(_ads(spark, tables_dir)).select("value")


def split_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected side, each line of which is also written to the log."""
    return ops.pass_logged(ops.split_header(_ads(spark, tables_dir).select("value"))[1])


def keep_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keep_keys(ops.drop_header(_ads(spark, tables_dir))).select("value")


# ---- daily quote lines -------------------------------------------------------


def quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.quote_ingest(_quotes(spark, tables_dir))[0]


def quote_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.quote_ingest(_quotes(spark, tables_dir))[1]


def quote_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.quote_upsert_latest(_quotes(spark, tables_dir))


def ticker_monthly_avg_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.ticker_monthly_avg_close(_quotes(spark, tables_dir))


def quote_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.quote_file_summary(_quotes(spark, tables_dir))


def ticker_monthly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.ticker_monthly_ohlc(_quotes(spark, tables_dir))


def ticker_quote_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.ticker_quote_flags(_quotes(spark, tables_dir))


def parse_month_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_month_value(ops.drop_header(_quotes(spark, tables_dir), QUOTE_HEADER))


def stock_monthly_avg_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_monthly_avg_close(_quotes(spark, tables_dir))


def stock_monthly_avg_close_2020(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_monthly_avg_close_valid(_quotes(spark, tables_dir), year="2020")[0]


def stock_monthly_avg_close_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_monthly_avg_close_valid(_quotes(spark, tables_dir))[0]


def stock_rows_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_rows_per_date(_quotes(spark, tables_dir))[0]


def stock_open_at_most(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_open_at_most(_quotes(spark, tables_dir))


def stock_open_at_most_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_open_at_most_valid(_quotes(spark, tables_dir))


def duplicate_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.duplicate_trade_dates(_quotes(spark, tables_dir))


def stock_monthly_avg_close_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.stock_monthly_avg_close_by_file(_quotes(spark, tables_dir))


def quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.quote_history(_quotes(spark, tables_dir))


def ticker_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_series.ticker_adjustments(_quotes(spark, tables_dir))


def ticker_longest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_series.ticker_longest_runs(_quotes(spark, tables_dir))


def ticker_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_series.ticker_peers(_quotes(spark, tables_dir))


def delivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over all ad files, quote files and quote files sent again."""
    columns = ["file", "landed_at", "line_no", "value"]
    lines = _ads(spark, tables_dir).select(columns).union(_quotes(spark, tables_dir).select(columns))
    return diffs.delivery_diff(lines.union(read_table(spark, tables_dir, "quote_resends").select(columns)))


# ---- two-field lists ---------------------------------------------------------


def parse_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_key_value(_make_price(spark, tables_dir))


def mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_mean_by_key(_make_price(spark, tables_dir))


def pair_price_frequency_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_price_frequency_by_list(_make_price(spark, tables_dir))


def car_price_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.token_frequency(_make_price(spark, tables_dir))


def stock_value_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.token_frequency(_month_mean(spark, tables_dir))


def keep_price_at_most(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keep_price_at_most(_make_price(spark, tables_dir)).select("value")


# ---- reference SQL (DuckDB dialect) for tests --------------------------------

_CAR_DATA = "value <> '' AND NOT contains(value, 'car,price')"
_MAKE = "CASE WHEN rtrim(value, ',') <> '' OR value = '' THEN split_part(rtrim(value, ','), ',', 1) END"

EXTRACT_FIELD_SQL = f"SELECT {_MAKE} AS car FROM ad_lines WHERE {_CAR_DATA}"
DROP_HEADER_SQL = f"SELECT value FROM ad_lines WHERE {_CAR_DATA}"
SPLIT_HEADER_SQL = (
    "SELECT value, CASE WHEN value = '' THEN 'blank' ELSE 'header' END AS reason "
    "FROM ad_lines WHERE value = '' OR contains(value, 'car,price')"
)
KEEP_KEYS_SQL = (
    f"SELECT value FROM ad_lines WHERE {_CAR_DATA} AND {_MAKE} IN ('Ford', 'Tesla', 'TATA', 'Infiniti')"
)
PREVIEW_SQL = f"SELECT value FROM ad_lines WHERE {_CAR_DATA} ORDER BY value LIMIT 20"
MAKE_COUNTS_SQL = f"SELECT {_MAKE} AS car, count(*) AS n FROM ad_lines WHERE {_CAR_DATA} GROUP BY 1"
FORMAT_PAIRS_SQL = (
    f"SELECT concat({_MAKE}, ',', count(*)) AS value FROM ad_lines WHERE {_CAR_DATA} GROUP BY {_MAKE}"
)
TAP_SQL = "SELECT count(*) AS n_rows FROM ad_lines"
COUNT_BY_VALUE_SQL = "SELECT source, count(*) AS n FROM ad_lines GROUP BY source"
READ_LINES_SQL = "SELECT value FROM ad_lines"
