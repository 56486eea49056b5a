"""Runnable jobs: read lines from a path, compute, and write the outputs.

Each ``run_*`` function takes an input location and output locations as
arguments and performs every write of the job: the one-file CSV report
(``prefix + '.csv'``, replaced on rerun), plus the side outputs the job
keeps (rejected lines, quarantine tables, left-out lines, metrics).

Inputs are either raw text files (``fmt='text'``: a file, folder or glob,
compressed or not) or a landed-line Parquet table (``fmt='parquet'``),
which also carries lineage (file, line number, landing time).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import log_rows, pass_logged, preview, split_header, tap
from pricelens.plans import cars, pairs, stocks
from pricelens.plans.tables import update_latest_delivery_table, upsert_quote_lines
from pricelens.sinks import write_delimited, write_lines, write_table
from pricelens.sources import read_lines

log = logging.getLogger(__name__)


def load_lines(spark: SparkSession, path: str, fmt: str = "text", schema: str | None = None) -> DataFrame:
    """Raw lines from text files or from a landed-line Parquet table."""
    if fmt == "text":
        return read_lines(spark, path)
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    raise ValueError(f"unknown input format {fmt!r}; use 'text' or 'parquet'")


def _keep_rejected(rejected: DataFrame, path: str) -> None:
    """Write all rejected lines to ``path``; log each of them and how many there are by reason."""
    write_table(pass_logged(rejected.select("value", "reason")), path)
    counts = rejected.sparkSession.read.parquet(path).groupBy("reason").count()
    log_rows(counts.selectExpr("concat('rejected lines, ', reason, ': ', count)"))


def run_car_avg_price(spark, input_path, output_prefix, fmt="text") -> str:
    """Mean price per make; fails on any data line without a numeric price,
    quoting it."""
    result = cars.car_avg_price(load_lines(spark, input_path, fmt))
    return write_delimited(result, output_prefix, ["car", "avg_price"])


def run_car_avg_price_valid(spark, input_path, output_prefix, quarantine_path, fmt="parquet") -> str:
    """Mean price per make over readable lines; unreadable data lines go to
    a quarantine table with file, line number and reason."""
    lines = load_lines(spark, input_path, fmt)
    listings, quarantine = cars.ad_ingest(lines)
    write_table(quarantine, quarantine_path)
    result = listings.groupBy("car").avg("price").toDF("car", "avg_price")
    return write_delimited(result, output_prefix, ["car", "avg_price"])


def run_car_avg_price_latest(spark, input_path, output_prefix, fmt="parquet") -> str:
    result = cars.car_avg_price_latest(load_lines(spark, input_path, fmt))
    return write_delimited(result, output_prefix, ["car", "avg_price", "n"])


def run_split_header(spark, input_path, output_dir, rejected_path, fmt="text") -> str:
    """Data lines, written unchanged as text; blank and header lines are logged and written
    to ``rejected_path`` with their reason."""
    kept, rejected = split_header(load_lines(spark, input_path, fmt))
    _keep_rejected(rejected, rejected_path)
    return write_lines(kept.select("value"), output_dir)


def run_car_listing_counts(spark, input_path, output_prefix, rejected_path, fmt="text") -> str:
    """Ad lines per make; rejected blank and header lines are written to
    ``rejected_path`` with their reason, and logged."""
    counts, rejected = cars.car_listing_counts(load_lines(spark, input_path, fmt))
    _keep_rejected(rejected, rejected_path)
    return write_delimited(counts, output_prefix, ["car", "n"])


def run_car_listing_counts_latest(spark, input_path, output_prefix, fmt="parquet") -> str:
    counts = cars.car_listing_counts_latest(load_lines(spark, input_path, fmt))
    return write_delimited(counts, output_prefix, ["car", "n"])


def run_car_budget_listings(spark, input_path, output_dir, fmt="text") -> str:
    """Budget listings of four makes, written unchanged as text lines to a
    folder in parallel.  Fails on an unreadable price of those makes."""
    return write_lines(cars.car_budget_listings(load_lines(spark, input_path, fmt)), output_dir)


def run_car_budget_listings_valid(spark, input_path, output_dir, fmt="text") -> str:
    return write_lines(cars.car_budget_listings_valid(load_lines(spark, input_path, fmt)), output_dir)


def run_ad_ingest(spark, input_path, table_path, quarantine_path) -> tuple[str, str]:
    """Typed listing table and quarantine from a landed ad-line table; a
    rerun replaces both."""
    from pricelens.sources.tables import AD_LINES_SCHEMA

    listings, quarantine = cars.ad_ingest(load_lines(spark, input_path, "parquet", AD_LINES_SCHEMA))
    write_table(listings, table_path)
    write_table(quarantine, quarantine_path)
    return table_path, quarantine_path


def run_ad_latest_delivery(spark, input_path, table_path, num_buckets=256) -> str:
    """Merge newly landed ad lines into the table of current file content."""
    from pricelens.sources.tables import AD_LINES_SCHEMA

    update_latest_delivery_table(load_lines(spark, input_path, "parquet", AD_LINES_SCHEMA), table_path, num_buckets)
    return table_path


def run_quote_ingest(spark, input_path, table_path, quarantine_path) -> tuple[str, str]:
    from pricelens.sources.tables import QUOTE_LINES_SCHEMA

    quotes, quarantine = stocks.quote_ingest(load_lines(spark, input_path, "parquet", QUOTE_LINES_SCHEMA))
    write_table(quotes, table_path)
    write_table(quarantine, quarantine_path)
    return table_path, quarantine_path


def run_quote_upsert(spark, input_path, table_path) -> str:
    """Merge newly landed quote lines into the quote table keyed by ticker
    and date; rerunning with lines already merged changes nothing."""
    from pricelens.sources.tables import QUOTE_LINES_SCHEMA

    upsert_quote_lines(load_lines(spark, input_path, "parquet", QUOTE_LINES_SCHEMA), table_path)
    return table_path


def run_stock_monthly_avg_close(spark, input_path, output_prefix, fmt="text") -> str:
    """Mean close per month number; fails on an unreadable close."""
    result = stocks.stock_monthly_avg_close(load_lines(spark, input_path, fmt))
    return write_delimited(result, output_prefix, ["month", "avg_price"])


def run_stock_monthly_avg_close_valid(
    spark, input_path, output_prefix, left_out_path, year=None, fmt="parquet"
) -> str:
    """Mean close per month over readable lines (optionally of one year);
    left-out lines are written with their reason."""
    means, left_out = stocks.stock_monthly_avg_close_valid(load_lines(spark, input_path, fmt), year=year)
    write_table(left_out, left_out_path)
    return write_delimited(means, output_prefix, ["month", "avg_price"])


def run_stock_rows_per_date(spark, input_path, output_prefix, rejected_path, fmt="text") -> str:
    counts, rejected = stocks.stock_rows_per_date(load_lines(spark, input_path, fmt))
    _keep_rejected(rejected, rejected_path)
    return write_delimited(counts, output_prefix, ["trade_date", "n"])


def run_stock_open_at_most(spark, input_path, output_dir, valid_only=False, fmt="text") -> str:
    lines = load_lines(spark, input_path, fmt)
    job = stocks.stock_open_at_most_valid if valid_only else stocks.stock_open_at_most
    return write_lines(job(lines), output_dir)


def run_ticker_monthly_avg_close(spark, input_path, output_prefix) -> str:
    from pricelens.sources.tables import QUOTE_LINES_SCHEMA

    result = stocks.ticker_monthly_avg_close(load_lines(spark, input_path, "parquet", QUOTE_LINES_SCHEMA))
    return write_delimited(result, output_prefix, ["ticker", "month", "avg_close", "n_days"])


def run_token_frequency(spark, input_path, fmt="text", kind=None) -> int:
    """``token:count`` lines over field 1 of two-field lists, each logged on
    the executors; returns the number of input lines, recorded in flight.
    A landed table holds two kinds of lists, so ``kind`` must name one."""
    lines = load_lines(spark, input_path, fmt)
    if "kind" in lines.columns:
        if kind is None:
            raise ValueError("the table holds several kinds of lists; name one by kind")
        lines = lines.where(lines["kind"] == kind)
    lines, observation = tap(lines.select("value"), "input_lines")
    log_rows(pairs.token_frequency(lines))
    n_rows = observation.get["n_rows"]
    log.info("token frequency over %d input lines", n_rows)
    return n_rows


#: Jobs with a row per input line or quote; their reports are folders.
ROW_JOBS = frozenset({
    "ad_ingest", "ad_quarantine", "ad_latest_delivery", "ad_price_corrections", "car_price_outliers", "car_budget_listings",
    "car_budget_listings_valid", "quote_ingest", "quote_quarantine", "quote_upsert_latest", "stock_open_at_most",
    "stock_open_at_most_valid", "drop_header", "split_header", "keep_keys", "keep_price_at_most", "extract_field",
    "parse_key_value", "parse_month_value", "format_pairs", "log_lines",
    "car_fair_price", "quote_history", "delivery_diff",
})


def run_report(spark, input_path, output_prefix, name) -> str:
    """Any job of ``pricelens.plans.table_queries`` over the folder of
    landed-line tables ``input_path``: one CSV file for a report, a folder of
    CSV files written in parallel for a job with a row per line."""
    from pricelens.plans import table_queries

    job = getattr(table_queries, name, None)
    if job is None or name.startswith("_") or not callable(job):
        raise ValueError(f"unknown job {name!r}")
    result = job(spark, input_path)
    if name in ROW_JOBS:
        result.write.mode("overwrite").option("header", True).csv(output_prefix)
        return output_prefix
    return write_delimited(result, output_prefix)


def run_preview(spark, input_path, n=20, fmt="text", emit: Callable[[str], object] = print) -> list[str]:
    from pricelens.operators import drop_header

    return preview(drop_header(load_lines(spark, input_path, fmt)), n, emit)


