"""Plan shape: no Python evaluation, filters reach the scan, row filters
do not shuffle, and keyed aggregates shuffle once."""

import inspect
import re

import pytest

from pricelens.plans import table_queries as tq
from support import data_dir

BATCH_QUERIES = [
    name for name, fn in inspect.getmembers(tq, inspect.isfunction)
    if fn.__module__ == tq.__name__ and not name.startswith("_") and name not in ("make_counts", "tap", "write_delimited")
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Spark has no function for Unicode normalization, so these jobs need one in Python.
NEEDS_PYTHON = ("car_make_spellings", "car_make_typos")


@pytest.mark.parametrize("name", NEEDS_PYTHON)
def test_python_sees_only_distinct_makes(spark, name):
    lines = plan(getattr(tq, name)(spark, data_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "ArrowEvalPython" in line and "+-" in line:
            assert "HashAggregate" in lines[i + 1]


@pytest.mark.parametrize("name", [name for name in BATCH_QUERIES if name not in NEEDS_PYTHON])
def test_no_python_in_plan(spark, name):
    text = plan(getattr(tq, name)(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("name", ["car_budget_listings", "car_budget_listings_valid", "stock_open_at_most",
                                  "stock_open_at_most_valid", "drop_header", "keep_keys"])
def test_row_filters_do_not_shuffle(spark, name):
    text = plan(getattr(tq, name)(spark, data_dir("sf0.001")))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,))" in text


@pytest.mark.parametrize("name", ["car_avg_price_valid", "car_listing_counts", "stock_rows_per_date", "quote_file_summary",
                                  "ad_reject_counts", "car_make_summary", "ad_file_summary"])
def test_aggregates_shuffle_once_after_partial_aggregation(spark, name):
    df = getattr(tq, name)(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("Exchange") <= 1
    assert text.count("HashAggregate") == 2


def test_column_pruning_reaches_scan(spark):
    text = plan(tq.car_listing_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in text


def test_each_line_is_parsed_once(spark):
    """Filters must not pull the parsing expressions back below the parse:
    one split per quote line and one pattern per checked field."""
    from pricelens.plans import stocks
    from pricelens.sources import read_quote_lines

    quotes, _ = stocks.quote_ingest(read_quote_lines(spark, data_dir("sf0.001")))
    text = quotes._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("split(") == 1
    assert text.count("regexp_extract(") == 7 + 1  # seven fields and the ticker


def test_open_price_filter_reads_the_field_once(spark):
    from pricelens.plans import stocks
    from pricelens.sources import read_quote_lines

    df = stocks.stock_open_at_most_valid(read_quote_lines(spark, data_dir("sf0.001")))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("regexp_extract(") == 1
    assert text.count("substring_index(substring_index(") == 1


@pytest.mark.parametrize("job", [tq.ad_latest_delivery, tq.car_avg_price_latest, tq.car_listing_counts_latest])
def test_latest_jobs_spread_a_huge_file_over_tasks(spark, job):
    """Copies meet by file and line number, even if the join with the latest
    deliveries can't be broadcast, and two scans are enough."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(file#\d+, line_no#\d+L?, \d+\), REPARTITION_BY_COL", text)
    assert len(re.findall(r"\(\d+\) Scan parquet|FileScan parquet", text)) <= 2


def test_monthly_close_moves_no_unused_price(spark):
    df = tq.ticker_monthly_avg_close(spark, data_dir("sf0.001"))
    exchange = next(t for t in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in t)
    assert "adj_close" not in exchange and "volume" not in exchange


def test_latest_quote_is_limited_before_the_shuffle(spark):
    text = plan(tq.quote_upsert_latest(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
