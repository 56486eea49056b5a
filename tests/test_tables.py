"""Current-content tables: merges are incremental, idempotent and equal to
computing the result from all lines at once."""

import shutil

import pytest
from pyspark.sql import functions as F

from pricelens.plans import cars, stocks
from pricelens.plans.tables import (
    read_latest_delivery_table,
    read_quote_table,
    update_latest_delivery_table,
    upsert_quote_lines,
)
from pricelens.sinks.merge import merge_into_table, read_merged
from pricelens.sources import read_ad_lines, read_quote_lines
from support import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_delivery_table_merges_in_parts(spark, tmp_path):
    ads = read_ad_lines(spark, data_dir("odd"))
    table = str(tmp_path / "ad_files")
    cut = F.month("landed_at") <= 6
    update_latest_delivery_table(ads.where(cut), table, num_buckets=4)
    update_latest_delivery_table(ads.where(~cut), table, num_buckets=4)
    expected = rows(cars.ad_latest_delivery(ads))
    assert rows(read_latest_delivery_table(spark, table)) == expected
    update_latest_delivery_table(ads, table, num_buckets=4)
    assert rows(read_latest_delivery_table(spark, table)) == expected


def test_quote_upsert_merges_in_parts_and_replays(spark, tmp_path):
    quotes = read_quote_lines(spark, data_dir("odd"))
    table = str(tmp_path / "quotes")
    later = F.col("landed_at") >= F.lit("2021-01-01").cast("timestamp_ntz")
    upsert_quote_lines(quotes.where(later), table)
    upsert_quote_lines(quotes.where(~later), table)
    expected = rows(stocks.quote_upsert_latest(quotes))
    assert rows(read_quote_table(spark, table)) == expected
    upsert_quote_lines(quotes.where(later), table)
    assert rows(read_quote_table(spark, table)) == expected


def test_a_table_refuses_another_number_of_buckets(spark, tmp_path):
    ads = read_ad_lines(spark, data_dir("sf0.001"))
    table = str(tmp_path / "files")
    (tmp_path / "files").mkdir()  # an empty folder is a new table
    update_latest_delivery_table(ads, table, num_buckets=4)
    with pytest.raises(ValueError):
        update_latest_delivery_table(ads, table, num_buckets=16)


def test_a_merge_that_stopped_is_finished_by_the_next(spark, tmp_path):
    """Made-up stop: the staged result is complete, a partition is already gone."""
    rows = "n INT, v STRING"
    keep = lambda df: df.groupBy("n").agg(F.max("v").alias("v"))
    merge = lambda data: merge_into_table(spark.createDataFrame(data, rows), str(tmp_path / "t"), F.col("n") % 2, "parity", keep)
    merge([(1, "a"), (2, "a"), (3, "a")])
    stored = spark.read.parquet(str(tmp_path / "t"))
    stored.where("part = 1").write.partitionBy("part").parquet(str(tmp_path / "t" / "_merge-7"))
    shutil.rmtree(tmp_path / "t" / "part=1")
    merge([(2, "b")])
    got = sorted((r.n, r.v) for r in read_merged(spark, str(tmp_path / "t")).collect())
    assert got == [(1, "a"), (2, "b"), (3, "a")]
