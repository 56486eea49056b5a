"""Streaming jobs over landed files: restart from the checkpoint without
losing or double-counting rows; the final result equals the batch job."""

import datetime as dt

from pricelens.plans import cars
from pricelens.streaming import (
    append_lines,
    budget_listings_filter,
    car_price_running,
    date_counts_running,
    ingest_ads_incrementally,
    landed_lines_stream,
    publish_running,
    read_running,
    read_ingested,
    upsert_quotes_stream,
)
from pricelens.plans.tables import read_quote_table

# Invented ad deliveries, landed in three drops.
DROPS = [
    [("ads/a.csv", 1, "car,price", "s"), ("ads/a.csv", 2, "Ford,9000", "s"), ("ads/a.csv", 3, "Ford,oops", "s")],
    [("ads/b.csv", 1, "Tesla,-5", None), ("ads/b.csv", 2, "Ford,1000", None), ("ads/b.csv", 2, "Ford,1000", None)],
    [("ads/a.csv", 1, "Ford,20000", "s"), ("ads/c.csv", 1, "", "s"), ("ads/c.csv", 2, "TATA,5", "s")],
]


def land(spark, landing, drop_index):
    stamp = dt.datetime(2021, 1, 1 + drop_index)
    rows = [(f, n, v, stamp, s) for f, n, v, s in DROPS[drop_index]]
    df = spark.createDataFrame(
        rows, "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ, source STRING"
    )
    df.write.mode("append").parquet(landing)
    return df


def run_drops(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    landed = None
    for i in range(len(DROPS)):
        df = land(spark, landing, i)
        landed = df if landed is None else landed.unionByName(df)
        query = start(landed_lines_stream(spark, landing, "ad_lines", 1), checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return landed


def test_running_mean_restarts_from_checkpoint(spark, tmp_path):
    out = str(tmp_path / "result")
    landed = run_drops(spark, tmp_path, lambda s, cp: publish_running(car_price_running(s), out, cp))
    got = sorted(tuple(r) for r in read_running(spark, out).collect())
    listings, _ = cars.ad_ingest(landed)
    expected = sorted(
        (r.car, r.avg_price, r.n)
        for r in listings.groupBy("car").agg({"price": "avg", "*": "count"})
        .toDF("car", "avg_price", "n").collect()
    )
    assert got == expected == [("Ford", 7750.0, 4), ("TATA", 5.0, 1), ("Tesla", -5.0, 1)]


def test_append_sink_emits_each_row_once(spark, tmp_path):
    out = str(tmp_path / "listings")
    run_drops(spark, tmp_path, lambda s, cp: append_lines(budget_listings_filter(s), out, cp))
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["Ford,1000", "Ford,1000", "Ford,9000", "TATA,5", "Tesla,-5"]


def test_incremental_ingest_equals_full_ingest(spark, tmp_path):
    listings = str(tmp_path / "listings")
    quarantine = str(tmp_path / "quarantine")
    landed = run_drops(
        spark, tmp_path, lambda s, cp: ingest_ads_incrementally(s, listings, quarantine, cp)
    )
    full, bad = cars.ad_ingest(landed)
    cols = full.columns
    assert sorted(tuple(r) for r in read_ingested(spark, listings).select(*cols).collect()) == sorted(
        tuple(r) for r in full.collect())
    assert read_ingested(spark, quarantine).count() == bad.count() == 1


def test_incremental_ingest_keeps_no_batch_in_memory(spark, tmp_path, monkeypatch):
    def refuse(*args):
        raise MemoryError("a micro-batch can be larger than memory")

    monkeypatch.setattr(type(spark.range(0)), "persist", refuse)
    monkeypatch.setattr(type(spark.range(0)), "cache", refuse)
    listings, quarantine = str(tmp_path / "listings"), str(tmp_path / "quarantine")
    run_drops(spark, tmp_path, lambda s, cp: ingest_ads_incrementally(s, listings, quarantine, cp))
    assert (read_ingested(spark, listings).count(), read_ingested(spark, quarantine).count()) == (6, 1)


def test_counts_and_upsert_streams(spark, tmp_path):
    quote_rows = [
        ("quotes/ABC/2020.csv", 1, "2020-03-02,1,2,0.5,1.5,1.5,10", dt.datetime(2021, 1, 1)),
        ("quotes/ABC/2020.csv", 1, "2020-03-02,1,2,0.5,7.5,7.5,10", dt.datetime(2021, 3, 1)),
        ("quotes/ABC/2020.csv", 2, "2020-03-02,null,null,null,null,null,null", dt.datetime(2021, 4, 1)),
    ]
    landing = str(tmp_path / "q-landing")
    table = str(tmp_path / "q-table")
    counts = str(tmp_path / "q-counts")
    for i, row in enumerate(quote_rows):
        spark.createDataFrame([row], "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ") \
            .write.mode("append").parquet(landing)
        stream = landed_lines_stream(spark, landing, "quote_lines")
        upsert_quotes_stream(stream, table, str(tmp_path / "cp-upsert")).awaitTermination()
        stream = landed_lines_stream(spark, landing, "quote_lines")
        publish_running(date_counts_running(stream), counts, str(tmp_path / "cp-counts")).awaitTermination()
    assert [r.close for r in read_quote_table(spark, table).collect()] == [7.5]
    assert [tuple(r) for r in read_running(spark, counts).collect()] == [("2020-03-02", 3)]


def test_ingest_recovers_from_a_failed_micro_batch(spark, tmp_path):
    """The first attempt dies after writing the listings of batch 0 (its
    quarantine path is blocked by a plain file); the restart replays the
    batch without duplicating rows."""
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    listings = str(tmp_path / "listings")
    quarantine = tmp_path / "quarantine"
    quarantine.write_text("blocks the quarantine folder")  # made up for the test

    landed = land(spark, landing, 0)
    query = ingest_ads_incrementally(landed_lines_stream(spark, landing), listings, str(quarantine), checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    assert (tmp_path / "listings" / "batch_id=0").is_dir()  # written before the failure
    quarantine.unlink()

    for i in range(len(DROPS)):
        if i:
            landed = landed.unionByName(land(spark, landing, i))
        query = ingest_ads_incrementally(landed_lines_stream(spark, landing), listings, str(quarantine), checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    full, bad = cars.ad_ingest(landed)
    got = read_ingested(spark, listings).select(*full.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in full.collect())
    assert read_ingested(spark, str(quarantine)).count() == bad.count()


def test_a_running_result_can_be_read_while_the_next_is_written(spark, tmp_path):
    table = tmp_path / "counts"
    run_drops(spark, tmp_path, lambda s, cp: publish_running(car_price_running(s), str(table), cp))
    before = sorted(tuple(r) for r in read_running(spark, str(table)).collect())
    (table / "version-999999999999").mkdir()  # made-up result that isn't complete yet
    assert sorted(tuple(r) for r in read_running(spark, str(table)).collect()) == before
