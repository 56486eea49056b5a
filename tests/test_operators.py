import math

import pytest
from pyspark.sql import functions as F

from pricelens.operators import (
    count_by_value,
    drop_header,
    frequency_lines,
    latest_delivery,
    latest_per_key,
    mean_by_key,
    preview,
    preview_rows,
    split_header,
    tap,
)

# Invented car ad lines: headers, a blank line, a mid-file header, odd makes.
CAR_ADS = [
    "car,price", "Ford,9000", "Ford,10000", "Ford,10000.01", "Ford,0", "", "Tesla,-5",
    "ford,100", "BMW,8000", "Land Rover,42000.5", "car,price", "TATA,7500,extra",
    "sidecar,priceless", ",300",
]


def values(df, col="value"):
    return sorted(r[col] for r in df.collect())


def test_drop_header_and_split_header_partition_input(lines):
    df = lines(CAR_ADS + [" ", "Car,Price,Body"])
    kept, rejected = split_header(df)
    assert values(kept) == values(drop_header(df))
    assert len(kept.collect()) + len(rejected.collect()) == df.count()
    reasons = sorted((r.value, r.reason) for r in rejected.collect())
    assert reasons == [("", "blank"), ("car,price", "header"), ("car,price", "header"),
                       ("sidecar,priceless", "header")]
    assert " " in values(kept) and "Car,Price,Body" in values(kept)
    assert values(drop_header(drop_header(df))) == values(drop_header(df))


def test_split_header_treats_null_as_blank(lines):
    kept, rejected = split_header(lines(["a", None]))
    assert values(kept) == ["a"]
    assert [(r.value, r.reason) for r in rejected.collect()] == [(None, "blank")]


def test_frequency_lines_compare_text(lines):
    df = lines(["4200", "4200", "4200.0", " 4200"])
    assert values(frequency_lines(df, "value")) == sorted(["4200:2", "4200.0:1", " 4200:1"])


def test_tap_counts_rows_per_run(lines):
    df = lines(CAR_ADS)
    passed, obs = tap(df)
    assert values(passed) == values(df)
    assert obs.get["n_rows"] == len(CAR_ADS)
    passed2, obs2 = tap(df)
    passed2.write.format("noop").mode("overwrite").save()
    assert obs2.get["n_rows"] == len(CAR_ADS)
    passed3, obs3 = tap(df, "blank_lines", F.count(F.when(F.col("value") == "", 1)).alias("n_blank"))
    passed3.write.format("noop").mode("overwrite").save()
    assert obs3.get == {"n_blank": 1}


def test_preview_sorted_by_code_point(lines):
    df = lines(["b", "B", " z", ",x", "a", "a", "é", "Z"])
    shown = []
    got = preview(df, 5, emit=shown.append)
    assert got == shown == [" z", ",x", "B", "Z", "a"]
    assert [r.value for r in preview_rows(df, 20).collect()] == sorted(
        ["b", "B", " z", ",x", "a", "a", "é", "Z"])


def test_latest_delivery(spark):
    # Made-up deliveries: f1 delivered twice (the second listed twice), f2 once.
    rows = [
        ("f1", 1, "old", "2021-01-01 00:00:00", "s"),
        ("f1", 2, "old2", "2021-01-01 00:00:00", "s"),
        ("f1", 1, "new", "2021-02-01 00:00:00", "s"),
        ("f1", 1, "new", "2021-02-01 00:00:00", "s"),
        ("f2", 1, "only", "2021-01-05 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at STRING, source STRING")
    df = df.withColumn("landed_at", F.to_timestamp_ntz("landed_at"))
    got = sorted((r.file, r.line_no, r.value) for r in latest_delivery(df).collect())
    assert got == [("f1", 1, "new"), ("f2", 1, "only")]
    assert latest_delivery(df, dedupe=False).count() == 3


def test_latest_per_key(spark):
    # Made-up rows: (key, key, landed_at, line_no, value).
    rows = [("A", "d1", 1, 5, 1.0), ("A", "d1", 2, 1, 2.0), ("A", "d1", 2, 3, 3.0),
            ("A", "d1", 2, 3, 3.0), ("B", "d1", 0, 0, 9.0)]
    df = spark.createDataFrame(rows, "t STRING, d STRING, landed_at INT, line_no INT, close DOUBLE")
    got = sorted((r.t, r.d, r.close) for r in latest_per_key(df, ["t", "d"]).collect())
    assert got == [("A", "d1", 3.0), ("B", "d1", 9.0)]


def test_latest_delivery_of_files_of_any_size(spark):
    # Made-up deliveries: f1 is most of the lines, f2 and f3 are small.
    rows = [("f1", i, f"old{i}", "2021-01-01 00:00:00") for i in range(6)]
    rows += [("f1", i, f"new{i}", "2021-02-01 00:00:00") for i in range(4)] * 2
    rows += [("f2", 1, "x", "2021-01-05 00:00:00"), ("f3", 1, "y", "2021-01-01 00:00:00"),
             ("f3", 1, "z", "2021-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at STRING")
    df = df.withColumn("landed_at", F.to_timestamp_ntz("landed_at"))
    got = sorted((r.file, r.line_no, r.value) for r in latest_delivery(df).collect())
    assert got == [("f1", i, f"new{i}") for i in range(4)] + [("f2", 1, "x"), ("f3", 1, "z")]
