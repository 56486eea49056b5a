import gzip
import os

import pytest
from pyspark.errors import PySparkException

from pricelens.sinks import read_delimited, write_delimited, write_lines
from pricelens.sources import from_values, read_lines


def test_write_delimited_one_named_file(spark, tmp_path):
    df = spark.createDataFrame(
        [("", 1), (" Ford ", 2), ('"X', 3), ("a,b", 4), ("Škoda", 5)], "car STRING, n BIGINT"
    )
    prefix = str(tmp_path / "out" / "report")
    path = write_delimited(df, prefix, ["car", "n"])
    assert path == prefix + ".csv"
    assert sorted(os.listdir(tmp_path / "out")) == ["report.csv"]
    text = open(path, encoding="utf-8").read().splitlines()
    assert text[0] == "car,n" and text.count("car,n") == 1 and len(text) == 6
    back = sorted(tuple(r) for r in read_delimited(spark, path, "car STRING, n BIGINT").collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_write_delimited_empty_and_rerun(spark, tmp_path):
    prefix = str(tmp_path / "r")
    df = spark.createDataFrame([("a", 1)], "car STRING, n BIGINT")
    write_delimited(df, prefix)
    write_delimited(df.where("n > 5"), prefix)
    assert open(prefix + ".csv").read().splitlines() == ["car,n"]
    write_delimited(df, prefix, ["car", "avg"])
    assert open(prefix + ".csv").read().splitlines() == ["car,avg", "a,1"]
    assert sorted(os.listdir(tmp_path)) == ["r.csv"]


def test_write_lines_folder(spark, tmp_path):
    df = spark.createDataFrame([("a,1",), ("",), ("a,1",)], "value STRING")
    out = write_lines(df, str(tmp_path / "lines"))
    assert sorted(r.value for r in read_lines(spark, out).collect()) == ["", "a,1", "a,1"]


def test_read_lines_folder_glob_and_gzip(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("car,price\nFord,1\n\nFord,1\n", encoding="utf-8")
    with gzip.open(folder / "b.csv.gz", "wt", encoding="utf-8") as f:
        f.write(" Škoda,2\ncar,price\n")
    expected = sorted(["car,price", "Ford,1", "", "Ford,1", " Škoda,2", "car,price"])
    assert sorted(r.value for r in read_lines(spark, str(folder)).collect()) == expected
    assert sorted(r.value for r in read_lines(spark, str(folder / "*.csv*")).collect()) == expected
    with pytest.raises(PySparkException):
        read_lines(spark, str(tmp_path / "missing")).collect()


def test_from_values_keeps_duplicates(spark):
    df = from_values(spark, ["Opel,4200", "Opel,4200", "", None])
    got = sorted("<null>" if r.value is None else r.value for r in df.collect())
    assert got == ["", "<null>", "Opel,4200", "Opel,4200"]
