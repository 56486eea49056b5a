"""Runnable jobs: paths in, reports and side outputs written."""

import os
import subprocess
import sys

import pytest
from pyspark.errors import PySparkException

from pricelens.__main__ import main
from pricelens.plans import reports
from pricelens.sinks import read_delimited
from support import data_dir

# Invented raw ad and quote files.
ADS = "car,price\nFord,9000\nFord,10000\n\nTesla,-5\ncar,price\n,300\n"
QUOTES = "Date,Open,High,Low,Close,Adj Close,Volume\n2020-03-02,10.0,13.0,9.0,12.0,11.5,100\n2021-03-01,39.0,41.0,38.0,40.0,39.5,500"


def test_car_reports_from_text(spark, tmp_path):
    (tmp_path / "ads.csv").write_text(ADS)
    out = reports.run_car_avg_price(spark, str(tmp_path / "ads.csv"), str(tmp_path / "avg"))
    assert open(out).read().splitlines()[0] == "car,avg_price"
    got = {r.car: r.avg_price for r in read_delimited(spark, out, "car STRING, avg_price DOUBLE").collect()}
    assert got == {"Ford": 9500.0, "Tesla": -5.0, "": 300.0}
    out = reports.run_car_listing_counts(spark, str(tmp_path / "ads.csv"), str(tmp_path / "n"),
                                         str(tmp_path / "rejected"))
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()) == [
        "blank", "header", "header"]
    (tmp_path / "bad.csv").write_text(ADS + "Kia,call\n")
    with pytest.raises(PySparkException, match="Kia,call"):
        reports.run_car_avg_price(spark, str(tmp_path / "bad.csv"), str(tmp_path / "bad"))


def test_stock_report_and_cli(spark, tmp_path):
    (tmp_path / "q.csv").write_text(QUOTES)
    main(["stock_monthly_avg_close", "--input", str(tmp_path / "q.csv"), "--output", str(tmp_path / "m")])
    got = read_delimited(spark, str(tmp_path / "m.csv"), "month STRING, avg_price DOUBLE").collect()
    assert [(r.month, r.avg_price) for r in got] == [("03", 26.0)]


def test_ingest_and_quarantine_tables(spark, tmp_path):
    src = os.path.join(data_dir("sf0.001"), "ad_lines.parquet")
    table, quarantine = reports.run_ad_ingest(spark, src, str(tmp_path / "t"), str(tmp_path / "q"))
    n_rows = spark.read.parquet(src).where("value <> '' AND NOT contains(value, 'car,price')").count()
    assert spark.read.parquet(table).count() + spark.read.parquet(quarantine).count() == n_rows
    reports.run_ad_ingest(spark, src, table, quarantine)
    assert spark.read.parquet(table).count() + spark.read.parquet(quarantine).count() == n_rows


def test_token_frequency_records_metric(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("Opel,4200\nFiat,4200\nSeat,4200.0\n")
    assert reports.run_token_frequency(spark, str(tmp_path / "pairs.csv")) == 3


TABLES = {"ad": "ad_lines.parquet", "quote": "quote_lines.parquet"}


@pytest.mark.parametrize(
    "job,table,header,extra",
    [
        (reports.run_car_avg_price_latest, "ad", "car,avg_price,n", {}),
        (reports.run_car_listing_counts_latest, "ad", "car,n", {}),
        (reports.run_ticker_monthly_avg_close, "quote", "ticker,month,avg_close,n_days", {}),
        (reports.run_car_avg_price_valid, "ad", "car,avg_price", {"quarantine_path": "q"}),
        (reports.run_stock_monthly_avg_close_valid, "quote", "month,avg_price", {"left_out_path": "q", "year": "2020"}),
        (reports.run_stock_rows_per_date, "quote", "trade_date,n", {"rejected_path": "q", "fmt": "parquet"}),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_reports_from_tables(spark, tmp_path, job, table, header, extra):
    src = os.path.join(data_dir("sf0.001"), TABLES[table])
    extra = {k: (str(tmp_path / v) if k.endswith("_path") else v) for k, v in extra.items()}
    out = job(spark, src, str(tmp_path / "report"), **extra)
    assert out == str(tmp_path / "report.csv")
    text = open(out, encoding="utf-8").read().splitlines()
    assert text[0] == header and len(text) > 1
    for key, path in extra.items():
        if key.endswith("_path"):
            assert spark.read.parquet(path).count() > 0


def test_line_folders_and_merges(spark, tmp_path):
    ads = os.path.join(data_dir("sf0.001"), "ad_lines.parquet")
    quotes = os.path.join(data_dir("sf0.001"), "quote_lines.parquet")
    out = reports.run_car_budget_listings_valid(spark, ads, str(tmp_path / "budget"), fmt="parquet")
    assert spark.read.text(out).count() > 0
    out = reports.run_stock_open_at_most(spark, quotes, str(tmp_path / "open"), valid_only=True, fmt="parquet")
    assert spark.read.text(out).count() > 0
    table = reports.run_quote_upsert(spark, quotes, str(tmp_path / "quotes"))
    first = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    reports.run_quote_upsert(spark, quotes, table)
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == first
    table = reports.run_ad_latest_delivery(spark, ads, str(tmp_path / "files"), num_buckets=4)
    assert spark.read.parquet(table).count() > 0


def test_cli_report_of_any_table_job(spark, tmp_path):
    main(["report", "--name", "ticker_quote_flags", "--input", data_dir("sf0.001"), "--output", str(tmp_path / "flags")])
    text = open(tmp_path / "flags.csv").read().splitlines()
    assert text[0] == "ticker,n_days,n_high_below_low,n_close_outside,n_zero_volume" and len(text) > 1
    with pytest.raises(ValueError):
        reports.run_report(spark, data_dir("sf0.001"), str(tmp_path / "x"), "no_such_job")


def test_cli_open_filter_skips_or_fails(spark, tmp_path):
    # Made-up quote file with one unreadable Open.
    (tmp_path / "q.csv").write_text(QUOTES + "\n2020-03-04,null,null,null,null,null,null\n")
    main(["stock_open_at_most", "--input", str(tmp_path / "q.csv"), "--output", str(tmp_path / "kept"),
          "--skip-unreadable"])
    assert sorted(r.value.split(",")[0] for r in spark.read.text(str(tmp_path / "kept")).collect()) == [
        "2020-03-02", "2021-03-01"]
    with pytest.raises(PySparkException, match="null"):
        main(["stock_open_at_most", "--input", str(tmp_path / "q.csv"), "--output", str(tmp_path / "strict")])


def test_row_jobs_write_a_folder_and_lists_are_counted_by_kind(spark, tmp_path):
    out = reports.run_report(spark, data_dir("sf0.001"), str(tmp_path / "rows"), "ad_ingest")
    assert os.path.isdir(out) and spark.read.option("header", True).csv(out).count() > 0
    pair_lines = os.path.join(data_dir("sf0.001"), "pair_lines.parquet")
    table = spark.read.parquet(pair_lines)
    for kind in ("make_price", "month_mean"):
        expected = table.where(table.kind == kind).count()
        assert reports.run_token_frequency(spark, pair_lines, "parquet", kind) == expected
    with pytest.raises(ValueError):
        reports.run_token_frequency(spark, pair_lines, "parquet")


def test_logged_lines_reach_the_log(tmp_path):
    """A session of its own, so that the workers' standard error can be read."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(reports.__file__)))
    code = (
        "from pyspark.sql import SparkSession\n"
        "from pricelens.operators import pass_logged\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "rows = pass_logged(spark.createDataFrame([('Opel,1',), ('Opel,1',)], 'value STRING')).collect()\n"
        "assert [r.value for r in rows] == ['Opel,1'] * 2\n"
    )
    env = os.environ | {"PYTHONPATH": os.path.dirname(root)}
    done = subprocess.run([sys.executable, "-c", code], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stderr.count("INFO pricelens.results: Opel,1") == 2
