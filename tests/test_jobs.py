"""The jobs on small invented inputs with hand-worked results."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException

from pricelens.functions import QUOTE_HEADER
from pricelens.plans import cars, pairs, stocks

# Invented car ad lines, with a blank line, headers and an empty make.
CAR_ADS = [
    "car,price", "Ford,9000", "Ford,10000", "Ford,10000.01", "Ford,0", "", "Tesla,-5",
    "ford,100", "BMW,8000", "Land Rover,42000.5", "car,price", "TATA,7500,extra",
    "sidecar,priceless", ",300",
]
# Invented daily quotes: a repeated date, two years of March.
STOCK = [
    QUOTE_HEADER,
    "2020-03-02,10.0,13.0,9.0,12.0,11.5,100",
    "2020-03-03,0,15.0,0,14.0,13.5,200",
    "2020-04-01,10000.0,10001.0,19.0,20.0,19.5,300",
    "2020-04-01,10000.5,10001.0,29.0,30.0,29.5,400",
    "2021-03-01,39.0,41.0,38.0,40.0,39.5,500",
]
PAIRS = ["Opel,4200", "Fiat,4200", "Seat,4200.0", "Opel,9100.25"]


def test_car_avg_price(lines):
    got = {r.car: r.avg_price for r in cars.car_avg_price(lines(CAR_ADS)).collect()}
    assert got == pytest.approx({"Ford": 7250.0025, "Tesla": -5.0, "ford": 100.0, "BMW": 8000.0,
                                 "Land Rover": 42000.5, "TATA": 7500.0, "": 300.0})


@pytest.mark.parametrize("line", ["Kia,oops", "Ford,", ",", " ", '"Ford, Inc",5'])
def test_car_avg_price_fails_on_unreadable_price(lines, line):
    with pytest.raises(PySparkException):
        cars.car_avg_price(lines(["car,price", line])).collect()


def test_car_avg_price_reads_nan_and_negative_zero(lines):
    got = {r.car: r.avg_price for r in cars.car_avg_price(lines(["Ford,NaN", "Kia,-0.0", "X, 12", "Y,1e3"])).collect()}
    assert math.isnan(got["Ford"]) and got["Kia"] == 0.0 and got["X"] == 12.0 and got["Y"] == 1000.0


def test_car_listing_counts(lines):
    counts, rejected = cars.car_listing_counts(lines(CAR_ADS + ["Kia,oops", " "]))
    got = {r.car: r.n for r in counts.collect()}
    assert got == {"Ford": 4, "Tesla": 1, "ford": 1, "BMW": 1, "Land Rover": 1, "TATA": 1, "": 1,
                   "Kia": 1, " ": 1}
    assert sorted(r.reason for r in rejected.collect()) == ["blank", "header", "header", "header"]


def test_car_budget_listings(lines):
    got = sorted(r.value for r in cars.car_budget_listings(lines(CAR_ADS)).collect())
    assert got == sorted(["Ford,9000", "Ford,10000", "Tesla,-5", "TATA,7500,extra"])
    with pytest.raises(PySparkException):
        cars.car_budget_listings(lines(["Ford,oops"])).collect()
    valid = cars.car_budget_listings_valid(lines(CAR_ADS + ["Ford,oops", "Ford,NaN"]))
    assert sorted(r.value for r in valid.collect()) == got


def test_ad_validation_jobs(spark):
    # The made-up ad lines above plus unreadable prices, all in one delivery.
    rows = [("f", i, v, None) for i, v in enumerate(CAR_ADS + ["Ford,oops", "Ford", "Ford,NaN"])]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, source STRING")
    df = df.selectExpr("file", "line_no", "value", "TIMESTAMP_NTZ'2021-01-01 00:00:00' AS landed_at", "source")
    listings, quarantine = cars.ad_ingest(df)
    assert listings.count() == 10
    assert sorted((r.value, r.reason) for r in quarantine.collect()) == [
        ("Ford", "no_price"), ("Ford,NaN", "bad_price"), ("Ford,oops", "bad_price")]
    reasons = {r.reason: r.n for r in cars.ad_reject_counts(df).collect()}
    assert reasons == {"blank": 1, "header": 3, "ok": 10, "bad_price": 2, "no_price": 1}
    summary = {r.car: (r.n_lines, r.n_priced) for r in cars.car_make_summary(df).collect()}
    assert summary["Ford"] == (7, 4)
    (files,) = cars.ad_file_summary(df).collect()
    assert (files.n_lines, files.n_blank, files.n_header, files.n_data, files.n_priced) == (17, 1, 3, 13, 10)


def test_stock_monthly_avg_close(lines):
    got = {r.month: r.avg_price for r in stocks.stock_monthly_avg_close(lines(STOCK)).collect()}
    assert got == {"03": 22.0, "04": 25.0}
    got = {r.month: r.avg_price for r in stocks.stock_monthly_avg_close(lines(STOCK), year="2020").collect()}
    assert got == {"03": 13.0, "04": 25.0}
    means, left_out = stocks.stock_monthly_avg_close_valid(lines(STOCK + ["2020-05-01,1,1,1"]), year="2020")
    assert {r.month: r.avg_price for r in means.collect()} == {"03": 13.0, "04": 25.0}
    assert [r.reason for r in left_out.collect()] == ["no_close"]


def test_stock_rows_per_date_and_open_filter(lines):
    counts, rejected = stocks.stock_rows_per_date(lines(STOCK + [""]))
    got = {r.trade_date: r.n for r in counts.collect()}
    assert got == {"2020-03-02": 1, "2020-03-03": 1, "2020-04-01": 2, "2021-03-01": 1}
    assert sorted(r.reason for r in rejected.collect()) == ["blank", "header"]
    kept = sorted(r.value for r in stocks.stock_open_at_most(lines(STOCK)).collect())
    assert [v.split(",")[-1] for v in kept] == ["100", "300", "500"]


def test_quote_jobs(spark):
    # Made-up quote deliveries: a correction, a null day, an impossible date, a short line.
    rows = [
        ("quotes/ABC/2020.csv", 1, QUOTE_HEADER, "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 2, "2020-03-02,1,2,0.5,1.5,1.5,10", "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 3, "2020-03-03,1,2,0.5,2.5,2.5,10", "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 4, "2020-03-03,1,2,0.5,3.5,3.5,10", "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 3, "2020-03-02,1,2,0.5,9.5,9.5,10", "2021-02-01 00:00:00"),
        ("quotes/ABC/2020.csv", 5, "2020-03-04,null,null,null,null,null,null", "2021-02-01 00:00:00"),
        ("quotes/ABC/2020.csv", 6, "2020-02-30,1,2,0.5,1,1,1", "2021-02-01 00:00:00"),
        ("quotes/ABC/2020.csv", 7, "2020-03-05,1,2,0.5", "2021-02-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at STRING")
    df = df.selectExpr("file", "line_no", "value", "to_timestamp_ntz(landed_at) AS landed_at")
    quotes, quarantine = stocks.quote_ingest(df)
    assert quotes.count() == 4
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_date", "bad_number", "field_count"]
    latest = {str(r.trade_date): r.close for r in stocks.quote_upsert_latest(df).collect()}
    assert latest == {"2020-03-02": 9.5, "2020-03-03": 3.5}
    (monthly,) = stocks.ticker_monthly_avg_close(df).collect()
    assert (monthly.ticker, monthly.month, monthly.avg_close, monthly.n_days) == ("ABC", "2020-03", 6.5, 2)
    (summary,) = stocks.quote_file_summary(df.where("landed_at < TIMESTAMP_NTZ'2021-02-01 00:00:00'")).collect()
    assert (summary.n_lines, summary.n_header, summary.n_valid, summary.n_bad_number) == (4, 1, 3, 0)
    dups = [(r.trade_date, r.n) for r in stocks.duplicate_trade_dates(df).collect()]
    assert dups == [("2020-03-03", 2)]
    # Only the month text and a readable close matter here, not a real date.
    by_file = sorted((r.month, r.avg_close, r.n) for r in stocks.stock_monthly_avg_close_by_file(df).collect())
    assert by_file == [("02", 1.0, 1), ("03", 9.5, 1)]


def test_pair_frequencies(spark, lines):
    assert sorted(r.value for r in pairs.token_frequency(lines(PAIRS)).collect()) == sorted(
        ["4200:2", "4200.0:1", "9100.25:1"])
    df = spark.createDataFrame([(1, v) for v in PAIRS] + [(2, "A,1"), (2, "A,1")], "list_id BIGINT, value STRING")
    got = sorted(tuple(r) for r in pairs.pair_price_frequency_by_list(df).collect())
    assert got == [(1, "4200", 2), (1, "4200.0", 1), (1, "9100.25", 1), (2, "1", 2)]
    means = {r.car: r.avg_price for r in pairs.pair_mean_by_key(lines(PAIRS)).collect()}
    assert means == {"Opel": (4200 + 9100.25) / 2, "Fiat": 4200.0, "Seat": 4200.0}


def test_ticker_candles_and_flags(spark):
    # Made-up quotes with High below Low, a close outside the range and zero volume.
    rows = [
        ("quotes/ABC/2020.csv", 1, "2020-03-03,5,9,4,8,8,0", "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 2, "2020-03-02,3,4,6,5,5,10", "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 3, "2020-03-31,7,20,1,9,9,10", "2021-01-01 00:00:00"),
        ("quotes/ABC/2020.csv", 3, "2020-03-31,7,20,1,11,11,10", "2021-02-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at STRING")
    df = df.selectExpr("file", "line_no", "value", "to_timestamp_ntz(landed_at) AS landed_at")
    (candle,) = stocks.ticker_monthly_ohlc(df).collect()
    assert tuple(candle) == ("ABC", "2020-03", 3.0, 20.0, 1.0, 11.0, 3)
    (flags,) = stocks.ticker_quote_flags(df).collect()
    assert tuple(flags) == ("ABC", 3, 1, 1, 1)


def test_ad_price_corrections(spark):
    # Made-up deliveries of one file: a price changed twice, a line listed twice.
    rows = [
        ("ads/a.csv", 1, "Ford,100", "2021-01-01 00:00:00"),
        ("ads/a.csv", 2, "Kia,5", "2021-01-01 00:00:00"),
        ("ads/a.csv", 1, "Ford,150", "2021-02-01 00:00:00"),
        ("ads/a.csv", 2, "Kia,5", "2021-02-01 00:00:00"),
        ("ads/a.csv", 1, "Ford,160", "2021-03-01 00:00:00"),
        ("ads/a.csv", 2, "Kia,5", "2021-03-01 00:00:00"),
        ("ads/a.csv", 2, "Kia,5", "2021-03-01 00:00:00"),
        ("ads/b.csv", 1, "Ford,1", "2021-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at STRING")
    df = df.selectExpr("file", "line_no", "value", "to_timestamp_ntz(landed_at) AS landed_at")
    got = [(r.file, r.line_no, r.previous_value, r.value) for r in cars.ad_price_corrections(df).collect()]
    assert got == [("ads/a.csv", 1, "Ford,150", "Ford,160")]


def test_car_price_outliers(lines, spark):
    # Made-up prices: twenty Fords near 10,000 and one with a digit too many
    # (with n values no z-score can exceed sqrt(n - 1), so n must be large enough).
    values = [f"Ford,{p}" for p in (9900, 10000, 10100, 9950, 10050, 10000, 9800, 10200, 10000, 9900) * 2]
    values += ["Ford,100000", "Kia,5", "Kia,oops"]
    rows = [("ads/f.csv", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")
    df = df.selectExpr("file", "line_no", "TIMESTAMP_NTZ'2021-01-01 00:00:00' AS landed_at", "value")
    got = [(r.car, r.price) for r in cars.car_price_outliers(df).collect()]
    assert got == [("Ford", 100000.0)]


def test_spellings_of_a_make_share_the_most_frequent_one(lines):
    """Made-up makes: composed and decomposed accents, a no-break space, a tie."""
    rows = ["Škoda,1"] * 2 + ["Škoda,1", "ŠKODA ,2", "Skoda", "bmw,1", "BMW", ",,,", "", "car,price"]
    found = {r.car: (r.n, r.main_car) for r in cars.car_make_spellings(lines(rows)).collect()}
    assert found == {
        "Škoda": (2, "Škoda"), "Škoda": (1, "Škoda"), "ŠKODA ": (1, "Škoda"), "Skoda": (1, "Skoda"),
        "bmw": (1, "BMW"), "BMW": (1, "BMW"), "": (1, ""),
    }


def test_gaps_are_open_days_missing_from_the_latest_delivery(spark):
    day, late = dt.date, dt.datetime(2020, 3, 1)
    rows = [("quotes/A/2020.csv", v, late) for v in ["Date", "2020-02-03", " 2020-01-30 ,null", "2020-02-30,1", ""]]
    rows += [("quotes/A/2020.csv", "2020-01-31,1", dt.datetime(2020, 2, 1)), ("quotes/B/2020.csv", "2020-01-31", late)]
    calendar = [(day(2020, 1, d), d != 25) for d in range(24, 32)] + [(day(2020, 2, d), d > 2) for d in range(1, 6)]
    found = stocks.ticker_daily_gaps(
        spark.createDataFrame(rows * 2, "file STRING, value STRING, landed_at TIMESTAMP_NTZ"),
        spark.createDataFrame(calendar * 2, "day DATE, is_open BOOLEAN"))
    assert [tuple(r) for r in found.collect()] == [("A", "quotes/A/2020.csv", late, day(2020, 1, 31))]
