"""Percentiles, usual prices, misspelt makes, delivery differences, history and alerts against
plain models.  All lines that the tests add are made up."""

import datetime as dt
import math
import random
import subprocess
import sys
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from pricelens.plans import car_prices, delivery_diff, make_typos, quote_history
from pricelens.plans import table_queries as tq
from pricelens.plans.cars import car_listing_counts_latest
from pricelens.sources import read_table
from pricelens.streaming import publish_running, raise_arrival_alerts, read_running
from support import data_dir, duck_rows

AD = "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ, source STRING"
QUOTE = "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ"
DAY = dt.datetime(2021, 1, 1)


def test_percentiles_stay_within_one_percent_and_follow_new_deliveries(spark, tmp_path):
    lines, table = read_table(spark, data_dir("sf0.01"), "ad_lines"), str(tmp_path / "sketches")
    middle = lines.agg({"landed_at": "max"}).first()[0] - dt.timedelta(days=60)
    for part in (lines.where(lines.landed_at > middle), lines.where(lines.landed_at <= middle), lines.where(lines.landed_at > middle)):
        car_prices.update_price_sketches(part, table, 4)
    prices = defaultdict(list)
    for r in car_prices.current_prices(lines).collect():
        prices[r.car].append(r.price)
    found = {r.car: r for r in car_prices.read_price_percentiles(spark, table).collect()}
    assert found.keys() == prices.keys()
    for car, r in found.items():
        own = np.array(prices[car])
        assert r.n == len(own)
        for share, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert value in own and (own < value).sum() <= (share + 0.01) * r.n and (own <= value).sum() >= (share - 0.01) * r.n


def test_an_empty_delivery_replaces_a_files_prices(spark, tmp_path):
    rows = [("a", 1, "Opel,5", DAY, None), ("b", 1, "Opel,9", DAY, None), ("a", 1, "car,price", DAY + dt.timedelta(1), None)]
    for row in rows:
        car_prices.update_price_sketches(spark.createDataFrame([row], AD), str(tmp_path / "t"), 2)
    assert [tuple(r) for r in car_prices.read_price_percentiles(spark, str(tmp_path / "t")).collect()] == [("Opel", 1, 9.0, 9.0, 9.0)]


def test_fair_price_ignores_the_ads_own_price_and_beats_the_median(spark):
    rows = tq.car_fair_price(spark, data_dir("sf0.01")).collect()
    price, fair = np.array([r.price for r in rows]), np.array([r.fair_price for r in rows])
    assert (price > 0).all() and (fair > 0).all() and np.isfinite(fair).all()
    assert np.abs(np.log(fair / price)).mean() <= 0.8 * np.abs(np.log(np.median(price) / price)).mean()
    ads = [("f", i, f"Opel,{100 + i},,,,,,,Corsa", DAY, None) for i in range(30)] + [("f", 31, "Ford", DAY, None), ("f", 32, "Fiat,7", DAY, None)]
    first = {r.line_no: r.fair_price for r in car_prices.car_fair_price(spark.createDataFrame(ads, AD)).collect()}
    ads[3] = ("f", 3, "Opel,9999999,,,,,,,Corsa", DAY, None)
    second = {r.line_no: r.fair_price for r in car_prices.car_fair_price(spark.createDataFrame(ads, AD)).collect()}
    assert len(first) == 31 and first[3] == second[3] and first != second
    assert car_prices.car_fair_price(spark.createDataFrame(ads[:1], AD)).first().fair_price == 1.0


def one_edit(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_make_typos_equal_all_pairs(spark):
    pick = random.Random(6)
    makes = {"".join(pick.choice("abé😀") for _ in range(pick.randrange(1, 5))): pick.randrange(1, 9) for _ in range(150)}
    makes |= {"skorna": 3, "škorna": 7, "ford": 9, "frod": 2, "forrd": 9, "x" * 2000: 1, "x" * 2001: 2}
    expected = set()
    for car, n in makes.items():
        close = [(-m, other) for other, m in makes.items() if m > n and one_edit(car, other)]
        if close:
            expected.add((car, n, min(close)[1], -min(close)[0]))
    found = make_typos.car_make_typos(spark.createDataFrame(list(makes.items()), "car STRING, n LONG"))
    assert {tuple(r) for r in found.collect()} == expected
    lines = spark.createDataFrame([(v,) for v in ("Škoda,1", " škoda ,2", "Škoda", "skoda", "", "car,price", ",5")], "value STRING")
    assert {tuple(r) for r in make_typos.car_make_typos(make_typos.make_counts_folded(lines)).collect()} == {("skoda", 1, "škoda", 3)}


def longest_series(old, new):
    """All longest series by plain recursion; the first by positions."""
    best = {}
    for i in range(len(old), -1, -1):
        for j in range(len(new), -1, -1):
            if i == len(old) or j == len(new):
                best[i, j] = (0, [])
            else:
                options = [best[i + 1, j], best[i, j + 1]]
                if old[i] == new[j]:
                    n, rest = best[i + 1, j + 1]
                    options.append((n - 1, [(i, j), *rest]))
                best[i, j] = min(options)
    return best[0, 0][1]


def test_common_lines_are_the_first_longest_series(monkeypatch):
    monkeypatch.setattr(delivery_diff, "BAND", 1)
    pick = np.random.default_rng(5)
    for _ in range(300):
        old, new = pick.integers(0, 4, pick.integers(0, 12)), pick.integers(0, 4, pick.integers(0, 12))
        assert delivery_diff.common_lines(old, new) == longest_series(list(old), list(new))


def test_delivery_diff_pairs_lines_between_kept_ones(spark):
    at = lambda i: DAY + dt.timedelta(i)
    first, second, third = ["h", "a", "b", "c", "", "d"], ["h", "new", "a", "B", "C", "more", "", "d"], ["a"]
    rows = [("f", i + 1, v, at(k)) for k, lines in enumerate((first, second, third)) for i, v in enumerate(lines)]
    rows += [rows[0], ("g", 1, "x", at(0)), ("same", 1, "x", at(0)), ("same", 1, "x", at(4))]
    found = delivery_diff.delivery_diff(spark.createDataFrame(rows, QUOTE))
    got = {(r.landed_at, r.change, r.old_line_no, r.new_line_no, r.old_value, r.new_value) for r in found.collect()}
    assert got == {
        (at(1), "added", None, 2, None, "new"), (at(1), "changed", 3, 4, "b", "B"), (at(1), "changed", 4, 5, "c", "C"),
        (at(1), "added", None, 6, None, "more"), (at(2), "removed", 1, None, "h", None), (at(2), "removed", 2, None, "new", None),
        *((at(2), "removed", i, None, second[i - 1], None) for i in range(4, 9)),
    }
    assert delivery_diff.delivery_diff(spark.createDataFrame([], QUOTE)).count() == 0
    assert tq.delivery_diff(spark, data_dir("odd")).where("change is null or old_value = new_value").count() == 0


def test_history_merges_in_any_order_and_gives_past_quotes(spark, tmp_path):
    tables = data_dir("odd")
    lines, table = read_table(spark, tables, "quote_lines"), str(tmp_path / "history")
    for i in (2, 0, 1, 0):
        quote_history.update_quote_history(lines.where(f"pmod(hash(landed_at), 3) = {i}"), table)
    history = quote_history.read_quote_history(spark, table)
    assert Counter(map(tuple, history.collect())) == Counter(map(tuple, tq.quote_history(spark, tables).collect()))
    moment = lines.selectExpr("percentile_approx(unix_micros(landed_at::timestamp), 0.6)").first()[0]
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=moment)
    from pricelens.plans.stocks import quote_upsert_latest
    expected = quote_upsert_latest(lines.where(lines.landed_at <= moment)).drop("landed_at").collect()
    assert Counter(map(tuple, quote_history.quotes_known_at(history, moment).collect())) == Counter(map(tuple, expected))


def expected_alerts(rows):
    landed, last = {}, max(at for *_, at in rows)
    for file, *_, at in rows:
        parts = file.split("/")
        if len(parts) == 3 and parts[2].endswith(".csv") and len(parts[2]) == 8:
            key = parts[1], int(parts[2][:4])
            landed[key] = min(at, landed.get(key, at))
    due = lambda year: dt.datetime(year + 1, 1, 10)
    return sorted((ticker, year + 1, due(year + 1)) for (ticker, year), at in landed.items()
                  if at < due(year + 1) <= last and landed.get((ticker, year + 1), dt.datetime.max) >= due(year + 1))


@pytest.mark.parametrize("size", [1, 3, 100])
def test_alerts_do_not_depend_on_batches_and_restarts(spark, tmp_path, size):
    day = lambda *args: dt.datetime(*args)
    rows = [("quotes/A/2019.csv", day(2020, 1, 5)), ("quotes/B/2019.csv", day(2020, 1, 9, 23, 59, 59, 999999)), ("quotes/C/2019.csv", day(2020, 1, 10)),
            ("other/A/2020.csv", day(2020, 2, 1)), ("quotes/A/2020.csv", day(2021, 1, 9)), ("quotes/A/2020.csv", day(2021, 1, 9)),
            ("quotes/B/2020.csv", day(2021, 1, 10)), ("quotes/D/2020.csv", day(2021, 1, 10)), ("quotes/D/x/2020.csv", day(2021, 1, 11)),
            ("quotes/E/2021.csv", day(2022, 1, 10)), ("quotes/A/2019.csv", day(2022, 3, 1))]
    rows = [(file, 1, "", at) for file, at in rows]
    landing, alerts, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], QUOTE).coalesce(1).write.mode("append").parquet(landing)
        if i + size >= len(rows) or i % 2:
            query = raise_arrival_alerts(spark.readStream.schema(QUOTE).option("maxFilesPerTrigger", 1).parquet(landing), alerts, checkpoint)
            query.awaitTermination()
            assert query.exception() is None
    assert sorted(map(tuple, spark.read.parquet(alerts).collect())) == expected_alerts(rows)


def test_a_stream_that_starts_over_is_read_at_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i in range(3):
        spark.createDataFrame([(f"line {i}",)], "value STRING").coalesce(1).write.mode("append").parquet(landing)
    for run, files in (("first", 1), ("second", 100)):
        stream = spark.readStream.schema("value STRING").option("maxFilesPerTrigger", files).parquet(landing)
        publish_running(stream.groupBy().count().selectExpr("count", f"'{run}' AS run"), out, str(tmp_path / run)).awaitTermination()
        assert [tuple(r) for r in read_running(spark, out).collect()] == [(3, run)]


def test_lines_of_commas_alone_count_under_an_empty_make(spark):
    rows = [("a", 1, ",,,", DAY, None), ("a", 2, "Opel", DAY, None), ("b", 1, ",,,", DAY, None), ("b", 1, "x", DAY + dt.timedelta(1), None)]
    found = car_listing_counts_latest(spark.createDataFrame(rows, AD)).collect()
    assert {tuple(r) for r in found} == {("", 1), ("Opel", 1), ("x", 1)}


def test_rejected_lines_are_logged(tmp_path):
    """In a process of its own, whose standard error holds the executors' log."""
    (tmp_path / "ads.csv").write_text("car,price,first\nOpel,1\n\ncar,price,second\n")
    code = (
        "from pyspark.sql import SparkSession\n"
        "from pricelens.plans.reports import run_split_header\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"run_split_header(spark, '{tmp_path}/ads.csv', '{tmp_path}/kept', '{tmp_path}/rejected')\n"
        "print(sorted(tuple(r) for r in spark.read.parquet(" f"'{tmp_path}/rejected').collect()))\n"
        "print(spark.read.text(" f"'{tmp_path}/kept').collect())\n"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert "[('', 'blank'), ('car,price,first', 'header'), ('car,price,second', 'header')]" in done.stdout and "Opel,1" in done.stdout
    for line in ("car,price,first", "car,price,second"):
        assert done.stderr.count(f"INFO pricelens.results: {line}\n") == 1


def test_merging_sketches_reads_new_lines_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("ads/a.csv", i, "Ford,100", dt.datetime(2021, 1, 1), "a") for i in range(50)]
    lines = spark.createDataFrame(rows, AD)
    car_prices.update_price_sketches(lines.mapInPandas(count, lines.schema), str(tmp_path / "t"), 2)
    assert read.value == 50
