"""Comparing all tickers block by block."""

import datetime as dt
import random

from pricelens.plans import ticker_series


def test_blocks_meet_once_and_find_the_same_peers(spark, monkeypatch):
    series = spark.range(40).selectExpr("concat('T', id) AS ticker")
    left, right = ticker_series._meetings(series, 4)
    assert left.count() + right.count() == 40 * (4 + 1)

    pick = random.Random(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(70)]
    rows = [(f"quotes/T{t:02}/2020.csv", i, ",".join([str(day), *[str(pick.randrange(50, 99))] * 5, "1"]), dt.datetime(2021, 1, 1))
            for t in range(12) for i, day in enumerate(days)]
    lines = spark.createDataFrame(rows, "file STRING, line_no LONG, value STRING, landed_at TIMESTAMP_NTZ")

    def peers():
        return sorted((r.ticker, r.rank, r.peer, round(r.correlation, 9), r.n_dates) for r in ticker_series.ticker_peers(lines).collect())

    whole = peers()
    monkeypatch.setattr(ticker_series, "BLOCK_TICKERS", 5)
    assert len(whole) == 60 and peers() == whole
