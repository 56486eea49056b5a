"""Jobs over each ticker's series of corrected daily quotes: adjustments, longest runs and peers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelens.functions import QUOTE_HEADER
from pricelens.plans.stocks import QUOTE_UPSERT_LATEST_SQL, latest_quotes
from pricelens.plans.validation import valid_quotes

#: Tickers whose returns one task compares with those of as many others.
BLOCK_TICKERS = 1024


def _by_day() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def ticker_adjustments(lines: DataFrame, tolerance: float = 0.0001, header: str = QUOTE_HEADER) -> DataFrame:
    """Days on which the ratio of adjusted to raw close changed, as it does for a split or
    dividend: ``ticker``, ``trade_date`` and ``ratio``, the factor before divided by the new one.

    Factors agree if they differ by at most ``tolerance`` times the larger.  A day that
    stands alone between two days that agree with each other is a misprint and left out."""
    days = latest_quotes(valid_quotes(lines, header)).where("close > 0 and adj_close > 0")
    days = days.select("ticker", "trade_date", (F.col("adj_close") / F.col("close")).alias("factor"))

    def agree(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= tolerance * F.greatest(a, b)

    own, before, after = F.col("factor"), F.col("before"), F.col("after")
    near = days.withColumn("before", F.lag("factor").over(_by_day())).withColumn("after", F.lead("factor").over(_by_day()))
    misprint = agree(before, after) & ~agree(own, before) & ~agree(own, after)
    kept = near.where(~F.coalesce(misprint, F.lit(False))).withColumn("before", F.lag("factor").over(_by_day()))
    return kept.where(~agree(own, before)).select("ticker", "trade_date", (before / own).alias("ratio"))


def ticker_longest_runs(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per ticker and direction (``up``, ``down``): the longest unbroken series of days that
    close above (below) the day before, the earliest of equal ones, with its dates,
    ``n_days`` and ``change``, its last close against that of the day before it."""
    closes = latest_quotes(valid_quotes(lines, header)).where("close > 0").select("ticker", "trade_date", "close")
    moves = closes.withColumn("before", F.lag("close").over(_by_day())).withColumn("move", F.signum(F.col("close") - F.col("before")))
    turns = (~F.col("move").eqNullSafe(F.lag("move").over(_by_day()))).cast("int")
    runs = moves.withColumn("run", F.sum(turns).over(_by_day())).where("move <> 0").groupBy("ticker", "move", "run").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
        F.min_by("before", "trade_date").alias("base"), F.max_by("close", "trade_date").alias("top"))
    longest = runs.groupBy("ticker", "move").agg(
        F.max_by(F.struct("first_date", "last_date", "n_days", (F.col("top") / F.col("base") - 1).alias("change")),
                 F.struct("n_days", -F.unix_date("first_date"))).alias("run"))
    return longest.select("ticker", F.when(F.col("move") > 0, "up").otherwise("down").alias("direction"), "run.*")


def _correlations(x: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient of each row of ``x`` with each of ``y`` over the columns that both
    have (others are NaN), and the number of these.  NaN: fewer than ``least``, or a side without change."""
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    with np.errstate(all="ignore"):
        both = x @ y.T - sum_x * sum_y / n
        var_x, var_y = (x**2) @ has_y.T - sum_x**2 / n, has_x @ (y**2).T - sum_y**2 / n
        # Equal returns leave rounding errors only.
        flat = (var_x <= 1e-12 * ((x**2) @ has_y.T)) | (var_y <= 1e-12 * (has_x @ (y**2).T))
        return np.where((n >= least) & ~flat, both / np.sqrt(var_x * var_y), np.nan), n


def _meetings(series: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Two copies of ``series`` dealt so that any two blocks of tickers meet once (``block``
    is at most ``other``)."""
    own, last = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"), F.lit(blocks - 1).cast("int")
    left = series.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.col("block"), last)))
    right = series.withColumn("other", own).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other"))))
    return left, right


def ticker_peers(lines: DataFrame, k: int = 5, least: int = 60, header: str = QUOTE_HEADER) -> DataFrame:
    """The ``k`` tickers whose daily returns move most like each ticker's: ``ticker``, ``rank``,
    ``peer``, ``correlation`` and ``n_dates``, the days on which both have a return.

    Tickers with fewer than ``least`` common days, or without change on them, aren't
    compared.  Ties go to the first name.  Every ticker is compared with all others: two
    blocks of tickers meet in one task, which keeps only the best peers of each ticker."""
    closes = latest_quotes(valid_quotes(lines, header)).where("close > 0").select("ticker", "trade_date", "close")
    returns = closes.withColumn("change", F.col("close") / F.lag("close").over(_by_day()) - 1).where("change is not null")
    series = returns.groupBy("ticker").agg(F.collect_list(F.unix_date("trade_date")).alias("days"), F.collect_list("change").alias("changes"))
    blocks = series.count() // BLOCK_TICKERS + 1
    left, right = _meetings(series, blocks)

    def best(names: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray) -> list[tuple]:
        rows = []
        for i, ticker in enumerate(names):
            able = np.flatnonzero(~np.isnan(found[i]) & (peers != ticker))
            rows += [(ticker, peers[j], found[i, j], int(n[i, j])) for j in sorted(able, key=lambda j: (-found[i, j], peers[j]))[:k]]
        return rows

    def compare(key: tuple[int, int], asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        columns = ["ticker", "peer", "correlation", "n_dates"]
        if not len(asked) or not len(others):
            return pd.DataFrame([], columns=columns)
        days = np.unique(np.concatenate([*asked["days"], *others["days"]]))

        def matrix(rows: pd.DataFrame) -> np.ndarray:
            out = np.full((len(rows), len(days)), np.nan)
            for i, (at, changes) in enumerate(zip(rows["days"], rows["changes"])):
                out[i, np.searchsorted(days, at)] = changes
            return out

        found, n = _correlations(matrix(asked), matrix(others), least)
        names, peers = asked["ticker"].to_numpy(), others["ticker"].to_numpy()
        rows = best(names, peers, found, n)
        if key[0] != key[1]:
            rows += best(peers, names, found.T, n.T)
        return pd.DataFrame(rows, columns=columns)

    found = left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInPandas(
        compare, "ticker string, peer string, correlation double, n_dates long")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "peer", "correlation", "n_dates")


# ---- reference SQL (DuckDB dialect) for tests --------------------------------

TICKER_ADJUSTMENTS_SQL = f"""
WITH daily AS ({QUOTE_UPSERT_LATEST_SQL}),
days AS (SELECT ticker, trade_date, adj_close / close AS f FROM daily WHERE close > 0 AND adj_close > 0),
near AS (
    SELECT *, lag(f) OVER w AS b, lead(f) OVER w AS a FROM days WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
kept AS (
    SELECT ticker, trade_date, f, lag(f) OVER (PARTITION BY ticker ORDER BY trade_date) AS b FROM near
    WHERE a IS NULL OR b IS NULL OR abs(a - b) > 0.0001 * greatest(a, b)
       OR abs(f - b) <= 0.0001 * greatest(f, b) OR abs(f - a) <= 0.0001 * greatest(f, a)
)
SELECT ticker, trade_date, b / f AS ratio FROM kept WHERE abs(f - b) > 0.0001 * greatest(f, b)
"""
TICKER_LONGEST_RUNS_SQL = f"""
WITH daily AS ({QUOTE_UPSERT_LATEST_SQL}),
moves AS (
    SELECT ticker, trade_date, close, lag(close) OVER w AS before, sign(close - lag(close) OVER w) AS move,
           row_number() OVER w AS i
    FROM daily WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
islands AS (SELECT *, i - row_number() OVER (PARTITION BY ticker, move ORDER BY trade_date) AS island FROM moves)
SELECT ticker, CASE WHEN move > 0 THEN 'up' ELSE 'down' END AS direction, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(*) AS n_days, arg_max(close, trade_date) / arg_min(before, trade_date) - 1 AS change
FROM islands WHERE move <> 0 GROUP BY ticker, move, island
QUALIFY row_number() OVER (PARTITION BY ticker, move ORDER BY count(*) DESC, min(trade_date)) = 1
"""
TICKER_PEERS_SQL = f"""
WITH daily AS ({QUOTE_UPSERT_LATEST_SQL}),
moves AS (
    SELECT ticker, trade_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM daily WHERE close > 0
),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, corr(a.r, b.r) AS correlation, count(*) AS n_dates
    FROM moves a JOIN moves b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker AND a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank, peer, correlation, n_dates
FROM pairs QUALIFY rank <= 5
"""
