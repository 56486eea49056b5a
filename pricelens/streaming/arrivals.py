"""Alerts for quote files that should have landed by now.

The file of a ticker's year is due on 10 January of the next year.  Each ticker's state
remembers when its files first landed and sets a timer for the next file that is due.  The
stream's clock is the landing time of all files, so a timer goes off as soon as any
file lands later, even if nothing arrives for that ticker.
"""

from __future__ import annotations

from calendar import timegm
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelens.streaming.running import _trigger

_FILE = r"^quotes/([^/]*)/([0-9]{4})\.csv$"


def due_millis(year: int) -> int:
    """When the file of ``year`` is due, in milliseconds since 1970."""
    return 1000 * timegm((year + 1, 1, 10, 0, 0, 0))


def _watch(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State: years of the ticker's files, when each first landed, and the years alerted."""
    years, times, alerted = map(list, state.get) if state.exists else ([], [], [])
    landed = dict(zip(years, times))
    now = state.getCurrentWatermarkMs() + 1
    for part in parts:
        for year, at in zip(part["year"].tolist(), part["landed"].tolist()):
            landed[year] = min(at, landed.get(year, at))
            now = max(now, at // 1000)
    wanted = [year + 1 for year, at in landed.items() if at < 1000 * due_millis(year + 1) <= landed.get(year + 1, float("inf"))]
    late = sorted(year for year in wanted if due_millis(year) <= now and year not in alerted)
    alerted += late
    state.update((list(landed), list(landed.values()), alerted))
    waiting = [due_millis(year) for year in wanted if year not in alerted]
    if waiting:
        # The watermark is a millisecond behind, and a timer goes off once it is passed.
        state.setTimeoutTimestamp(max(min(waiting) - 2, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"ticker": [key[0]] * len(late), "year": late}).astype({"year": "int32"})


def overdue_quote_files(lines: DataFrame) -> DataFrame:
    """A stream of alerts: ``ticker``, the missing file's ``year`` and ``due_at``.

    ``lines`` is a stream of quote lines in the order of ``landed_at``.  An alert is raised once, when the
    file of the year before had landed in time to expect the next.  File names of other forms are
    skipped."""
    named = lines.where(F.col("file").rlike(_FILE)).select(
        F.regexp_extract("file", _FILE, 1).alias("ticker"), F.regexp_extract("file", _FILE, 2).cast("int").alias("year"),
        F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', landed_at)").alias("landed"))
    timed = named.withColumn("clock", F.timestamp_micros("landed")).withWatermark("clock", "1 millisecond")
    late = timed.groupBy("ticker").applyInPandasWithState(
        _watch, "ticker string, year int", "years array<int>, times array<long>, alerted array<int>", "append", GroupStateTimeout.EventTimeTimeout)
    return late.select("ticker", "year", F.expr("make_timestamp_ntz(year + 1, 1, 10, 0, 0, 0)").alias("due_at"))


def raise_arrival_alerts(
    lines: DataFrame, alerts_path: str, checkpoint: str, *, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append the alerts of ``overdue_quote_files`` to the Parquet table ``alerts_path``.  A
    restart from the checkpoint neither loses nor repeats one."""
    writer = overdue_quote_files(lines).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(alerts_path)
