"""Running aggregates and filters over streams of landed lines.

The aggregates keep their state (sums and counts per key) in the query's
checkpoint, so a stopped query restarts where it left off without losing or
double-counting a line.  No watermark is set: late and re-delivered lines
count whenever they arrive.  After every micro-batch the full updated
result is published; the result has one row per make, month
or date, so it stays small while the input grows without bound.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.functions import CAR_HEADER, QUOTE_HEADER, first_field, is_data_line
from pricelens.operators import BUDGET_CEILING, BUDGET_MAKES, valid_price_at_most
from pricelens.operators.filters import key_in
from pricelens.plans.stocks import month_close
from pricelens.plans.validation import classify_ad_lines
from pricelens.sinks.files import exists, list_names, remove_own_folder


def car_price_running(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Per make: mean and number of readable prices so far."""
    valid = classify_ad_lines(lines, header, ["car", "price", "reason"]).where(F.col("reason") == "ok")
    return valid.groupBy("car").agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n"))


def car_counts_running(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Per make (field 0): number of non-blank, non-header lines so far."""
    data = lines.where(is_data_line("value", header)).select(first_field().alias("car"))
    return data.groupBy("car").agg(F.count(F.lit(1)).alias("n"))


def month_close_running(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per month number: mean close over readable quote lines so far."""
    used = month_close(lines, header, ["month", "close", "reason"]).where(F.col("reason") == "ok")
    return used.groupBy("month").agg(F.avg("close").alias("avg_price"))


def date_counts_running(lines: DataFrame, header: str = QUOTE_HEADER) -> DataFrame:
    """Per date text (field 0): number of quote data lines so far."""
    data = lines.where(is_data_line("value", header)).select(first_field().alias("trade_date"))
    return data.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"))


def budget_listings_filter(
    lines: DataFrame, makes=BUDGET_MAKES, ceiling: float = BUDGET_CEILING, header: str = CAR_HEADER
) -> DataFrame:
    """Raw lines of the given makes with a readable non-zero price of at
    most ``ceiling``; stateless, so it streams in append mode."""
    keep = is_data_line("value", header) & key_in(makes) & valid_price_at_most(ceiling)
    return lines.where(keep).select("value")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


#: Folders of published results, numbered in the order in which they were written.
VERSION = "version-"


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    """Names of all results, the newest first."""
    return sorted((n for n in list_names(spark, table_path) if n.startswith(VERSION)), reverse=True)


def read_running(spark: SparkSession, table_path: str) -> DataFrame:
    """The last complete result that ``publish_running`` wrote."""
    for name in _versions(spark, table_path):
        folder = posixpath.join(table_path, name)
        if exists(spark, posixpath.join(folder, "_SUCCESS")):
            return spark.read.parquet(folder)
    raise FileNotFoundError(f"no result is published in {table_path} yet")


def publish_running(
    result: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a running aggregate that publishes its complete result after each
    micro-batch; ``read_running`` reads it.

    Each result gets a folder of its own below ``table_path``, so readers find
    the last complete one while the next is written.  Numbers go on from the results
    already there, so a stream that starts over with a new checkpoint is read from its first
    result on.  Of this run's results the two newest stay."""
    own: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = next(iter(_versions(batch.sparkSession, table_path)), f"{VERSION}-1")
        folder = posixpath.join(table_path, f"{VERSION}{int(newest.removeprefix(VERSION)) + 1:012d}")
        batch.write.parquet(folder)
        own.append(folder)
        if len(own) > 2:
            remove_own_folder(batch.sparkSession, own.pop(0))

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def append_lines(
    lines: DataFrame,
    output_dir: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row's ``value`` as a text line to files in ``output_dir``.

    The file sink commits every micro-batch in its metadata log, so a
    restarted query never emits a row twice and readers of the folder only
    see committed files."""
    writer = (
        lines.select("value")
        .writeStream.format("text")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start(output_dir)
