"""Merging new rows into a keyed Parquet table, partition by partition.

A merge reads only the partitions that the incoming rows touch, unions their
current rows with the incoming ones and lets a resolve function keep the winners.
The result is staged in full inside the table folder before any partition is
replaced.  If a merge stops while it replaces partitions, the next one finds the
staged result and applies it first, so no older row is lost.  Resolve functions
that are idempotent (latest wins) make a replayed merge change nothing.

The table remembers its layout: merging with another one (say, another number of
buckets) would put a key in two places, so it is refused.  One writer at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from pricelens.sinks.files import exists, list_names, remove_own_folder, touch

#: Partition column of merged tables.
PART = "part"
#: Names that start with an underscore are invisible to readers of the table.
STAGED, APPLIED, LAYOUT = "_merge-", "_applied", "_layout-"


def _check_layout(spark: SparkSession, table_path: str, layout: str) -> None:
    known = [n.removeprefix(LAYOUT) for n in list_names(spark, table_path) if n.startswith(LAYOUT)]
    if known and known != [layout]:
        raise ValueError(f"{table_path} is laid out by {known[0]}, not by {layout}")
    if not known:
        touch(spark, posixpath.join(table_path, LAYOUT + layout))


def _apply(spark: SparkSession, staged: str, table_path: str) -> None:
    """Replace the partitions that the staged result has; repeating it is harmless."""
    (
        spark.read.option("basePath", staged).parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(table_path)
    )
    touch(spark, posixpath.join(staged, APPLIED))


def _recover(spark: SparkSession, table_path: str) -> int:
    """Apply the last staged result if a merge stopped before it was through.
    Returns the next merge's number."""
    merges = sorted(int(n.removeprefix(STAGED)) for n in list_names(spark, table_path) if n.startswith(STAGED))
    if not merges:
        return 0
    last = posixpath.join(table_path, f"{STAGED}{merges[-1]}")
    if exists(spark, posixpath.join(last, "_SUCCESS")) and not exists(spark, posixpath.join(last, APPLIED)):
        _apply(spark, last, table_path)
    return merges[-1] + 1


def merge_into_table(
    incoming: DataFrame,
    table_path: str,
    part: Column,
    layout: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``incoming`` into the table at ``table_path``.

    ``part`` gives a row's partition from columns that ``resolve`` groups on, so
    each group lives in one partition; ``layout`` names that rule.  ``resolve``
    gets the current rows of the touched partitions together with the incoming
    ones (without ``part``) and returns the rows to keep.  A missing or empty
    folder is a new table."""
    spark = incoming.sparkSession
    columns = incoming.columns
    number = _recover(spark, table_path)
    _check_layout(spark, table_path, layout)
    # One short value per touched partition reaches the driver.
    touched = [r[0] for r in incoming.select(part.cast("string").alias(PART)).distinct().collect()]
    if not touched:
        return
    combined = incoming
    if any(n.startswith(f"{PART}=") for n in list_names(spark, table_path)):
        stored = spark.read.parquet(table_path)
        current = stored.where(stored[PART].cast("string").isin(touched))
        combined = current.select(*columns).unionByName(incoming)
    merged = resolve(combined).withColumn(PART, part.cast("string"))

    staged = posixpath.join(table_path, f"{STAGED}{number}")
    merged.hint("rebalance", PART).write.partitionBy(PART).parquet(staged)
    _apply(spark, staged, table_path)
    remove_own_folder(spark, staged)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a merged table, without its partition column."""
    return spark.read.parquet(table_path).drop(PART)
