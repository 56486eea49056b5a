"""Resolving repeated and re-delivered lines.

Files can land several times: a delivery is one file at one ``landed_at``,
a later delivery replaces the file as a whole, and a delivery listed twice
produces identical rows.  Daily quotes are instead corrected per key: for
one ticker and date the line delivered last wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_delivery(
    lines: DataFrame,
    dedupe: bool = True,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Rows of each file's latest delivery; with ``dedupe`` identical copies
    (a delivery listed twice) collapse to one.

    Rows are told apart by ``file``, ``line_no`` and ``landed_at``.
    ``deliveries`` are the rows that decide which delivery is the latest
    (default: ``lines`` itself).  Pass all raw lines when ``lines`` has
    already been narrowed to parsed, valid rows: a delivery replaces the
    file even if none of its lines is valid.

    Replaced deliveries are dropped first, by a semi-join with one row per
    file, which Spark broadcasts when its size check allows.  What is left is
    dealt out by file and line number, so that copies meet while a huge file
    is spread over all tasks."""
    source = lines if deliveries is None else deliveries
    newest = source.groupBy("file").agg(F.max("landed_at").alias("landed_at"))
    current = lines.join(newest, ["file", "landed_at"], "left_semi")
    if dedupe:
        current = current.repartition("file", "line_no").distinct()
    return current.select(*lines.columns)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("landed_at", "line_no"),
) -> DataFrame:
    """One row per key: the row greatest in ``order``.  Rows that are equal in
    the keys and ``order`` should be copies, so that the choice is always the
    same.  No other column is compared, so those not used later are not moved.

    Written as ``row_number() = 1`` over the key, which Spark plans with a
    partial group limit before the shuffle: every map task keeps only its
    best row per key, so a key with very many copies is cut down before it
    moves, and the final pick sorts at most one row per key per map task.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ranked = rows.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") == 1).select(*keys, *order, *rest)
