"""Mix sources to target weights with hash-threshold histograms.

Each source gets a budget of words.  Budgets follow the sources' weights; no
source may give more than ``max_repeats`` times what it has, and what it
cannot give goes to the others by weight.

Which documents fill a budget is decided by a hash of their id.  The words of
each source are summed by hash bucket, a running sum over the buckets finds
the one in which the budget runs out, and only that bucket is split further.
Documents below the threshold are taken, without sorting any of them.  A
budget above the source's size takes all documents once or more, then those
below the threshold once again, so the passes are nested.

Everything is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.common import read_table, stage, word_count

#: Hash bits that one histogram resolves, and how many histograms follow each other.
LEVEL_BITS, LEVELS = 10, 3
KEY_BITS = LEVEL_BITS * LEVELS


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3,
                   budget_share: float = 1.0) -> DataFrame:
    """``target`` words for each source of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights``, repeating.  They
    share ``budget_share`` of all words; a target stops at ``max_repeats``
    times its source's size, and the excess is shared again by weight until no
    target is above.  That fixed point is ``min(cap, level * weight)`` with one
    level for all; sources that stop are those with the least cap per weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    by_room = Window.orderBy("room", "rank")
    weighed = sizes.select(
        "source", "source_size", F.row_number().over(order).alias("rank"),
        (F.sum("source_size").over(total) * F.lit(float(budget_share))).alias("budget"),
    ).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights))
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))).withColumn("room", F.col("cap") / F.col("weight"))
    # The level if all sources with less room stop at their caps and the others don't.
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.withColumn(
        "level",
        (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)),
    )
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(F.col("level") <= F.col("room"), F.col("level")), ignorenulls=True).over(everyone)
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                budget_share: float = 1.0) -> DataFrame:
    """How much of each document the mix takes.

    ``documents`` has ``doc_id``, ``source`` and ``size``; other columns are
    ignored.  Returns those with ``source_size``, ``target`` (the source's),
    ``copies`` (times the whole document is taken) and ``taken`` (words taken,
    repeats counted).  The one document of a source in which the budget runs
    out gives only the rest of it in its last pass, so the words taken meet the
    target to the word.  Null sizes count as 0.  The same rows always give the
    same mix; rows that repeat a ``doc_id`` are taken in the order of their
    sizes."""
    key = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    rows = stage(documents.select("doc_id", "source", F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long"))
                                  .alias("size"), key.alias("key")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cut = stage(
        source_targets(sizes, weights, max_repeats, budget_share)
        .withColumn("passes", passes.cast("long"))
        .withColumn("left", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mix-targets",
    )
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    for level in range(LEVELS):
        shift = KEY_BITS - LEVEL_BITS * (level + 1)
        inside = rows.join(cut.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("key", shift + LEVEL_BITS) == F.col("prefix"))
        histogram = inside.groupBy("source", F.shiftright("key", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        sums = histogram.withColumn("before", before)
        known = cut.select(F.col("source").alias("of"), "left")
        reached = sums.join(known, F.col("source").eqNullSafe(F.col("of"))).where(F.col("before") <= F.col("left"))
        edge = reached.groupBy("source").agg(F.max(F.struct("bucket", "before")).alias("edge"))
        edge = edge.withColumnRenamed("source", "of")
        cut = stage(
            cut.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "passes",
                (F.col("left") - F.coalesce("edge.before", F.lit(0))).alias("left"),
                F.coalesce("edge.bucket", F.shiftleft("prefix", LEVEL_BITS)).alias("prefix")),
            f"mix-cut-{level}",
        )
    placed = rows.join(cut.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    size, left = F.col("size"), F.col("left")
    # Documents that share the last bucket are few: the hash spreads them evenly.
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size")
    edge_rows = placed.where(F.col("key") == F.col("prefix")).withColumn(
        "again", F.greatest(F.lit(0), F.least(size, left - (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - size))))
    others = placed.where(F.col("key") != F.col("prefix")).withColumn(
        "again", F.when(F.col("key") < F.col("prefix"), size).otherwise(F.lit(0).cast("long")))
    return others.unionByName(edge_rows).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") + F.when((F.col("again") == size) & (size > 0), 1).otherwise(0)).alias("copies"),
        (F.col("passes") * size + F.col("again")).alias("taken"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all ``documents`` to the weights 5, 2, 1 over their sources."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
