"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and works
on all documents that the one before kept; ``docs`` has the columns of the
``documents`` table.  All but the last return these columns again.

From Python: ``corpus_pipeline.run(spark, "/data/tables")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import mixing, packing, quality, secret_scan, simhash
from pricelens.llm.common import read_table, stage, word_count


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rates toxic or poor.  It learns
    from ``labels`` and their documents."""
    rated = read_table(spark, sf_dir, "documents")
    model = quality.train(rated, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.is_good(docs, model))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of SimHash near-duplicates, keep the row with the smallest ``doc_id``.

    Rows without an id come after all others and go by their text, so one stays
    only in a group that has no ids.  Of rows that repeat both id and text one stays; an
    id with several texts stays if one of them is the first of its group."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.withColumn("row key", F.coalesce("doc_id", by_text))
    groups = simhash.near_duplicates(keyed.select(F.col("row key").alias("doc_id"), "text"), words=4, distance=4)
    keys = groups.groupBy(F.col("doc_id").alias("row key")).agg(
        F.min(F.col("doc_id") != F.col("component_id")).alias("extra"), (F.count("*") > 1).alias("repeated"))
    keys = stage(keys.where("extra or repeated"), "near-duplicates")
    once = keyed.join(keys.select("row key"), "row key", "left_anti").select(docs.columns)
    repeated = keyed.join(keys.where("not extra").select("row key"), "row key", "left_semi").select(docs.columns)
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; documents without one pass unchanged."""
    found = docs.select("*", secret_scan.secret_spans(F.col("text")).alias("secret spans"))
    has = F.size("secret spans") > 0
    masked = found.withColumn("text", F.when(has, secret_scan.redact(F.col("text"), F.col("secret spans"))).otherwise(F.col("text")))
    masked = masked.withColumn("n_chars", F.when(has, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks; a document
    can leave the corpus or repeat up to three times.

    Rows are told apart by all of id, source and text, so those without an id take
    part; equal rows are taken together."""
    keyed = docs.withColumn("row key", F.xxhash64("doc_id", "source", "text"))
    sized = keyed.groupBy(F.col("row key").alias("doc_id"), "source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    taken = mixing.mix_sources(sized).where("copies > 0").select(F.col("doc_id").alias("row key"), F.col("copies").cast("int").alias("row copies"))
    repeated = keyed.join(taken, "row key").withColumn("row copy", F.explode(F.sequence(F.lit(1), F.col("row copies"))))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 1024 tokens."""
    return packing.pack(docs, packing.default_ranks())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
