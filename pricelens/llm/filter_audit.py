"""Audit how document filters interact: what each removes, alone and after others.

Four filters look at one text; the fifth, for repeated texts, is an existential self-join:
a document fails if the table holds an equal text with a smaller id.  A left semi-join on
the text's hash, the text itself and the smaller id marks these documents.  Their ids are
united with the other failures, so each document ends up with one combination of failed
filters.  All orders of the filters follow from the numbers of these 32 combinations.

Everything is a column expression or a join; no Python runs on the executors.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import let, read_table, stage

#: A filter's bit is its place here.
FILTERS = "ABCDE"
#: Copies of a text that one task compares, and parts in which repeated hashes are joined.
GROUP_ROWS, PARTS = 4096, 16


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails on its own: A under 200 words, B less than
    half of the words distinct, C over 2 % capital letters, D any of ``#$%&*|``."""
    # One kind of white space makes the split a plain search.
    spaced = F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " ")

    def judge(words):
        n = F.size(words)
        capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
        failed = (n < 200, 100 * F.size(F.array_distinct(words)) < 50 * n, 100 * capitals.cast("long") > 2 * F.length(text),
                  text.rlike(r"[#$%&*|]"))
        bits = F.lit(0)
        for i, fails in enumerate(failed):
            bits = bits + F.when(fails, F.lit(1 << i)).otherwise(F.lit(0))
        return bits

    return let(F.array_remove(spaced, ""), judge)


def repeated_texts(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``, ``hash`` and others) with an equal text under
    a smaller ``doc_id``.  ``seen`` has the hashes of all rows.

    A text can be in a third of all rows.  So its smallest id is found before the join,
    and its rows are dealt over as many tasks as their number asks for."""
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), n).alias("deal")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("deal")
    often = seen.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1")
    often = often.select("hash", (F.floor(F.col("rows") / GROUP_ROWS) + 1).alias("deals"), every(F.lit(PARTS).cast("long")))
    again = stage(docs.select("*", dealt(F.lit(PARTS))).join(often, ["hash", "deal"]).drop("deal"), "repeated-texts")
    first = again.groupBy("hash", "text", "deals").agg(F.min("doc_id").alias("first"))
    first = first.select("hash", "text", "first", every(F.col("deals")))
    again = again.select("*", dealt(F.col("deals")))
    earlier = [again[c] == first[c] for c in ("hash", "deal", "text")] + [first["first"] < again["doc_id"]]
    return again.join(first, earlier, "left_semi").select(docs.columns)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its source) and ``failed`` (bits of ``FILTERS``) of every row.
    Rows that are equal in id, source and text become one with their number, ``n``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  A null
    text or source is empty.  Rows that repeat with their id are no copies of each
    other.  Rows without an id are never copies, nor is anything a copy of them."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    own = texts.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("failed"), F.lit(1).alias("n"))
    own = stage(own, "filter-failures")
    copies = repeated_texts(texts, own.select("hash")).select(
        "doc_id", "part", "hash", F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(0).alias("n"))
    return own.union(copies).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash")


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of ``FILTERS``, per ``part``.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails, but removed
    earlier), ``unique_fails`` (fails this filter alone), ``good_lost`` and ``toxic_lost``
    (removed documents so labelled) and ``shapley``, the filter's removals added up over
    all orders.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of several labels of
    a document any counts."""
    any_label = lambda name: F.max(F.coalesce((F.col(name) == 1).cast("int"), F.lit(0)))
    marks = labels.groupBy("doc_id").agg(any_label("quality").alias("good"), any_label("toxic").alias("toxic"))
    combined = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in
          {"n": F.col("n"), "good": F.col("n") * F.col("good"), "toxic": F.col("n") * F.col("toxic")}.items()])
    # At most 32 combinations of a part meet in one row, whatever the number of documents.
    tally = combined.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("found"))
    steps = F.array(*[
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << FILTERS.index(name)).alias("own"),
                 F.lit(sum(1 << FILTERS.index(other) for other in order[:i])).alias("earlier"))
        for order in permutations(FILTERS) for i, name in enumerate(order)])
    rows = tally.select("part", "found", F.inline(steps))
    orders = len(list(permutations(FILTERS)))

    def total(where, value=lambda c: c.n):
        return F.aggregate(F.filter("found", where), F.lit(0).cast("long"), lambda acc, c: acc + value(c))

    fails = lambda c: c.failed.bitwiseAND(F.col("own")) != 0
    gone = lambda c: c.failed.bitwiseAND(F.col("earlier")) != 0
    removed = lambda c: fails(c) & ~gone(c)
    return rows.select(
        "part", "filter_order", "step",
        total(lambda c: ~fails(c) & ~gone(c)).alias("kept"), total(removed).alias("removed"),
        total(lambda c: fails(c) & gone(c)).alias("redundant"), total(lambda c: c.failed == F.col("own")).alias("unique_fails"),
        total(removed, lambda c: c.good).alias("good_lost"), total(removed, lambda c: c.toxic).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(fails, lambda c: (c.n * orders / F.bit_count(c.failed)).cast("long")).alias("shapley"))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters over all ``documents``, by source."""
    failed = failed_filters(read_table(spark, tables_dir, "documents"))
    return audit_orders(failed, read_table(spark, tables_dir, "labels"))
