"""Helpers shared by the text operators."""

from __future__ import annotations

import posixpath
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sinks.files import CHECKPOINT_DIR_KEY, fresh_path, shared_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Parts in which rows with a very frequent key are joined.
PARTS = 16
#: Bits that mark a key in a bit map are taken from these places of it.
PLACES = (0, 21, 35)
#: Items whose results are gathered in one array before it is put with the others.
BLOCK_ITEMS = 512
#: Bits of a bit map for each marked key, in one of its parts, and at most (64 MB).
MARK_BITS, PART_BITS, MOST_BITS = 16, 1 << 20, 1 << 29


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def _staging_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; a plain local session without one gets a new
    temporary folder, because driver and executors are one process there."""
    if spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return shared_dir(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir() and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="staged-"))
    return context.getCheckpointDir() or shared_dir(spark)


def staging_path(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``."""
    return fresh_path(_staging_root(spark), name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage so that a lost executor costs a reread, not a
    recomputation, and tells Spark the table's true size, so that it
    broadcasts the table only when it is small.  The files stay until the
    folder is cleaned, as other checkpoints do."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_documents(docs: DataFrame, run, columns: str) -> DataFrame:
    """``docs.mapInPandas(run)`` for rows with a ``doc_id``, which ``run`` passes on.

    The id travels as text, because pandas turns long numbers beside a null into
    floats, which can't hold all of them."""
    named = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = named.mapInPandas(run, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_places(items: Column, at: Column, step, kind: str) -> Column:
    """An array of what ``step(at, item)`` gives for each of ``items``, nulls left out.

    ``step`` returns a struct of the next position (``at``) and a result (``found``, of the type
    ``kind``).  Appending copies an array, so results are gathered in blocks and
    flattened: twice the items take about twice the time."""

    def gather(at, items):
        def add(acc, item):
            return let(step(acc.at, item), lambda new: F.struct(
                new.at.alias("at"), F.when(new.found.isNotNull(), F.array_append(acc.found, new.found)).otherwise(acc.found).alias("found")))

        return F.aggregate(items, F.struct(at.cast("long").alias("at"), F.array().cast(f"array<{kind}>").alias("found")), add)

    def add_block(items):
        def add(acc, i):
            return let(gather(acc.at, F.slice(items, i * BLOCK_ITEMS + 1, F.lit(BLOCK_ITEMS))), lambda new: F.struct(
                new.at.alias("at"), F.array_append(acc.found, new.found).alias("found")))

        zero = F.struct(at.cast("long").alias("at"), F.array().cast(f"array<array<{kind}>>").alias("found"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_ITEMS).cast("int")), zero, add).found)

    return let(items, add_block)


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def pack(values: np.ndarray, kind: str) -> bytes:
    """Compress numbers by byte position: high bytes are mostly equal."""
    planes = values.astype(kind).view(np.uint8).reshape(len(values), np.dtype(kind).itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def draw_marks(keys: DataFrame, name: str) -> np.ndarray:
    """A bit map in which every key (one column of well-mixed longs) is marked.

    It has a largest size.  A fuller map also shows more keys that were not given."""
    keys = stage(keys.toDF("key"), name)
    bits, wanted = PART_BITS, min(MARK_BITS * keys.count(), MOST_BITS)
    while bits < wanted:
        bits *= 2

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        drawn = np.zeros(PART_BITS, dtype=np.uint8)
        drawn[part["bit"].to_numpy() % PART_BITS] = 1
        return pd.DataFrame({"part": part["part"].iloc[:1], "drawn": [np.packbits(drawn).tobytes()]})

    places = F.explode(F.array(*[F.shiftrightunsigned("key", place).bitwiseAND(F.lit(bits - 1)) for place in PLACES]))
    slots = keys.select(places.alias("bit")).distinct()
    slots = slots.withColumn("part", F.floor(F.col("bit") / PART_BITS))
    marks = np.zeros((bits // PART_BITS, PART_BITS // 8), dtype=np.uint8)
    for row in slots.groupBy("part").applyInPandas(draw, "part long, drawn binary").toLocalIterator():
        marks[row.part] = np.frombuffer(row.drawn, dtype=np.uint8)
    return marks.ravel()


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every marked key and for few others."""
    found = np.ones(len(keys), dtype=bool)
    for place in PLACES:
        bit = keys[found] >> np.uint64(place) & np.uint64(len(marks) * 8 - 1)
        found[found] = marks[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1 > 0
    return found


def in_every_part(few: DataFrame, column: str) -> DataFrame:
    """Each row of ``few`` once for every part, whose number ``column`` gets.

    Spark counts the copies of a cross join, but not those of ``explode``, when it decides
    whether a table is small enough to go through the driver to all executors."""
    return few.crossJoin(few.sparkSession.range(PARTS).toDF(column))


def join_in_parts(rows: DataFrame, few: DataFrame, key: str, *deal_by: str) -> DataFrame:
    """``rows.join(few, key)`` where one key may be in a third of ``rows``: these are dealt
    over parts by the columns ``deal_by``, and ``few`` goes to every part."""
    part = F.pmod(F.xxhash64(*deal_by), F.lit(PARTS))
    return rows.withColumn("join part", part).join(in_every_part(few, "join part"), [key, "join part"]).drop("join part")
