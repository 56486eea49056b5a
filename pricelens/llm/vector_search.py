"""Exact top-k search by inner product over an impact-ordered index.

Vectors are integers.  The index of a shard lists its postings (vector,
dimension, impact) by descending size of the impact, cut into segments.  A search
adds up segment after segment for a block of queries.  What the segments to come
can still add to a score is at most the query's length times the length of the
vector's unread part.  The search stops when that bound proves all but a few
vectors out, and scores the possible members exactly.  If nothing can be proved,
it reads all segments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.common import read_table

SEGMENTS = 6
#: Possible members per query at which exact scoring is cheaper than reading on.
FEW = 24


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component
    is null, NaN or infinite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * scale)))


class ImpactIndex:
    """The postings of one shard in segments of descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        order = np.argsort(-size, axis=None, kind="stable")
        self.segments = np.array_split(order, SEGMENTS)
        unread = (vectors**2).sum(axis=1)
        self.unread = []  # length of each vector's part behind a segment
        for segment in self.segments:
            rows = segment // max(vectors.shape[1], 1)
            unread = unread - np.bincount(rows, weights=vectors.ravel()[segment] ** 2, minlength=len(vectors))
            self.unread.append(np.sqrt(np.maximum(unread, 0)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query id, vector id, score) of each query's k best, ties to smaller ids."""
        scores = np.zeros((len(queries), len(self.vectors)))
        scores[query_ids[:, None] == self.ids[None, :]] = -np.inf  # not its own match
        length = np.sqrt((queries**2).sum(axis=1))
        possible = np.isfinite(scores)
        for segment, unread in zip(self.segments, self.unread):
            part = np.zeros(self.vectors.size)
            part[segment] = self.vectors.ravel()[segment]
            scores += queries @ part.reshape(self.vectors.shape).T
            bound = length[:, None] * unread[None, :] * (1 + 1e-9) + 1e-6
            if len(self.vectors) > k:
                sure = np.partition(scores - bound, -k, axis=1)[:, -k]
                possible = (scores + bound >= sure[:, None]) & np.isfinite(scores)
            if possible.sum() <= FEW * len(queries):
                break
        out = []
        for q, members in enumerate(possible):
            rows = np.flatnonzero(members)
            exact = self.vectors[rows] @ queries[q]
            best = np.lexsort((self.ids[rows], -exact))[:k]
            out += [(int(query_ids[q]), int(self.ids[rows[b]]), int(exact[b])) for b in best]
        return out


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Rows of floats, exact for sums below 2**53; missing components are 0."""
    out = np.zeros((len(values), width))
    for i, row in enumerate(values):
        out[i, : len(row)] = row
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 4096, block_rows: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best.

    Both tables have ``vec_id`` and ``vector`` (integers); other columns are
    ignored, rows with a null in either column take no part.  A query doesn't match
    rows of its own id.  Ties go to the smaller ``vec_id``.  Shards of vectors meet
    blocks of queries, so no task holds more than one of each."""
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna()
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    spread = lambda own, n, other, m: (
        F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
    )
    left = vectors.select("*", *spread("shard", shards, "block", blocks))
    right = queries.select("*", *spread("block", blocks, "shard", shards))

    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        width = max([*map(len, rows["vector"]), *map(len, asked["vector"])], default=0)
        found = []
        if len(rows) and len(asked):
            index = ImpactIndex(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
            found = index.search(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(
        run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
