"""Quality classifier: ordinal regression on graded ratings.

A document's grade is 0 (toxic), 1 (poor) or 2 (good).  One weight per hashed
feature gives each text a single score; ordered thresholds cut that score into
grades (a cumulative-link model): P(grade <= g) = sigmoid(threshold_g - score).
All grades share the weights, so a rating of "poor" also tells what "toxic" looks
like.  The model gives an expected grade and the probability of a good one.

Features are the distinct words and punctuation runs of the whole text and a few
traits of its shape.  The weights are fitted on a bounded sample of labelled
documents and sent to the executors, which score every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import map_documents, read_table

#: Hashed features; the weights take 4 bytes each.
FEATURES = 1 << 22
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
GRADES = 3


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a text; a null or empty text has its shape only."""
    text = text or ""
    tokens = TOKEN.findall(text)
    distinct = {t.lower() for t in set(tokens)}
    n = max(len(tokens), 1)
    letters = max(len(text), 1)
    distinct.update((
        f"\0length {len(tokens).bit_length()}",
        f"\0distinct {8 * len(distinct) // n}",
        f"\0upper {8 * sum(map(str.isupper, tokens)) // n}",
        f"\0symbols {16 * sum(not t[0].isalnum() for t in tokens) // n}",
        f"\0spaces {16 * text.count(' ') // letters}",
    ))
    return np.fromiter((crc32(t.encode("utf-8", "replace")) % FEATURES for t in distinct), dtype=np.int32, count=len(distinct))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """P(grade > g) for g = 0 and 1."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(dtype=np.float64), -30, 30)))


def _slopes(score: np.ndarray, low: float, gap: float, grades: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Slopes of the mean negative log-likelihood by each row's score, by the
    first threshold, and by the log of the gap to the second."""
    n, i = len(score), np.arange(len(score))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    below = np.stack([np.zeros(n), sigmoid(low - score), sigmoid(low + gap - score), np.ones(n)])
    slope = below * (1 - below)
    own = np.maximum(below[grades + 1, i] - below[grades, i], 1e-9)
    upper, lower = slope[grades + 1, i] / own, slope[grades, i] / own
    by_high = -(np.where(grades == 1, upper, 0) - np.where(grades == 2, lower, 0)).sum() / n
    return (upper - lower) / n, -(upper - lower).sum() / n, by_high * gap


def _descend(x: np.ndarray, pace: np.ndarray, steps: int, gradient) -> np.ndarray:
    """Gradient descent with momentum."""
    speed = np.zeros_like(x)
    for t in range(1, steps + 1):
        speed = t / (t + 3) * speed - pace * gradient(x)
        x = x + speed
    return x


def fit(rows: list[np.ndarray], grades: np.ndarray, least_documents: int = 4, steps: int = 300, penalty: float = 1e-4,
        rate: float = 4.0, unseen: int = 4) -> OrdinalModel:
    """Fit the weights to most rows and the thresholds to every ``unseen``-th,
    which the weights have not seen: they know their own rows too well to tell
    how sure they can be of others.

    Features of fewer than ``least_documents`` rows get no weight.  With too few
    rows to fit, every document is as likely good as not."""
    weights = np.zeros(FEATURES, dtype=np.float32)
    apart = np.arange(len(rows)) % unseen == unseen - 1
    seen, n = [r for r, out in zip(rows, apart) if not out], int((~apart).sum())
    if not apart.any():
        return OrdinalModel(weights, np.array([-1.0, 0.0]))
    columns, owner = np.concatenate(seen), np.repeat(np.arange(n), [len(r) for r in seen])
    common = np.bincount(columns, minlength=FEATURES) >= least_documents
    columns, owner = columns[common[columns]], owner[common[columns]]
    used, columns = np.unique(columns, return_inverse=True)
    share = np.array([(grades > g).mean() for g in range(GRADES - 1)]).clip(0.01, 0.99)
    first = np.log(1 / share - 1)
    start = np.array([first[0], np.log(max(first[1] - first[0], 0.1))])

    def by_weights(x: np.ndarray) -> np.ndarray:
        by_score, by_low, by_gap = _slopes(np.bincount(owner, weights=x[columns], minlength=n), x[-2], np.exp(x[-1]), grades[~apart])
        return np.r_[np.bincount(columns, weights=by_score[owner], minlength=len(used)) + penalty * x[:-2], by_low, by_gap]

    # Steps that are safe for rows with so many features; the thresholds take larger ones.
    pace = np.r_[np.full(len(used), rate * n / max(len(owner), 1)), 1.0, 1.0]
    weights[used] = _descend(np.r_[np.zeros(len(used)), start], pace, steps, by_weights)[:-2]

    score = np.array([weights[r].sum(dtype=np.float64) for r, out in zip(rows, apart) if out])
    spread = max(score.std(), 1e-6)

    def by_thresholds(x: np.ndarray) -> np.ndarray:
        by_score, by_low, by_gap = _slopes(x[0] * score / spread, x[1], np.exp(x[2]), grades[apart])
        return np.array([(by_score * score).sum() / spread, by_low, by_gap])

    scale, low, gap = _descend(np.r_[1.0, start], np.full(3, 0.3), 1000, by_thresholds)
    return OrdinalModel(weights * np.float32(scale / spread), np.array([low, low + np.exp(gap)]))


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1); rows with a
    null in either are skipped."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    chosen = labels.where("quality is not null and toxic is not null").select("doc_id", grade.alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"],
                                "found": [features(t).tobytes() for t in batch["text"]]})

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` small rows
    rows = rated.mapInPandas(extract, "doc_id long, grade int, found binary").toPandas().sort_values(["doc_id", "grade"])
    return fit([np.frombuffer(b, dtype=np.int32) for b in rows["found"]], rows["grade"].to_numpy(dtype=np.int64))


def score(docs: DataFrame, model: OrdinalModel, least: float = 0.6) -> DataFrame:
    """``doc_id``, ``expected_grade`` (0 to 2), ``p_good`` and ``keep`` for each row.

    ``keep`` is true if a good grade has probability ``least`` or more.  Null and
    empty texts are scored by their shape like any other."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))  # FEATURES weights

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = OrdinalModel(*shared.value)
        for batch in batches:
            tails = np.array([own.tails(features(t)) for t in batch["text"]]).reshape(-1, GRADES - 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1), "p_good": tails[:, -1],
                                "keep": tails[:, -1] >= least})

    return map_documents(docs.select("doc_id", "text"), run, "expected_grade double, p_good double, keep boolean")


def is_good(docs: DataFrame, model: OrdinalModel, least: float = 0.6) -> Column:
    """Whether ``score`` would keep a row of ``docs``, as a column to filter by."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def judge(texts: pd.Series) -> pd.Series:
        own = OrdinalModel(*shared.value)
        return pd.Series([bool(own.tails(features(t))[-1] >= least) for t in texts], dtype=bool)

    return F.pandas_udf(judge, "boolean")(docs["text"])


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade all ``documents`` with a model fitted on ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, train(docs, read_table(spark, tables_dir, "labels")))
