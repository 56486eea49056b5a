"""Passages that repeat across documents, found by MinHash banding of paragraphs.

A paragraph is a line of at least ``min_words`` words.  Equal ones are counted
once.  The others are near-duplicates if the Jaccard likeness of their five-word
shingles is at least ``likeness``.  Signatures are cut into bands, tuned so that a
pair at that likeness meets in some band with the wanted recall; colliding
paragraphs are compared exactly.

A band's bucket can hold very many variants of one passage, so its pairs are never
all listed.  First every paragraph is compared with one member of each of its
buckets, another one in every band; the links found join most of a group.  Buckets
whose members are still in different groups are then searched block by block for
links between these groups; a task sees two blocks at a time and returns links only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import join_in_parts, map_documents, read_table, stage
from pricelens.llm.components import components
from pricelens.llm.shared_runs import BASE, mixed, shared_runs

SHINGLE = 5
#: Members of a bucket in one block, and rows that one call of the search gets.
BLOCK, CALL_ROWS = 1024, 4096
#: Words whose MinHashes are computed at a time.
CALL_WORDS = 1 << 17


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


def tune_bands(likeness: float, recall: float = 0.999, most: int = 20) -> tuple[int, int]:
    """(bands, rows per band): the most selective bands, at most ``most`` of them,
    in which a pair of that likeness collides with probability ``recall``."""
    for rows in range(16, 0, -1):
        met = likeness**rows
        bands = 1 if met >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - met))
        if bands <= most:
            return bands, rows
    return most, 1


def shingles(text: str) -> set[str]:
    """Five-word shingles of a normalised text; fewer words: the text itself."""
    words = text.split(" ")
    return {" ".join(words[i : i + SHINGLE]) for i in range(max(len(words) - SHINGLE, 0) + 1)}


def _signatures(words: np.ndarray, lengths: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MinHashes for each paragraph, from the hashes of all their words.

    ``lengths`` are the paragraphs' word counts, ``SHINGLE`` at least."""
    hashes = words[: len(words) - SHINGLE + 1]
    for i in range(1, SHINGLE):
        hashes = hashes * np.uint64(BASE) + words[i : len(words) - SHINGLE + 1 + i]
    inside = np.ones(len(words), dtype=bool)  # not reaching into the next paragraph
    inside[(np.cumsum(lengths)[:, None] - np.arange(1, SHINGLE)).ravel()] = False
    hashes = (mixed(hashes)[inside[: len(hashes)]] >> np.uint64(32)).astype(np.uint32)
    sizes = lengths - SHINGLE + 1
    starts = np.cumsum(sizes) - sizes
    return np.stack([np.minimum.reduceat(hashes * factor + offset, starts) for factor, offset in zip(factors, offsets)], axis=1)


def _band_keys(least: np.ndarray, bands: int) -> np.ndarray:
    keys = np.zeros((len(least), bands), dtype=np.uint64)
    for column in np.moveaxis(least.reshape(len(least), bands, -1), 2, 0):
        keys = mixed(keys * np.uint64(BASE) + column)
    return keys.view(np.int64)


def paragraphs(docs: DataFrame, min_words: int, bands: int, rows: int) -> DataFrame:
    """One row per paragraph: place (code points), digest, band keys and text.

    Texts are compared in lower case with single spaces."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def signed(found: list[tuple], hashes: list[np.ndarray]) -> pd.DataFrame:
        out = pd.DataFrame(found, columns=["doc_id", "start", "end", "words", "digest", "plain"])
        least = _signatures(np.concatenate(hashes), np.array([len(h) for h in hashes]), factors, offsets)
        out["bands"] = list(_band_keys(least, bands))
        out["signature"] = [row.tobytes() for row in (least >> np.uint32(8)).astype(np.uint8)]
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, found, hashes, size = WordHashes(), [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                at = 0
                for line in (text or "").split("\n"):
                    words = line.lower().split()
                    if len(words) >= min_words:
                        plain = " ".join(words).encode("utf-8", "replace")
                        found.append((doc_id, at, at + len(line), len(words), xxhash.xxh3_64_intdigest(plain) - (1 << 63), plain.decode()))
                        own = np.zeros(max(len(words), SHINGLE), dtype=np.uint64)  # short paragraphs are one shingle
                        own[: len(words)] = [*map(known.__getitem__, words)]
                        hashes.append(own)
                        size += len(own)
                    at += len(line) + 1
                    if size >= CALL_WORDS:
                        yield signed(found, hashes)
                        found, hashes, size = [], [], 0
            if found:
                yield signed(found, hashes)

    return map_documents(
        docs.select("doc_id", "text"), run,
        "start long, end long, words int, digest long, bands array<long>, signature binary, plain string")


def alike(x: set[str], y: set[str], likeness: float) -> bool:
    common = len(x & y)
    return common >= likeness * (len(x) + len(y) - common)


def _verified(pairs: DataFrame, texts: DataFrame, likeness: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose shingles are alike enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [alike(shingles(x), shingles(y), likeness) for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[np.array(near, dtype=bool), ["a", "b"]]

    texts = texts.select("digest", "plain")
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInPandas(run, "a long, b long")


def _links_between_groups(members: DataFrame, texts: DataFrame, likeness: float) -> DataFrame:
    """Links that join different groups (``passage``) within a bucket (``band``,
    ``key``).  Signatures that agree in far fewer bytes than ``likeness`` lets
    expect (3.5 standard deviations) rule a pair out; all others are compared
    exactly, unless links found before already join them."""
    sizes = members.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.min("passage").alias("x"), F.max("passage").alias("y")).where("x < y")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    apart = members.join(sizes.select("band", "key", blocks.alias("blocks")), ["band", "key"])
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    apart = apart.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    apart = apart.select("digest", "passage", F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    apart = stage(apart, "paragraph-apart")
    calls = apart.count() // CALL_ROWS + 1

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("bucket")
        digests, passages, plain = part["digest"].to_numpy(), part["passage"].to_numpy(), part["plain"].to_numpy()
        signatures = np.frombuffer(b"".join(part["signature"]), dtype=np.uint8).reshape(len(part), -1)
        hashes = signatures.shape[1]
        least = hashes * likeness - 3.5 * math.sqrt(hashes * likeness * (1 - likeness))
        sets: dict[int, set[str]] = {}
        group: dict[int, int] = {}
        links = []

        def root(x: int) -> int:
            while (up := group.get(x, x)) != x:
                x = up
            return x

        def of(i: int) -> set[str]:
            if digests[i] not in sets:
                sets[digests[i]] = shingles(plain[i])
            return sets[digests[i]]

        first = np.flatnonzero(np.r_[True, np.diff(part["bucket"].to_numpy()) != 0])
        for begin, end in zip(first, np.r_[first[1:], len(part)]):
            for i in range(begin, end - 1):
                equal = (signatures[i + 1 : end] == signatures[i]).sum(axis=1)
                for j in i + 1 + np.flatnonzero((equal >= least) & (passages[i + 1 : end] != passages[i])):
                    x, y = root(passages[i]), root(passages[j])
                    if x != y and alike(of(i), of(j), likeness):
                        group[max(x, y)] = min(x, y)
                        links.append((digests[i], digests[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    rows = apart.join(texts, "digest").withColumn("call", F.pmod("bucket", F.lit(calls)))
    return rows.groupBy("call").applyInPandas(search, "a long, b long")


def repeated_passages(docs: DataFrame, min_words: int = 50, likeness: float = 0.8) -> DataFrame:
    """Every paragraph that occurs again, in the same or another document.

    ``doc_id``, ``start``, ``end`` (code points, end exclusive), ``words``,
    ``passage`` (the group's id), ``copies`` (its size) and ``remove``: true for
    all but the first occurrence by ``doc_id`` and place.  ``docs`` has ``doc_id``
    and ``text``; other columns are ignored.  Null texts have no paragraphs."""
    bands, rows = tune_bands(likeness)
    found = stage(paragraphs(docs, min_words, bands, rows), "paragraphs")
    banded = found.select("digest", "bands").dropDuplicates(["digest"]).select("digest", F.posexplode("bands").alias("band", "key"))
    centre = F.min_by("digest", F.xxhash64("digest", "band"))
    shared = banded.groupBy("band", "key").agg(centre.alias("centre"), F.min("digest").alias("x"), F.max("digest").alias("y"))
    shared = stage(shared.where("x < y").drop("x", "y"), "paragraph-buckets")
    members = stage(banded.join(shared, ["band", "key"]), "paragraph-collisions")
    # A passage can be in a third of all documents, so its text is taken from one place.
    kinds = stage(found.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("place")), "paragraph-kinds")
    wanted = kinds.join(members.select("digest").distinct(), "digest", "left_semi").select(
        F.col("digest").alias("wanted"), "place")
    own = (F.col("digest") == F.col("wanted")) & (F.col("start") == F.col("place.start")) & F.col("doc_id").eqNullSafe(F.col("place.doc_id"))
    texts = found.select("doc_id", "start", "digest", "plain", "signature").join(wanted, own)
    texts = stage(texts.select("digest", "plain", "signature").dropDuplicates(["digest"]), "paragraph-texts")

    near = members.where("centre <> digest").select(F.least("centre", "digest").alias("a"), F.greatest("centre", "digest").alias("b"))
    links = stage(_verified(near.distinct(), texts, likeness), "paragraph-links")
    groups = components(links, "paragraph-groups").toDF("digest", "passage")

    placed = members.join(groups, "digest", "left").withColumn("passage", F.coalesce("passage", "digest"))
    more = stage(_links_between_groups(placed, texts, likeness), "paragraph-more-links")
    groups = components(links.union(more), "paragraph-groups").toDF("digest", "passage")

    kinds = kinds.join(groups, "digest", "left").withColumn("passage", F.coalesce("passage", "digest"))
    sizes = kinds.groupBy("passage").agg(F.sum("n").alias("copies"), F.min("place").alias("first")).where("copies > 1")
    repeated = stage(kinds.select("digest", "passage").join(sizes, "passage"), "paragraph-repeats")
    return join_in_parts(found.select("doc_id", "start", "end", "words", "digest"), repeated, "digest", "doc_id", "start").select(
        "doc_id", "start", "end", "words", "passage", "copies", (F.struct("doc_id", "start") != F.col("first")).alias("remove"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat in ``documents``: near-duplicate
    paragraphs, and equal runs of words across lines or inside them.  Both can
    report the same place."""
    docs = read_table(spark, tables_dir, "documents")
    return repeated_passages(docs).union(shared_runs(docs))
