"""SimHash near-duplicates, linked through a generalised pigeonhole index.

Two 64-bit fingerprints that differ in at most ``distance`` bits must, in a
split of the bits into m parts, differ in at most t_i bits of some part i if
the t_i + 1 sum to ``distance + 1``.  So each fingerprint is filed under its
bits of every part, and looked up under all values within t_i bits.

Correlated bits go into the same part, because they tell documents apart less
well than independent ones.  The thresholds t_i are unequal: dynamic programming
picks those with the least lookups plus expected candidates.  All fingerprints
count towards these estimates; they only decide how fast the search is, never
what it finds.  Candidates are verified in the joins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import map_documents, read_table, stage
from pricelens.llm.components import components

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Words are runs without ASCII white space, which is what bytes.split() yields
#: but for the separators 0x1C to 0x1F, which belong to words here too.
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")
#: Fingerprints that all others are compared with to estimate candidates.
REFERENCES = 256
#: Members of a bucket that all its others are compared with at first.
CENTRES = 4


def text_fingerprint(text: str | None, words: int = 4) -> int:
    """Bit i is 1 if it is set in over half the XXH64 hashes (seed 42) of the
    lower-cased text's shingles.  Fewer words: one shingle; none: 0."""
    found = WORD_BYTES.findall((text or "").encode("utf-8", "replace").translate(LOWER))
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    starts = [0, *ends]
    last = max(len(found) - words, 0)
    digest = xxhash.xxh64_intdigest
    view = memoryview(joined)
    hashes = np.fromiter(
        (digest(view[starts[i] : ends[min(i + words, len(found)) - 1] - 1], 42) for i in range(last + 1)),
        dtype="<u8", count=last + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):  # a very long text's bits are counted in pieces
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([text_fingerprint(t, words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    return map_documents(docs.select("doc_id", "text"), run, "fingerprint long")


def _bit_matrix(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of bits is set together in a partition."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices((BITS, BITS))
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of about equal width, correlated ones together."""
    mean = together.diagonal() / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    strength = np.abs((together / n - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    free, out = set(range(BITS)), []
    for p in range(parts):
        width = len(free) // (parts - p)
        group = [max(free, key=lambda b: (strength[b, sorted(free)].max(), -b))]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: (strength[b, group].sum(), -b)))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def choose_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest t_i (-1: skip the part) whose t_i + 1 sum to ``distance + 1``;
    ``costs[i][t + 1]`` is part i's cost at threshold t."""
    best: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * (distance + 1)
    for cost in costs:
        best = [
            min(((best[s - k][0] + cost[k], [*best[s - k][1], k - 1]) for k in range(min(s + 1, len(cost)))),
                key=lambda x: x[0])
            for s in range(distance + 2)
        ]
    return best[distance + 1]


def plan_index(prints: DataFrame, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part to search, for distinct ``prints``."""
    sums = prints.mapInPandas(_bit_sums, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros((BITS, BITS))
    together[sums["i"], sums["j"]] = sums["n"]
    references = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(REFERENCES).collect()], dtype=np.int64)
    n = prints.count()
    layouts = {m: correlated_parts(together, max(n, 1), m) for m in range(2, distance + 2)}
    masks = [(m, p, np.int64(np.uint64(sum(1 << b for b in part)).astype(np.int64)))
             for m, layout in layouts.items() for p, part in enumerate(layout)]

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(masks), distance + 1), dtype=np.int64)
        for batch in batches:
            differ = batch["fingerprint"].to_numpy()[:, None] ^ references[None, :]
            for k, (_, _, mask) in enumerate(masks):
                # bitwise_count takes the absolute value of signed numbers
                counts[k] += np.bincount(np.bitwise_count((differ & mask).view(np.uint64)).ravel(), minlength=BITS + 1)[: distance + 1]
        k, t = np.indices(counts.shape)
        yield pd.DataFrame({"k": k.ravel(), "t": t.ravel(), "n": counts.ravel()})

    found = prints.mapInPandas(near, "k int, t int, n long").groupBy("k", "t").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros((len(masks), distance + 1))
    pairs[found["k"], found["t"]] = found["n"]
    expected = np.cumsum(pairs, axis=1) * n / max(len(references), 1)
    best: tuple[float, list[tuple[int, int]]] = (float("inf"), [])
    for m, layout in layouts.items():
        own = [k for k, mask in enumerate(masks) if mask[0] == m]
        # A lookup is shuffled and sorted; a candidate is only compared.
        costs = [[0.0] + [n * (1 + sum(comb(len(part), j) for j in range(t + 1))) + 0.05 * expected[k, t]
                          for t in range(distance + 1)] for k, part in zip(own, layout)]
        cost, thresholds = choose_thresholds(costs, distance)
        if cost < best[0]:
            best = cost, [(int(masks[k][2]), t) for k, t in zip(own, thresholds) if t >= 0]
    return best[1]


def _flips(mask: int, most: int) -> list[int]:
    """All values with up to ``most`` of the mask's bits, as signed longs."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    values = [sum(c) for k in range(most + 1) for c in combinations(bits, k)]
    return [v - (1 << BITS) if v >> (BITS - 1) else v for v in values]


def _probes(own: Column, flips: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, flips)),
                       lambda flip: F.struct(own.part.alias("part"), own.key.bitwiseXOR(flip).alias("key")))


def _lookups(prints: DataFrame, distance: int) -> tuple[Column, Column]:
    """Arrays of (``part``, ``key``): where a fingerprint is filed, and where it is looked up."""
    filed, sought = [], []
    for part, (mask, most) in enumerate(plan_index(prints, distance)):
        own = F.struct(F.lit(part).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        filed.append(own)
        sought.append(_probes(own, _flips(mask, most)))
    return F.array(*filed), F.concat(*sought)


def _close(distance: int) -> Column:
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a`` < ``b``) between all distinct ``fingerprint`` values of
    ``prints`` that differ in at most ``distance`` bits.  A link can be listed
    more than once.  ``near_groups`` finds the groups without listing all links."""
    filed, sought = _lookups(prints, distance)
    index = prints.select(F.col("fingerprint").alias("a"), F.inline(filed))
    probes = prints.select(F.col("fingerprint").alias("b"), F.inline(sought))
    return index.join(probes, ["part", "key"]).where((F.col("a") < F.col("b")) & _close(distance)).select("a", "b")


def near_groups(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``node`` and ``component`` of every distinct ``fingerprint`` that links of up to
    ``distance`` bits join with another one.

    First each fingerprint is compared with a few centres of its buckets, which joins
    most of a large group.  Then only fingerprints of different groups are compared: a bucket's
    largest group is looked up by the others, never by itself."""
    filed, sought = _lookups(prints, distance)
    bucket = ["part", "key"]
    index = prints.select(F.col("fingerprint").alias("a"), F.inline(filed))
    centres = index.groupBy(bucket).agg(*[F.min_by("a", F.xxhash64("a", "part", F.lit(i))).alias(f"centre{i}") for i in range(CENTRES)])
    centres = stage(centres, "fingerprint-centres")
    near = index.join(centres, bucket).select("a", F.explode(F.array(*centres.columns[2:])).alias("b"))
    joined = components(near.where((F.col("a") != F.col("b")) & _close(distance)), "fingerprint-links")
    groups = prints.join(joined.toDF("fingerprint", "group"), "fingerprint", "left")
    groups = stage(groups.select("fingerprint", F.coalesce("group", "fingerprint").alias("group")), "fingerprint-groups")

    index = groups.select(F.col("fingerprint").alias("a"), F.col("group").alias("x"), F.inline(filed))
    largest = index.groupBy(*bucket, "x").count().groupBy(bucket).agg(
        F.max_by("x", "count").alias("largest"), (F.count("*") > 1).alias("mixed"))
    largest = stage(largest, "fingerprint-buckets")
    index = index.join(largest, bucket).withColumn("rest", F.col("x") != F.col("largest"))
    probes = groups.select(F.col("fingerprint").alias("b"), F.col("group").alias("y"), F.inline(sought)).join(largest, bucket)
    apart = F.when(F.col("y") != F.col("largest"), F.array(F.lit(False), F.lit(True))).when(F.col("mixed"), F.array(F.lit(True)))
    probes = probes.select("b", "y", *bucket, F.explode(apart).alias("rest"))
    more = index.join(probes, [*bucket, "rest"]).where((F.col("x") != F.col("y")) & _close(distance))
    more = stage(more.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "fingerprint-more-links")
    if more.isEmpty():
        return joined
    return components(groups.toDF("a", "b").union(more), "fingerprint-links")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` that links of up to ``distance`` bits reach.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts have fingerprint 0 and form a group like any other.  Rows without
    an id join groups but never name them; a group of such rows alone has no name.  Equal
    fingerprints are one node, so copies are never compared with each other."""
    prints = stage(fingerprints(docs, words), "fingerprints")
    groups = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    linked = near_groups(groups.select("fingerprint"), distance)
    members = linked.withColumnRenamed("node", "fingerprint").join(groups, "fingerprint")
    first = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stage(members.join(first, "component").select("fingerprint", "component_id"), "fingerprint-components")
    groups = groups.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
