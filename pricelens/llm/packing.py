"""Pack tokenised documents into sequences of a fixed window.

Each document is cut into full windows and one rest.  The rests' lengths form a
histogram of at most ``window`` - 1 bars.  All combinations of two or three
lengths that fill a window exactly are its columns of a non-negative least
squares problem; the solution says how often to repeat each combination.  Counts
are rounded to what the histogram holds.  The rests that no combination takes are
laid end to end and cut where a window is full.  What remains at the very end is
cut into powers of two, which need no padding.

Only the histogram reaches the driver.  A rest finds its place from its length and
its rank among the rests of that length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.common import map_documents, read_table, stage

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
END_ID = 0
#: The faster library fails on blank stretches of a million characters, so long ones go to the other.
LONG_BLANK = re.compile(r"\s{100000}")


def load_encoder(ranks: str) -> Callable[[str], list[int]]:
    """The vocabulary's encoder: the faster of two libraries with equal ids, and the
    other one for texts with a very long blank stretch."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=END_OF_TEXT)

    @cache
    def thorough():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(ranks.removesuffix(".tiktoken") + ".json")

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_BLANK.search(text):
            return thorough().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def token_ids(text: str | None, encode: Callable[[str], list[int]]) -> np.ndarray:
    """The text's ids and the end id; a null text is empty."""
    return np.array([*encode(text or ""), END_ID], dtype="<u4")


def _ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each row's rank among the rows of its length so far; updates ``seen``."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    first = np.r_[0, np.flatnonzero(np.diff(ordered)) + 1] if len(ordered) else np.array([], dtype=int)
    runs = np.diff(np.r_[first, len(ordered)])
    ranks = np.empty(len(lengths), dtype=np.int64)
    ranks[order] = np.arange(len(ordered)) - np.repeat(first, runs) + seen[ordered]
    seen[ordered[first]] += runs
    return ranks


def cut_documents(docs: DataFrame, ranks: str, window: int = 1024) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and cut each document into full windows and a
    rest.  ``rest`` holds a rest's ids; ``task`` and ``rank`` number the pieces of
    each length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, dtype=np.int64)
        encode = load_encoder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, encode)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window].tobytes()
                    rest = None if len(piece) == 4 * window else ids[start:].astype("<u2" if ids.max() < 65536 else "<u4").tobytes()
                    rows.append((doc_id, start, len(piece) // 4, crc32(piece), len(ids), rest))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rest"])
            out["task"], out["rank"] = task, _ranks(out["length"].to_numpy(dtype=np.int64), seen)
            yield out

    return map_documents(
        docs.select("doc_id", "text"), run,
        "start long, length long, ids_crc32 long, doc_tokens long, rest binary, task int, rank long")


def combinations_of(window: int) -> np.ndarray:
    """All sets of two or three lengths that sum to ``window``; 0 pads a pair."""
    a = np.arange(0, window // 3 + 1)
    first = np.repeat(a, window)
    second = np.tile(np.arange(1, window + 1), len(a))
    third = window - first - second
    ok = (first <= second) & (second <= third) & (third < window)
    return np.stack([first[ok], second[ok], third[ok]], axis=1)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to repeat each
    combination so that their lengths add up to ``histogram`` as nearly as can be.
    Each step moves the combination that gains most, which keeps the solution
    sparse, and sparse counts lose little when rounded."""
    left = histogram.astype(float)
    left[0] = 0
    weight = (combos > 0).astype(float)
    norm = (weight.sum(axis=1) + 2 * (combos[:, 0] == combos[:, 1]) * weight[:, 0] + 2 * (combos[:, 1] == combos[:, 2]))
    norm += 2 * ((combos[:, 0] == combos[:, 2]) & (combos[:, 0] > 0))
    counts = np.zeros(len(combos))
    for _ in range(steps):
        move = np.maximum((left[combos] * weight).sum(axis=1) / norm, -counts)
        best = int(np.argmax(move**2 * norm))
        if abs(move[best]) < 0.5:
            break
        counts[best] += move[best]
        np.subtract.at(left, combos[best][combos[best] > 0], move[best])
    return counts


@dataclass
class Plan:
    """Where rank r of length n goes: ``keys`` are n << 40 | first rank."""

    window: int
    keys: np.ndarray
    sequences: np.ndarray  # of the first rank; -1: laid end to end from ``offsets``
    offsets: np.ndarray
    edges: np.ndarray  # last cuts of the rests laid end to end
    first_rest: int


def plan_packing(histogram: np.ndarray, window: int = 1024) -> Plan:
    """Place every piece counted in ``histogram`` (index: length)."""
    combos = combinations_of(window)
    counts = repeat_counts(histogram[:window], combos)
    free, used = histogram.copy(), np.zeros(window + 1, dtype=np.int64)
    slots, sequence = [], int(histogram[window])
    if sequence:
        slots.append((window, 0, 0, 0))
        free[window] = 0
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < 0.5:
            break
        lengths = [int(n) for n in combos[i] if n]
        times = min(int(round(counts[i])), *(int(free[n]) // lengths.count(n) for n in lengths))
        if times <= 0:
            continue
        offset = 0
        for n in lengths:
            slots.append((n, int(used[n]), sequence, offset))
            used[n] += times
            free[n] -= times
            offset += n
        sequence += times
    at = 0
    for n in range(1, window):
        if free[n]:
            slots.append((n, int(used[n]), -1, at))
            at += n * int(free[n])
    edges, last = [at // window * window], at % window
    for bit in reversed(range(window.bit_length())):
        if last >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 4)
    return Plan(window, table[:, 0] << 40 | table[:, 1], table[:, 2], table[:, 3], np.array(edges), sequence)


def _place(plan: Plan, row) -> Iterator[tuple]:
    """Cut one rest that is laid end to end with others."""
    ids = np.frombuffer(row.rest, dtype="<u2" if len(row.rest) == 2 * row.length else "<u4").astype("<u4")
    at, end = row.at, row.at + row.length
    tail = int(plan.edges[0])
    while at < end:
        if at < tail:
            sequence, begin = at // plan.window, at // plan.window * plan.window
            stop = begin + plan.window
        else:
            k = int(np.searchsorted(plan.edges, at, side="right"))
            sequence, begin, stop = tail // plan.window + k - 1, int(plan.edges[k - 1]), int(plan.edges[k])
        stop = min(stop, end)
        part = ids[at - row.at : stop - row.at]
        yield (row.doc_id, row.start + at - row.at, stop - at, crc32(part.tobytes()), row.doc_tokens,
               plan.first_rest + sequence, at - begin)
        at = stop


def pack(docs: DataFrame, ranks: str, window: int = 1024) -> DataFrame:
    """Pack all documents; one row per piece.

    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in it.  ``docs``
    has ``doc_id`` and ``text``; other columns are ignored.  A null or empty text
    is its end id alone.  ``ranks`` is the path of the vocabulary's rank file (``.tiktoken``),
    which every executor can read; its ``.json`` form lies beside it."""
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces = stage(cut_documents(docs, ranks, window), "token-pieces")
    counted = stage(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``window`` rows
        histogram[row.length] = row.n
    plan = plan_packing(histogram, window)
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(counted.select("length", "task", earlier.alias("earlier")), ["length", "task"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch["rank"].to_numpy() + batch["earlier"].to_numpy()
            length = batch["length"].to_numpy()
            slot = np.searchsorted(plan.keys, length << 40 | rank, side="right") - 1
            after = rank - (plan.keys[slot] & ((1 << 40) - 1))
            whole = plan.sequences[slot] >= 0
            batch["sequence_id"], batch["offset"] = plan.sequences[slot] + after, plan.offsets[slot]
            yield batch.loc[whole, columns]
            batch["at"] = plan.offsets[slot] + after * length
            cut = [piece for row in batch.loc[~whole].itertuples() for piece in _place(plan, row)]
            if cut:
                yield pd.DataFrame(cut, columns=columns)

    return map_documents(ranked, run, ", ".join(f"{c} long" for c in columns[1:]))


def default_ranks() -> str:
    """The rank file ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 1024 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), ranks or default_ranks())
