"""Runs of words that occur again, wherever lines break.

Two equal runs of ``min_words`` words have the same MinHash: the least hash of the
pieces of half that length inside them.  So a first pass counts these hashes only,
about one for every 13 words, and marks those met twice in a bit map.  The map has a
largest size; a fuller one lets more runs through, and never loses one.

A second pass takes the runs whose MinHash is marked and compares whole runs by a
64-bit hash.  A batch of about a million words sends each distinct run once to the
shard of its hash, which answers with the first place of the run in all texts.  So a
passage that very many texts share costs one entry per batch.  Neighbouring runs
copied from neighbouring places are then joined to the whole shared span.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import draw_marks, is_marked, join_in_parts, pack, stage, unpack
from pricelens.llm.lm_scoring import NO_ID

BATCH_WORDS = 1_000_000
#: Characters whose words are hashed at a time.
CALL_CHARS = 1 << 20
SHARD_RUNS = 500_000
#: Base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: White space by code point; there is none from the last entry on.
SPACES = np.array([chr(code).isspace() for code in range(0x3002)])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends."""
    space = np.r_[True, SPACES[np.minimum(codes, len(SPACES) - 1)], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def hash_words(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: hashes of its words in lower case, and where they start and end."""
    joined = "\n".join(texts)
    codes = _codes(joined.lower())
    start, end = _places(codes)
    sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * _powers(BASE, len(codes))[:-1], dtype=np.uint64)]
    hashes = mixed((sums[end] - sums[start]) * _powers(INVERSE, len(codes))[start])
    if len(codes) > len(joined):  # some capitals have two characters in lower case
        start, end = _places(_codes(joined))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first = np.searchsorted(start, begins)
    return [(hashes[a:b], start[a:b] - at, end[a:b] - at) for a, b, at in zip(first, first[1:], begins)]


def _read_words(parts: Iterator[pd.DataFrame]):
    """The id of each text with what ``hash_words`` gives for it."""
    ids, texts, size = [], [], 0
    for part in parts:
        for doc_id, text in zip(part["doc_id"], part["text"]):
            ids.append(NO_ID if doc_id is None else int(doc_id))
            texts.append(text or "")
            size += len(texts[-1])
            if size >= CALL_CHARS:
                yield from zip(ids, hash_words(texts))
                ids, texts, size = [], [], 0
    yield from zip(ids, hash_words(texts))


def read_runs(parts: Iterator[pd.DataFrame], min_words: int):
    """Batches of whole texts in the order of their ids: (ids, text of each run, its first
    word there, its MinHash, its hash, its start and end in code points)."""
    held, size = [], 0

    def batch():
        held.sort(key=lambda text: text[0])
        lengths = np.array([len(text[1][0]) for text in held])
        words, start, end = map(np.concatenate, zip(*(text[1] for text in held)))
        back = _powers(INVERSE, len(words))
        sums = np.r_[np.uint64(0), np.cumsum(words * _powers(BASE, len(words))[:-1], dtype=np.uint64)]
        rolled = lambda n: mixed((sums[n:] - sums[:-n]) * back[: len(sums) - n])
        piece = (min_words + 1) // 2
        least, width, pieces = rolled(piece), 1, min_words - piece + 1
        while width < pieces:
            step = min(width, pieces - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        runs = lengths - min_words + 1
        text = np.repeat(np.arange(len(held)), runs)
        at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        place = at + np.repeat(np.cumsum(lengths) - lengths, runs)
        ids = np.array([text[0] for text in held], dtype=np.int64)
        return ids, text, at, least[place], rolled(min_words)[place], start[place], end[place + min_words - 1]

    for doc_id, words in _read_words(parts):
        if len(words[0]) >= min_words:
            held.append((doc_id, words))
            size += len(words[0])
        if size >= BATCH_WORDS:
            yield batch()
            held.clear()
            size = 0
    if held:
        yield batch()


def _marked(docs: DataFrame, min_words: int) -> tuple[np.ndarray, int]:
    """A bit map of the MinHashes that occur twice, and about how many runs have one."""
    most = min_words // 2 + 1  # neighbouring runs that one piece can be the least of

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, text, _, least, *_ in read_runs(parts, min_words):
            first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
            times = -(-np.diff(np.r_[first, len(least)]) // most)
            keys, own = np.unique(least[first], return_inverse=True)
            yield pd.DataFrame({"key": keys.view(np.int64), "n": np.bincount(own, weights=times).astype(np.int64)})

    keys = docs.mapInPandas(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    keys = stage(keys, "run-keys")
    found = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    return draw_marks(keys.select("key"), "run-marks"), found.n * most // 2


def _spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Spans of repeated runs: their text and place, and the place they copy."""
    marks, runs = _marked(docs, min_words)
    shared = docs.sparkSession.sparkContext.broadcast(marks)  # as part of the function it would be copied several times
    shards = runs // SHARD_RUNS + 1

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, base = count(TaskContext.get().partitionId() << 32), 0
        for ids, text, at, least, runs, start, end in read_runs(parts, min_words):
            name = next(names)
            wanted = is_marked(shared.value, least)
            text, at, runs, start, end = (values[wanted] for values in (text, at, runs, start, end))
            distinct, first, own, times = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
            shard = (distinct % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((first, shard))
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order))
            numbers = (TaskContext.get().partitionId() << 40) + base + text
            base += len(ids)
            # The batch's own places go past the shards, in a group of their own.
            rows = [(name, -1 - name, [pack(rank[own], "<u4"), pack(ids[text], "<i8"), pack(numbers, "<i8"), pack(at, "<u4"),
                                       pack(start, "<u4"), pack(end - start, "<u4")])]
            targets, begins = np.unique(shard[order], return_index=True)
            for target, i in zip(targets, np.split(order, begins[1:])):
                f = first[i]
                rows.append((name, target, [pack(distinct[i], "<u8"), pack(ids[text[f]], "<i8"), pack(numbers[f], "<i8"),
                                            pack(at[f], "<u4"), pack(times[i] > 1, "u1")]))
            yield pd.DataFrame(rows, columns=["batch", "shard", "data"])

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        """The first place of each run, or text -1 for a run that occurs once."""
        if part["shard"].iloc[0] < 0:
            return part
        sent = [[unpack(data, kind) for data, kind in zip(row, ("<u8", "<i8", "<i8", "<u4", "u1"))] for row in part["data"]]
        runs, ids, texts, at, again = map(np.concatenate, zip(*sent))
        order = np.lexsort((at, texts, ids, runs))
        new = np.r_[True, np.diff(runs[order]) != 0]
        group = np.empty(len(order), dtype=np.int64)
        group[order] = np.cumsum(new) - 1
        first = order[new][group]
        repeated = (np.bincount(group) + np.bincount(group, weights=again) > 1)[group]
        texts, at = np.where(repeated, texts[first], -1), np.where(repeated, at[first], 0)
        ends = np.cumsum([0, *(len(row[0]) for row in sent)])
        return part.assign(data=[[pack(texts[a:b], "<i8"), pack(at[a:b], "<u4")] for a, b in zip(ends, ends[1:])])

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("shard")
        own, ids, text, at, start, length = [
            unpack(data, kind).astype(np.int64) for data, kind in zip(part["data"].iloc[0], ("<u4", "<i8", "<i8", "<u4", "<u4", "<u4"))]
        answers = part["data"].iloc[1:]
        from_text = np.concatenate([np.zeros(0, dtype=np.int64), *(unpack(row[0], "<i8") for row in answers)])[own]
        from_at = np.concatenate([np.zeros(0, dtype=np.int64), *(unpack(row[1], "<u4") for row in answers)]).astype(np.int64)[own]
        # A run that overlaps its first place belongs to that place.
        first = (from_text == text) & (at - from_at < min_words)
        shift = np.where(from_text == text, 0, at - from_at)
        found = pd.DataFrame({
            "doc_id": ids, "text": text, "at": at, "last": at, "start": start, "end": start + length,
            "first": first, "from_text": from_text, "from_at": from_at, "shift": shift,
        })[from_text >= 0]
        same = found[["text", "first", "from_text", "shift"]].diff().ne(0).any(axis=1) if len(found) else found["first"]
        span = (same | found["at"].diff().ne(1)).cumsum()
        spans = found.groupby(span.to_numpy()).agg({name: "last" if name in ("last", "end") else "first" for name in found.columns})
        return spans.drop(columns="shift")

    sent = docs.mapInPandas(send, "batch long, shard long, data array<binary>")
    answers = sent.groupBy("shard").applyInPandas(answer, "batch long, shard long, data array<binary>")
    return answers.groupBy("batch").applyInPandas(
        join, "doc_id long, text long, at long, last long, start long, end long, first boolean, from_text long, from_at long")


def shared_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every span of ``min_words`` words or more that occurs again, in the same or
    another text, without regard to case and white space.

    ``doc_id``, ``start``, ``end`` (code points, end exclusive), ``words``,
    ``passage`` (id of the span first in order of ``doc_id`` and place, from which
    the others copy all or a part), ``copies`` (the passage's spans) and ``remove``:
    false for that first span.  Spans copied from different places can overlap.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored."""
    # Ids come as text: pandas would turn long numbers beside a null into floats.
    spans = stage(_spans(docs.select(F.col("doc_id").cast("string"), "text"), min_words), "run-spans")
    firsts = spans.where("first").withColumn("passage", F.xxhash64("text", "at"))
    known = firsts.select(F.col("text").alias("from_text"), F.col("at").alias("low"), F.col("last").alias("high"), "passage")
    copies = join_in_parts(spans.where("not first"), known, "from_text", "text", "at").where("from_at between low and high")
    copies = stage(copies.select(*firsts.columns), "run-copies")
    sizes = copies.groupBy("passage").agg((F.count("*") + 1).alias("copies"))
    return join_in_parts(firsts.union(copies), sizes, "passage", "text", "at").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "start", "end",
        (F.col("last") - F.col("at") + min_words).cast("int").alias("words"), "passage", "copies", (~F.col("first")).alias("remove"))
