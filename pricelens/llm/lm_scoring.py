"""Score texts with a word-pair language model trained on the corpus itself.

The model interpolates word pairs with single words:
P(w | v) = c(v w) / (c(v) + m) + m / (c(v) + m) * P(w), where c counts the training
texts and P(w) adds 0.1 to every count.

Texts are read once, into batches of about a million words.  A batch lists each
distinct word and each distinct pair once, whatever their number, and sends them to
shards by hash.  Word shards add up the counts.  Pair shards build one trie each
(see ``ngram_trie``) and answer the batches from it.  So the model is spread over the
cluster, grows with the corpus, and a very frequent word or pair costs one entry per
batch.  Pairs with a very frequent first word are spread over all shards; there are
at most ``1 / HOT`` such words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import pack, read_table, stage, unpack
from pricelens.llm.ngram_trie import VALUES, PairTrie, quantise
from pricelens.llm.simhash import LOWER, WORD_BYTES

BATCH_TOKENS = 1_000_000
SHARD_TOKENS = 1_000_000
#: Share of all words from which a first word's pairs are spread over all shards.
HOT = 0.001
ADDED = 0.1
#: Hash of the end of a text, and of what stands before its first word.
END, START = np.uint64(1), np.uint64(0)
#: Stands for a null ``doc_id`` in a batch.
NO_ID = np.iinfo(np.int64).min


def read_batches(docs: DataFrame) -> DataFrame:
    """Batches of whole texts: their ids, words and tokens, packed."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = count(TaskContext.get().partitionId() << 32)
        ids, held, lengths, codes = [], [], [], []
        known: dict[bytes, int] = {b"": 0}  # the end of a text is token 0
        size = 0

        def batch() -> pd.DataFrame:
            tokens = np.concatenate(codes)
            words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), dtype=np.uint64, count=len(known))
            words[0] = END
            trained = np.repeat(~np.array(held, dtype=bool), lengths)
            counts = np.bincount(tokens[trained], minlength=len(known))
            return pd.DataFrame([{
                "batch": next(names), "doc_ids": pack(np.array(ids), "<i8"), "held": pack(np.array(held), "u1"),
                "lengths": pack(np.array(lengths), "<u4"), "tokens": pack(tokens, "<u4"), "words": pack(words, "<u8"),
                "counts": pack(counts, "<u4"), "trained": int(counts.sum()), "texts": len(held) - sum(held),
            }])

        for part in parts:
            for doc_id, text, out in zip(part["doc_id"], part["text"], part["held_out"]):
                words = WORD_BYTES.findall((text or "").encode("utf-8", "replace").translate(LOWER))
                codes.append(np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words)))
                codes.append(np.zeros(1, dtype=np.int64))
                ids.append(NO_ID if doc_id is None else int(doc_id))
                held.append(bool(out))
                lengths.append(len(words) + 1)
                size += lengths[-1]
                if size >= BATCH_TOKENS:
                    yield batch()
                    size = 0
                    for own in (ids, held, lengths, codes, known):
                        own.clear()
                    known[b""] = 0
        if ids:
            yield batch()

    # Ids come as text: pandas would turn long numbers beside a null into floats.
    return docs.select(F.col("doc_id").cast("string"), "text", "held_out").mapInPandas(
        run, "batch long, doc_ids binary, held binary, lengths binary, tokens binary, words binary, counts binary, trained long, texts long")


def word_pairs(row, hot: np.ndarray, shards: int) -> tuple[np.ndarray, ...]:
    """A batch's distinct pairs in a fixed order: first and second word's hash,
    training count, shard, and each token's pair."""
    tokens, words, lengths = unpack(row.tokens, "<u4").astype(np.int64), unpack(row.words, "<u8"), unpack(row.lengths, "<u4")
    before = np.r_[0, tokens[:-1]]
    before[np.r_[0, np.cumsum(lengths)[:-1]]] = 0  # the end is never first, so 0 is free for the start
    pairs, own = np.unique(before << 32 | tokens, return_inverse=True)
    trained = np.repeat(unpack(row.held, "u1") == 0, lengths)
    counts = np.bincount(own[trained], minlength=len(pairs))
    first = np.where(pairs >> 32 == 0, START, words[pairs >> 32])
    second = words[pairs & 0xFFFFFFFF]
    spread = np.isin(first, hot)
    shard = (np.where(spread, first ^ (second * np.uint64(0x9E3779B97F4A7C15)), first) % np.uint64(shards)).astype(np.int64)
    return first, second, counts, shard, own


def _by_shard(shard: np.ndarray) -> dict[int, np.ndarray]:
    """Places of each shard's values, in their order."""
    order = np.argsort(shard, kind="stable")
    targets, first = np.unique(shard[order], return_index=True)
    return dict(zip(targets.tolist(), np.split(order, first[1:])))


def _messages(batch: int, shard: np.ndarray, columns: dict[str, tuple[np.ndarray, str]]) -> pd.DataFrame:
    """One row per shard with its part of the columns, in their order."""
    places = _by_shard(shard) if len(shard) else {}
    rows = {"batch": batch, "shard": list(places)}
    for name, (values, kind) in columns.items():
        rows[name] = [pack(values[at], kind) for at in places.values()]
    return pd.DataFrame(rows)


def count_words(batches: DataFrame, shards: int, hot: float) -> DataFrame:
    """For each batch and shard: its words' total counts.  One row per shard also
    has the number of distinct words and those counted ``hot`` times or more."""

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                words = unpack(row.words, "<u8")
                yield _messages(row.batch, (words % np.uint64(shards)).astype(np.int64),
                                {"words": (words, "<u8"), "counts": (unpack(row.counts, "<u4"), "<u4")})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        words = [unpack(w, "<u8") for w in part["words"]]
        distinct, own = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(totals, own, np.concatenate([unpack(c, "<u4") for c in part["counts"]]))
        ends = np.cumsum([0, *map(len, words)])
        out = part[["batch", "shard"]].assign(reply=[pack(totals[own[a:b]], "<u8") for a, b in zip(ends, ends[1:])])
        often = totals >= hot
        out["vocabulary"], out["hot"] = 0, pack(np.array([]), "<u8")
        out["hot_counts"] = out["hot"]
        out.iloc[0, 3:] = [int((totals > 0).sum()), pack(distinct[often], "<u8"), pack(totals[often], "<u8")]
        return out

    sent = batches.select("batch", "words", "counts").mapInPandas(send, "batch long, shard long, words binary, counts binary")
    return sent.groupBy("shard").applyInPandas(
        add, "batch long, shard long, reply binary, vocabulary long, hot binary, hot_counts binary")


def answer_pairs(batches: DataFrame, shards: int, hot: np.ndarray, hot_counts: np.ndarray, strength: float) -> DataFrame:
    """For each batch and shard: codes of its pairs' probabilities and backoff weights."""

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                first, second, counts, shard, _ = word_pairs(row, hot, shards)
                yield _messages(row.batch, shard, {"first": (first >> np.uint64(33), "<u4"), "second": (second >> np.uint64(33), "<u4"),
                                                   "counts": (counts, "<u4")})

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        sent = [(unpack(a, "<u4").astype(np.int64), unpack(b, "<u4").astype(np.int64)) for a, b in zip(part["first"], part["second"])]
        keys, own = np.unique(np.concatenate([a << 32 | b for a, b in sent]), return_inverse=True)
        pairs = np.zeros(len(keys), dtype=np.int64)
        np.add.at(pairs, own, np.concatenate([unpack(c, "<u4") for c in part["counts"]]))
        keys, pairs = keys[pairs > 0], pairs[pairs > 0]
        contexts, own = np.unique(keys >> 32, return_inverse=True)
        totals = np.bincount(own, weights=pairs, minlength=len(contexts))
        spread, at, found = np.intersect1d(contexts, (hot >> np.uint64(33)).astype(np.int64), return_indices=True)
        totals[at] = hot_counts[found]
        total = totals[own] + strength
        find = PairTrie(keys >> 32, keys & 0xFFFFFFFF, pairs / total, strength / total).open()
        return part[["batch", "shard"]].assign(reply=[pack(np.concatenate(find(a, b)), "u1") for a, b in sent])

    sent = batches.select("batch", "held", "lengths", "tokens", "words").mapInPandas(
        send, "batch long, shard long, first binary, second binary, counts binary")
    return sent.groupBy("shard").applyInPandas(answer, "batch long, shard long, reply binary")


def score_texts(docs: DataFrame, strength: float = 500.0) -> DataFrame:
    """Score every text with a model of those whose ``held_out`` is false.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are ignored.
    Words are lower-cased in A-Z; the end of a text counts as a token, so a null or
    empty text has one.  Returns ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words only) and ``score``, log10
    probabilities of the text.  A null ``held_out`` counts as false."""
    batches = stage(read_batches(docs), "lm-batches")
    sums = batches.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("n"), F.coalesce(F.sum("texts"), F.lit(0)).alias("texts")).first()
    total = sums.n
    shards = max(1, -(-total // SHARD_TOKENS))
    words = stage(count_words(batches, shards, max(HOT * total, 1)), "lm-words")
    vocabulary = words.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    often = words.where("vocabulary > 0").select("hot", "hot_counts").collect()  # at most 1 / HOT words in all
    hot = np.concatenate([[START], *[unpack(r.hot, "<u8") for r in often]]).astype(np.uint64)
    hot_counts = np.concatenate([[sums.texts], *[unpack(r.hot_counts, "<u8") for r in often]]).astype(np.int64)
    order = np.argsort(hot)
    hot, hot_counts = hot[order], hot_counts[order]
    hot_backoff = VALUES[quantise(strength / (hot_counts + strength))]
    pairs = answer_pairs(batches, shards, hot, hot_counts, strength)
    replies = words.select("batch", "shard", F.lit("words").alias("kind"), "reply").union(
        pairs.select("batch", "shard", F.lit("pairs"), "reply"))
    mass = total + ADDED * (vocabulary + 1)

    def finish(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(part.itertuples())
        tokens, words = unpack(row.tokens, "<u4"), unpack(row.words, "<u8")
        first, _, _, shard, own = word_pairs(row, hot, shards)
        counts, codes = np.zeros(len(words), dtype=np.int64), np.zeros((2, len(first)), dtype=np.uint8)
        sent_words, sent_pairs = _by_shard((words % np.uint64(shards)).astype(np.int64)), _by_shard(shard)
        for answer in answers.itertuples():
            if answer.kind == "words":
                counts[sent_words[answer.shard]] = unpack(answer.reply, "<u8")
            else:
                codes[:, sent_pairs[answer.shard]] = unpack(answer.reply, "u1").reshape(2, -1)
        single = (counts + ADDED)[tokens] / mass
        backoff = np.where(codes[1] > 0, VALUES[codes[1]], 1.0)
        # A shard may hold no trained pair of a word whose pairs are spread over all.
        at = np.minimum(np.searchsorted(hot, first), len(hot) - 1)
        backoff = np.where(hot[at] == first, hot_backoff[at], backoff)
        lengths = unpack(row.lengths, "<u4").astype(np.int64)
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        add = lambda values: np.add.reduceat(values, starts)
        ids = unpack(row.doc_ids, "<i8")
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(ids, ids == NO_ID), "held_out": unpack(row.held, "u1") > 0, "n_tokens": lengths,
            "n_known": add((counts[tokens] > 0).astype(np.int64)), "train_tokens": total, "base_score": add(np.log10(single)),
            "score": add(np.log10(np.minimum(VALUES[codes[0]][own] + backoff[own] * single, 1.0))),
        })

    own = batches.drop("counts", "trained", "texts")
    return own.groupBy("batch").cogroup(replies.groupBy("batch")).applyInPandas(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; a tenth of them, by the CRC of their id, is held out."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
