"""Find collocations: phrases whose words stand together more often than chance.

Phrases are counted with stripes.  A prefix keys a counter of the words that follow it
(0 stands for the end of a piece and for words that can't make a frequent phrase).
Merged elementwise, a stripe gives the counts of all one-word extensions of its
prefix, their sum, which is the prefix's own count, and their maximum, which tells
whether a longer phrase subsumes the prefix.

Texts are read once, into batches of about a million words.  Stripes then grow word by
word: a phrase can only be frequent if both phrases without its first and last word are.
These are marked in bit maps of bounded size.  A map that fills up lets more phrases
through to be counted, and never loses one.  Words and phrases are told apart by 64-bit
hashes until their counts are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.common import draw_marks, is_marked, pack, read_table, stage, unpack

BATCH_WORDS = 1_000_000
SHARD_WORDS = 2_000_000
#: Share of all words from which a phrase's stripe is spread over all shards.
HOT = 0.001
#: A byte that no text has stands for the marks that end a piece.
MARK = b"\xff"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + MARK * 10)


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Ids of phrases from those of their first words and last word."""
    value = prefix * np.uint64(0x9E3779B97F4A7C15) + word
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def read_batches(docs: DataFrame) -> DataFrame:
    """Batches of whole texts of one ``lang``: their distinct ``words`` with ids and
    counts, and ``tokens``, packed places in that list; place 0 ends a piece."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
        sizes: dict[str, int] = {}

        def batches(langs: list[str]) -> pd.DataFrame:
            rows = []
            for lang in langs:
                known, codes = held.pop(lang)
                tokens, seed = np.concatenate(codes), xxhash.xxh64_intdigest(lang.encode())
                ids = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in known), dtype=np.uint64, count=len(known))
                counts = np.bincount(tokens, minlength=len(known))
                rows.append((lang, [w.decode() for w in list(known)[1:]], ids[1:].view(np.int64), counts[1:],
                             int(counts[1:].sum()), pack(tokens, "<u4")))
                del sizes[lang]
            return pd.DataFrame(rows, columns=["lang", "words", "ids", "counts", "size", "tokens"])

        for part in parts:
            for lang, text in zip(part["lang"], part["text"]):
                known, codes = held.setdefault(lang, ({MARK: 0}, []))
                words = text.encode().translate(FOLD).replace(MARK, b" " + MARK + b" ").split()
                codes.append(np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.uint32, count=len(words)))
                codes.append(np.zeros(1, dtype=np.uint32))
                sizes[lang] = sizes.get(lang, 0) + len(words) + 1
                if sizes[lang] >= BATCH_WORDS:
                    yield batches([lang])
                elif sum(sizes.values()) >= 4 * BATCH_WORDS:  # many languages with few words each
                    yield batches(list(held))
        if held:
            yield batches(list(held))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "lang string, words array<string>, ids array<long>, counts array<long>, size long, tokens binary")


def _extensions(batches: DataFrame, marks: list[np.ndarray], hot: dict[int, int], shards: int, least: int) -> DataFrame:
    """Frequent phrases one word longer than the marked ones: their ``prefix`` and its
    count (``total``), the ``next`` word and their own count ``n``."""
    hot_ids = np.array(sorted(hot), dtype=np.int64).view(np.uint64)

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                tokens = unpack(row.tokens, "<u4").astype(np.int64)
                word = np.r_[np.uint64(0), np.asarray(row.ids, dtype=np.int64).view(np.uint64)][tokens]
                phrase, often = word, (tokens > 0) & is_marked(marks[0], word)
                for length, drawn in enumerate(marks[1:], start=1):
                    phrase = _longer(phrase[:-1], word[length:])
                    often = often[:-1] & often[1:]
                    often[often] = is_marked(drawn, phrase[often])
                at = np.flatnonzero(often)
                follows = np.r_[often, False][at + 1]
                after = np.where(follows, np.r_[word, np.uint64(0)][at + len(marks)], np.uint64(0))
                # One stripe per prefix: its next words and how often each follows.
                _, first, counts = np.unique(_longer(phrase[at], after), return_index=True, return_counts=True)
                prefix, after = phrase[at[first]], after[first]
                dealt = np.where(np.isin(prefix, hot_ids), _longer(prefix, after), prefix)
                shard = (dealt % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((prefix, shard))
                prefix, after, counts, shard = prefix[order], after[order], counts[order], shard[order]
                ends = np.flatnonzero(np.r_[np.diff(shard) != 0, True]) + 1 if len(shard) else []
                rows = []
                for a, b in zip([0, *ends], ends):
                    begins = np.flatnonzero(np.r_[True, np.diff(prefix[a:b]) != 0])
                    rows.append((shard[a], pack(prefix[a:b][begins], "<u8"), pack(np.diff(np.r_[begins, b - a]), "<u4"),
                                 pack(after[a:b], "<u8"), pack(counts[a:b], "<u4")))
                yield pd.DataFrame(rows, columns=["shard", "prefixes", "sizes", "next", "counts"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        prefix = np.concatenate([np.repeat(unpack(p, "<u8"), unpack(s, "<u4")) for p, s in zip(part["prefixes"], part["sizes"])])
        after = np.concatenate([unpack(w, "<u8") for w in part["next"]])
        counts = np.concatenate([unpack(c, "<u4") for c in part["counts"]])
        _, first, own = np.unique(_longer(prefix, after), return_index=True, return_inverse=True)
        n = np.bincount(own, weights=counts).astype(np.int64)
        prefix, after = prefix[first], after[first]
        stripes, own = np.unique(prefix, return_inverse=True)
        total = np.bincount(own, weights=n).astype(np.int64)
        # A shard has only a part of a hot prefix's stripe, but its count is known.
        for i in np.flatnonzero(np.isin(stripes, hot_ids)):
            total[i] = hot[int(stripes[i].view(np.int64))]
        keep = (n >= least) & (after != 0)
        return pd.DataFrame({
            "id": _longer(prefix, after)[keep].view(np.int64), "prefix": prefix[keep].view(np.int64),
            "total": total[own][keep], "next": after[keep].view(np.int64), "n": n[keep]})

    sent = batches.select("ids", "tokens").mapInPandas(
        send, "shard long, prefixes binary, sizes binary, next binary, counts binary")
    return sent.groupBy("shard").applyInPandas(merge, "id long, prefix long, total long, next long, n long")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(phrases, sizes)``: phrases of 1 to ``longest`` words that occur ``least`` times
    or more, and the number of all words (``size``) per ``lang``.

    ``phrases`` has ``lang``, ``phrase``, its number of ``words``, its count ``n``, the
    counts of its first 1, 2, ... words (``firsts``) and of its last ones (``rests``:
    what follows those first words), and ``most``, the count of the most frequent phrase that has one
    word more at either end (0 if none is frequent).

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  A null ``lang`` is
    ``und``, a null text is empty.  Repeated rows count each time."""
    batches = stage(read_batches(docs), "phrase-batches")
    sizes = stage(batches.groupBy("lang").agg(F.sum("size").alias("size")), "phrase-sizes")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = total // SHARD_WORDS + 1
    words = batches.select("lang", F.inline(F.arrays_zip("words", "ids", "counts")))
    words = words.groupBy("lang", F.col("words").alias("phrase"), F.col("ids").alias("id")).agg(F.sum("counts").alias("n"))
    none = F.array().cast("array<long>")
    level = words.where(F.col("n") >= least).select("lang", "phrase", "id", "n", none.alias("firsts"), none.alias("rests"))
    words = level = stage(level, "phrase-words")
    levels, subsumed, marks = [level], [], []
    while len(levels) < longest:
        marks.append(draw_marks(level.select("id"), "phrase-marks"))
        often = level.where(F.col("n") >= max(HOT * total, 1)).select("id", "n").collect()  # at most 1 / HOT phrases
        found = stage(_extensions(batches, marks, {r.id: r.n for r in often}, shards, least), "phrase-stripes")
        heads = level.select("lang", F.col("id").alias("prefix"), F.col("phrase").alias("head"), F.col("firsts").alias("before"))
        tails = level.select("lang", F.col("phrase").alias("tail"), F.col("id").alias("suffix"), F.col("n").alias("after"), "rests")
        last = words.select(F.col("id").alias("next"), F.col("phrase").alias("last"))
        joined = found.join(heads, "prefix").join(last, "next").withColumn("phrase", F.concat_ws(" ", "head", "last"))
        joined = joined.withColumn("tail", F.expr("substring(phrase, instr(phrase, ' ') + 1)")).join(tails, ["lang", "tail"])
        level = stage(joined.select(
            "lang", "phrase", "id", "n", F.concat("before", F.array("total")).alias("firsts"),
            F.concat(F.array("after"), "rests").alias("rests"), "prefix", "suffix"), "phrases")
        if level.isEmpty():
            break
        levels.append(level.drop("prefix", "suffix"))
        subsumed += [level.select(F.col("prefix").alias("id"), "n"), level.select(F.col("suffix").alias("id"), "n")]
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    if subsumed:
        longer = subsumed[0]
        for other in subsumed[1:]:
            longer = longer.union(other)
        phrases = phrases.join(longer.groupBy("id").agg(F.max("n").alias("most")), "id", "left")
    else:
        phrases = phrases.withColumn("most", F.lit(None).cast("long"))
    return phrases.select("lang", "phrase", (F.size("firsts") + 1).alias("words"), "n", "firsts", "rests",
                          F.coalesce("most", F.lit(0)).alias("most")), sizes


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more per ``lang`` by ``score``.

    A phrase of ``a`` occurrences is cut in two after each of its words; the parts occur
    ``l`` and ``r`` times among ``n`` words.  ``score`` is ``floor(1000 * a * n / (l * r))`` of
    the lowest-scoring cut, the first of equal ones.  Phrases inside a longer one that
    has ``share`` per cent of their occurrences or more are left out.  Ties go to
    the greater ``a``, then to the first phrase by UTF-8 bytes."""
    phrases, sizes = frequent_phrases(docs, least, longest)
    own = phrases.where((F.col("words") > 1) & (100 * F.col("most") < share * F.col("n"))).join(sizes, "lang")
    exact = lambda c, digits: c.cast(f"decimal({digits},0)")  # products may pass 64 bits
    chance = F.transform(F.sequence(F.lit(0), F.size("firsts") - 1), lambda i: F.struct(
        F.call_function("div", exact(F.col("n") * 1000, 19) * exact(F.col("size"), 18),
                        exact(F.get("firsts", i), 18) * exact(F.get("rests", i), 18)).alias("score"),
        i.alias("cut"), F.get("firsts", i).alias("l"), F.get("rests", i).alias("r")))
    scored = own.withColumn("cut", F.array_min(chance))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                         F.col("size").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
