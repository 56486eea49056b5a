"""Collocations against a plain count of all phrases.  The texts are made up."""

import random
import re
from collections import Counter, defaultdict

from pricelens.llm import phrase_mining
from support_rows import documents


def collocations(rows, least, share, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(zip(*[words[i:] for i in range(n)]))
    found = []
    for lang, seen in counts.items():
        often = {p: n for p, n in seen.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= share * often[p[i:j]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "BATCH_WORDS", 700)
    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", 1000)
    monkeypatch.setattr(phrase_mining, "HOT", 0.05)  # so that stripes of frequent words are spread
    pick = random.Random(4)
    rows = [(text, None) for _, text, *_ in documents()]
    for i in range(300):
        text = " ".join(pick.choice("the a New york city of London\x1c é É , . ! \n \t on".split(" ")) for _ in range(60))
        rows.append((text + " out of the blue and on the spot" * (i % 3), pick.choice(["en", "de", None, ""])))
    rows += rows[-20:]
    docs = spark.createDataFrame(rows, "text STRING, lang STRING").selectExpr("*", "1 AS n", "2 AS id", "'x' AS phrase", "3 AS words")
    for least, share, top in ((20, 100, 2000), (8, 70, 50)):
        found = phrase_mining.collocations(docs.repartition(3), least=least, share=share, top=top)
        assert sorted(map(tuple, found.collect())) == collocations(rows, least, share, top)


def test_texts_without_frequent_phrases_have_none(spark):
    docs = spark.createDataFrame([("one two", "en"), (None, None), ("", "en")], "text STRING, lang STRING")
    assert phrase_mining.collocations(docs).count() == 0
    assert phrase_mining.collocations(docs.limit(0)).count() == 0
    phrases, sizes = phrase_mining.frequent_phrases(docs, least=1)
    assert {(r.phrase, r.n, r.most) for r in phrases.collect()} == {("one", 1, 1), ("two", 1, 1), ("one two", 1, 0)}
    assert {r.lang: r.size for r in sizes.collect()} == {"en": 2, "und": 0}
