"""Small made-up documents for the text operators, with odd rows among them."""

import random

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def words(n, seed, size=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(size)}x" for _ in range(n)]


def documents():
    base = " ".join(words(120, 1))
    texts = [
        None, "", " \n\t ", "one", "one", "Two words", base, base, base.upper(), base.replace("w1", "v1", 1),
        " ".join(words(60, 2)) + "\n" + base, base + "\n" + " ".join(words(70, 3)), "é ü ñ 😀 " * 30,
        " ".join(words(30000, 4)), "again " * 3000, "<|endoftext|> <|im_end|>", "x" * 5000,
    ]
    sources = ["b", None, "a", "é", "b", "b"]
    return [(i * 7, t, None, sources[i % len(sources)], None) for i, t in enumerate(texts)]


def make(spark, rows=None):
    """The documents with extra columns whose names the operators use inside."""
    df = spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
    return df.selectExpr("*", "1 AS key", "2 AS digest", "'x' AS fingerprint", "3 AS rank", "4 AS prefix")
