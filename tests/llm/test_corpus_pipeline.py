"""The pipeline's stages on made-up documents, odd rows among them."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import simhash
from support_rows import SCHEMA, documents, make, words


def write_tables(spark, folder, rows):
    make(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels = [(r[0], i % 3 > 0, i % 5 == 0) for i, r in enumerate(rows)] + [(None, True, None)]
    labels = spark.createDataFrame(labels, "doc_id LONG, quality BOOLEAN, toxic BOOLEAN")
    labels.select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int")).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_one_row_of_each_group_stays(spark):
    rows = documents()
    nameless = (None, " ".join(words(90, 9)), None, None, None)
    again = rows + [nameless, nameless, rows[3], rows[6], (None, rows[6][1], None, None, None), (rows[3][0], " ".join(words(90, 8)), None, None, None)]
    found = corpus_pipeline.keep_one_of_each_group(spark, make(spark, again), "")
    assert found.columns == make(spark).columns
    kept = Counter(r.doc_id for r in found.collect())
    groups = simhash.near_duplicates(make(spark)).collect()
    assert kept == Counter({r.component_id for r in groups}) + Counter([None, rows[3][0]])


def test_secrets_are_masked_and_nothing_else_changes(spark):
    rows = [(1, "my password = hunter22 ok", "en", "a", 25), (2, None, None, None, None), (3, "plain", "en", "a", 5)]
    found = corpus_pipeline.mask_secrets(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert [tuple(r) for r in found] == [(1, "my [SECRET] ok", "en", "a", 14), *rows[1:]]


def test_mix_takes_whole_rows_near_the_targets(spark):
    rows = [(i if i % 7 else None, f"{i} " + "w " * 99, None, "ab"[i % 2], None) for i in range(400)]
    found = corpus_pipeline.mix(spark, make(spark, rows + rows[:1]), "")
    assert found.columns == make(spark).columns
    # 401 equal sizes are shared 5 to 2.
    taken = Counter(r.source for r in found.collect())
    assert abs(taken["a"] - 401 * 5 / 7) <= 2 and abs(taken["b"] - 401 * 2 / 7) <= 2


def test_pipeline_packs_what_the_stages_keep(spark, tmp_path):
    rows = [(i, " ".join(words(150, i)), "en", "abc"[i % 3], None) for i in range(100, 200)]
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, documents() + rows))
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert "TOKENIZER_DIR" in os.environ and packed.count() > 0
    assert used.where("n > 1024 or n <> end").count() == 0


def test_stages_accept_an_empty_table(spark, tmp_path):
    (tmp_path / "some").mkdir()
    folder = write_tables(spark, tmp_path / "some", documents())
    docs = make(spark, [])
    for _, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, folder)
        assert docs.count() == 0
        docs = make(spark, [])
