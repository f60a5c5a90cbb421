from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline


def _stage(spark, name, docs, tables_dir):
    return dict(pipeline.STAGES)[name](spark, docs, tables_dir)


def test_stages_on_the_sample_table(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == pipeline.DOCUMENT
        after = docs.count()
        assert name == "source mixing" or 0.5 * before < after < before
        before = after
    copies = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert max(copies.values()) <= 3
    tokens = _stage(spark, "packing", docs, sf001).groupBy("doc_id").sum("length").collect()
    assert {r.doc_id for r in tokens} == set(copies)


def test_dedup_stages_keep_one_row_of_each_group(spark, sf001):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, long), (1, long), (2, long + " "), (None, "a b"), (None, "a b"), (3, None), (4, ""), (5, long.replace("w7 ", "v7 ")),
            (1, "other"), (6, "x")]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    exact = _stage(spark, "exact dedup", docs, sf001)
    assert Counter((r.doc_id, (r.text or "")[:5]) for r in exact.collect()) == Counter(
        [(2, "w0 w1"), (None, "a b"), (3, ""), (5, "w0 w1"), (1, "other"), (6, "x")])
    near = _stage(spark, "near dedup", docs, sf001).collect()
    assert Counter((r.doc_id, (r.text or "")[:5]) for r in near) == Counter(
        [(1, "w0 w1"), (None, "a b"), (3, ""), (4, ""), (1, "other"), (6, "x")])


def test_stages_take_an_empty_table(spark, sf001):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, sf001).collect() == [], name
