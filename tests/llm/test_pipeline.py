"""The corpus pipeline keeps clean documents and its stages' decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_the_documents_table(spark, root):
    folder = f"{root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, docs, folder), name)
        if name == "packing":
            assert {r["doc_id"] for r in after.select("doc_id").collect()} == {r["doc_id"] for r in docs.collect()}
            break
        assert after.columns == columns and after.dtypes == docs.dtypes
        kept = after.count()
        assert kept == before if name == "personal_data" else before * 0.5 < kept < before
        if name == "personal_data":
            assert after.where("text rlike '[a-z0-9]@[a-z]'").isEmpty() and after.where("n_chars <> length(text)").isEmpty()
        docs, before = after, kept


def test_empty_and_odd_documents(spark, root):
    folder = f"{root}/sf0.001"
    kind = spark.read.parquet(f"{folder}/documents.parquet").schema
    odd = spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (None, "", "en", "s", 0), (2, "one text", "en", "s", 8)], kind)
    for docs, rows in ((odd, 2), (odd.limit(0), 0)):
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.count() == rows
