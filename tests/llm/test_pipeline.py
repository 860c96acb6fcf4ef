"""The corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny)
        assert docs.columns == columns
    assert 0.9 * before < docs.count() < before


def test_pipeline_packs_what_is_left(spark, sf_tiny):
    rows = corpus_pipeline.run(spark, sf_tiny)
    assert rows.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert rows.count() > 100
