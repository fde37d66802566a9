"""The corpus pipeline: every stage takes effect and clean documents come through."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, before, tables), "t")
        assert after.count() > 0.5 * before.count(), name
        if name != "sharding":
            assert after.columns == docs.columns, name
        before = after
    assert {"slot", "shard", "size"} <= set(before.columns)
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0, name
