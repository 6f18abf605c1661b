"""The corpus pipeline over the sample tables."""

from __future__ import annotations

import corpus_pipeline
from rollcall.sinks.tables import stage


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for k, (_, function) in enumerate(corpus_pipeline.STAGES):
        docs = stage(function(spark, docs, folder))
        sizes.append(docs.count())
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > 0.7 * sizes[0]
    assert sizes[1] > sizes[2] == sizes[3]
    assert sizes[4] == sizes[5]
    assert docs.where("size(token_ids) = 0").count() <= 3
