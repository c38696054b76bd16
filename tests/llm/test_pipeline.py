"""The corpus pipeline over the test tables."""

import os

import corpus_pipeline


def test_each_stage_narrows_or_keeps_its_input(spark, data_dir):
    for name in ("sf0.001", "odd"):
        root = os.path.join(data_dir, name)
        result = corpus_pipeline.run(spark, root)
        documents = spark.read.parquet(f"{root}/documents.parquet")
        assert 0 < result.count() <= documents.count()
        assert result.join(documents, "doc_id", "left_anti").where("doc_id is not null").count() == 0
