"""The pipeline's stages: what they drop, and that their columns fit each other."""

import os

import corpus_pipeline


def test_stages_over_a_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = docs.count()
        assert name == "sharding" or docs.columns == start.columns
    assert start.count() > kept["quality classifier"] > kept["near duplicates"] > kept["decontamination"] > 0
    assert docs.select("shard", "slot").distinct().count() == kept["sharding"] == kept["mixing"]


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
    assert docs.count() == 0
