"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

``run`` applies the stages in turn to a folder's ``documents`` table. Each stage works on all that
the one before it kept, which is written as Parquet to the shared checkpoint folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import decontamination, mixing, neardup, quality, sharding
from cohortkit.workspace import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return neardup.without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard and a slot in it; copies share a shard."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the sharded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = new_run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{base}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
