"""Quality classifier: accuracy on held-out documents, whole texts, odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm.queries import quality_scores
from cohortkit.llm.quality import ByteConvNet, byte_codes, good_documents, quality_score


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality_scores(spark, folder).join(labels, "doc_id").where("held_out").select("score", "quality").toPandas()
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    area = np.mean([(good > b).mean() + (good == b).mean() / 2 for b in bad])
    assert area > 0.97 and (good >= 0.5).mean() > 0.97 and (bad < 0.5).mean() > 0.85


def test_repeated_words_are_flagged():
    assert (byte_codes(b"  a b b b b b c") >= 256).tolist() == [False] * 10 + [True] * 4 + [False]
    assert byte_codes(b"").size == 0 and byte_codes(b"   ").size == 3 and not (byte_codes(b"a b c d e f") >= 256).any()


def test_whole_text_counts(spark):
    net = ByteConvNet.fresh()
    net.tables[:] = 0
    net.tables[0, ord("#")] = 1
    net.weights[:], net.bias = -1, 3
    texts = [("x" * 100_000 + "#",), ("x" * 100_000,), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(quality_score(F.col("text"), net)).collect()]
    assert got[0] < 0.5 and all(x > 0.9 for x in got[1:])


def test_no_labels_keep_everything(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert good_documents(docs, labels).count() == 2 and good_documents(docs.limit(0), labels).count() == 0
