"""Top-k search against scoring every pair, with ties, gaps and odd vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import topk
from cohortkit.llm.topk import top_matches


@pytest.mark.parametrize("block", [64, 4096])
def test_matches_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", block)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)], i) for i in range(700)]
    rows += [(i, rows[i % 7][1], 0) for i in range(700, 760)]
    rows += [(2000, None, 0), (2050, [float("nan")] * 12, 0), (2051, [None] * 12, 0), (2100, [0.5, -1.0], 0), (2150, [], 0), (2001, [math.inf] * 12, 0), (None, [0.1] * 12, 0)]
    got = {}
    for r in top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int"), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    sound = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    assert set(got) == {i for i in sound if i % 50 == 0}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]


def test_few_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_matches(spark.createDataFrame([], schema), F.col("vec_id") % 50 == 0).count() == 0
    assert top_matches(spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema), F.col("vec_id") % 50 == 0).count() == 1
