"""Patient tables, matched controls and period summaries against plain Python and their stated bounds."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import matching, timelines
from cohortkit.workspace import new_run_folder


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def number(text, whole):
    value = float(text)
    if whole and value != int(value):
        raise ValueError(text)
    return int(value) if whole else value


def test_every_control_is_used_once_and_close(spark):
    people = spark.range(3000).select(F.col("id"), (F.col("id") % 3 == 0).alias("case"), (F.xxhash64("id") % 1000 / 250.0).alias("score"))
    score = {r.id: r.score for r in people.collect()}
    pairs = [p for p in matching.matched_pairs(people, "id", "case", "score", (0.01, 0.1)).collect()]
    used = [p.control_id for p in pairs if p.control_id is not None]
    assert len(pairs) == 1000 and len(set(used)) == len(used) > 950
    assert all(p.control_id is None or abs(score[p.case_id] - score[p.control_id]) < 0.1 for p in pairs)


def test_history_with_late_deliveries_equals_a_rebuild(spark):
    draw, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = [(draw.randrange(12), start + dt.timedelta(days=draw.randrange(15)), i, draw.choice("xyz") if draw.random() < 0.9 else None) for i in range(200)]
    schema = "k int, at timestamp, n int, v string"

    def built(parts):
        history = timelines.History(new_run_folder(spark, "test_history"), "k", "at", ["n"], ["v"])
        for i, part in parts:
            history.add(spark.createDataFrame(part, schema), i)
        return sorted(map(tuple, history.read(spark).collect()), key=str)

    whole = built([(0, rows)])
    assert built([(0, rows[:80]), (1, rows[80:81]), (2, rows[81:]), (2, rows[81:])]) == whole
    for k in range(12):
        mine = sorted((r for r in whole if r[0] == k), key=lambda r: r[2])
        assert all(a[3] == b[2] and a[1] != b[1] for a, b in zip(mine, mine[1:])) and (not mine or mine[-1][3] is None)
