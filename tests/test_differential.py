"""Differential property tests: cleaning against pandas, histograms against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.operators import clean as cl
from cohortkit.operators import stats

ages = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([45.2, 45.9, -1.9, 0.0, 104.0, 1040.0]), st.integers(-5, 120).map(float))
rows = st.lists(
    st.tuples(st.integers(1, 4), ages, st.sampled_from(["F", "M", " F", "", None]), st.sampled_from([0, 1, None])),
    min_size=0,
    max_size=25,
)

SLOW = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def pandas_clean(data):
    df = pd.DataFrame(data, columns=["id", "age", "sex", "flag"]).astype({"age": "float64"})
    df["flag"] = df["flag"].astype("Int64")
    df = df.drop_duplicates()
    df = df[df["id"].notna() & df["age"].notna() & df["sex"].notna() & df["flag"].notna()]
    df = df.assign(age=np.trunc(df["age"]).astype(int))
    return sorted((int(r.id), int(r.age), r.sex, int(r.flag)) for r in df.itertuples())


@SLOW
@given(rows)
def test_clean_matches_pandas(spark, data):
    df = spark.createDataFrame(data, "id int, age double, sex string, flag int")
    got = sorted(tuple(r) for r in cl.clean_records(df).collect())
    assert got == pandas_clean(data)


@SLOW
@given(st.lists(st.integers(-3, 130), min_size=1, max_size=60))
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = stats.histogram(df, "v", 20).orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values, dtype=float), bins=20)
    assert [r.n for r in got] == counts.tolist()
    assert all(math.isclose(r.lo, e, abs_tol=1e-9) for r, e in zip(got, edges[:-1]))
