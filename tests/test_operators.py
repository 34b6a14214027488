"""Edge cases of the operators on small rows built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, fixed_decimals, percent_label, readable_label, right_closed_interval
from cohortkit.operators import aggregate as agg
from cohortkit.operators import clean as cl
from cohortkit.operators import reshape, stats
from cohortkit.sources.store import group_documents


def test_truncate_to_int(spark):
    df = spark.createDataFrame([(45.9,), (-1.9,), (float("nan"),), (None,), (450.0,)], "age double")
    got = [r.age for r in cl.truncate_to_int(df, ["age"]).collect()]
    assert got == [45, -1, None, None, 450]


def test_clean_drops_copies_before_truncating(spark):
    df = spark.createDataFrame([(1, 45.2), (1, 45.2), (1, 45.9), (2, None), (3, float("nan"))], "id int, age double")
    got = sorted(tuple(r) for r in cl.clean_records(df).collect())
    assert got == [(1, 45), (1, 45)]


def test_drop_duplicates_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, "a")], "id int, v double, s string")
    assert cl.drop_duplicate_rows(df).count() == 2


def test_fill_numeric_leaves_text(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a int, b double, s string")
    row = cl.fill_numeric(df).collect()[0]
    assert (row.a, row.b, row.s) == (0, 0.0, None)


def test_empty_input_mean_and_group(spark):
    df = spark.createDataFrame([], "age int")
    assert agg.column_mean(df, "age").collect()[0][0] is None
    assert group_documents(df, None, avg_age=F.avg("age")).count() == 0


def test_value_counts_order(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (None,), (2,), (1,)], "v int")
    got = [(r.value, r.n) for r in agg.value_counts(df, "v").collect()]
    assert got == [(0, 2), (1, 2), (2, 1)]


def test_histogram_edges(spark):
    got = {r.bin: r.n for r in stats.histogram(spark.createDataFrame([(0,), (100,)], "v int"), "v", 20).collect()}
    assert got[0] == 1 and got[19] == 1 and sum(got.values()) == 2 and len(got) == 20
    got = {r.bin: r.n for r in stats.histogram(spark.createDataFrame([(5,), (5,)], "v int"), "v", 20).collect()}
    assert got[10] == 2 and sum(got.values()) == 2


def test_histogram_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    values = [rng.choice([-1, 0, 18, 45, 101, 104, 1040]) if rng.random() < 0.1 else rng.randint(1, 100) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    lo, hi = float(min(values)), float(max(values))
    w = (hi - lo) / 20
    want = [0] * 20
    for v in values:
        b = 19
        for i in range(20):
            if lo + i * w <= v < lo + (i + 1) * w:
                b = i
                break
        want[b] += 1
    got = [r.n for r in stats.histogram(df, "v", 20).orderBy("bin").collect()]
    assert got == want


def test_box_summary_examples(spark):
    df = spark.createDataFrame([(0, v) for v in (40, 42, 44, 46, 48, 99)] + [(1, v) for v in (0, 0, 0, 100)], "k int, v int")
    got = {r.k: r for r in stats.box_summary(df, "k", "v").collect()}
    a = got[0]
    assert (a.q1, a.median, a.q3, a.whisker_lo, a.whisker_hi, a.n_outliers) == (42.5, 45.0, 47.5, 40.0, 48.0, 1)
    b = got[1]
    assert (b.q3, b.whisker_hi, b.n_outliers) == (25.0, 25.0, 1)
    out = stats.box_outliers(df, "k", "v").collect()
    assert sorted((r.k, r.v) for r in out) == [(0, 99), (1, 100)]


def test_correlations(spark):
    rows = [(1, 1, 0), (0, 0, 0), (1, None, 0), (0, 1, 0), (1, 1, 0), (None, 0, 0)]
    df = spark.createDataFrame(rows, "a int, b int, z int")
    zero = {(r.col_a, r.col_b): r.r for r in stats.correlation_pairs(df, ["a", "b", "z"], null_as_zero=True).collect()}
    assert math.isclose(zero[("a", "b")], 1 / 3, rel_tol=1e-9)
    assert zero[("a", "z")] is None
    pair = {(r.col_a, r.col_b): r.r for r in stats.correlation_pairs(df, ["a", "b", "z"], False, "computed", True).collect()}
    assert math.isclose(pair[("a", "b")], 0.5773502691896258, rel_tol=1e-9)
    assert pair[("b", "a")] == pair[("a", "b")]
    assert pair[("a", "a")] == 1.0 and pair[("z", "z")] is None


def test_top_k_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None)], "name string, n bigint")
    assert [r.name for r in reshape.top_k(df, "n", 1, ["name"]).collect()] == ["a"]
    assert [r.name for r in reshape.top_k(df, "n", 3, ["name"]).collect()] == ["a", "b", "c"]


def test_age_band_and_intervals(spark):
    df = spark.createDataFrame([(29.0,), (30.0,), (50.0,), (70.0,), (None,), (float("nan"),)], "age double")
    got = [r.b for r in df.select(age_band("age").alias("b")).collect()]
    assert got == ["Under 30", "30-50", "50-70", "70+", "70+", "70+"]
    df = spark.createDataFrame([(a, 1) for a in (0, 1, 20, 21, 101, 102)], "age int, flag int")
    sums = {r.g: r.s for r in df.groupBy(right_closed_interval("age").alias("g")).agg(F.sum("flag").alias("s")).collect()}
    assert sums == {None: 2, "(0, 20]": 2, "(20, 40]": 1, "(80, 101]": 1}


def test_readable_labels(spark):
    names = ["dx_type2_diabetes", "dx_covid19long", "dx_COPD", "dx_covid19_long", "dx_ckd_stage3", "dx_a__b"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.l for r in df.select(readable_label("n").alias("l")).collect()]
    assert got == ["Type2 Diabetes", "Covid19Long", "Copd", "Covid19 Long", "Ckd Stage3", "A  B"]


def test_number_labels(spark):
    df = spark.createDataFrame([(6.25,), (0.15,), (1234.5,), (-0.001,), (None,)], "v double")
    got = [r.t for r in df.select(fixed_decimals("v", 1).alias("t")).collect()]
    assert got == ["6.2", "0.1", "1234.5", "-0.0", None]
    df = spark.createDataFrame([(0.0625,), (0.175,)], "v double")
    assert [r.t for r in df.select(percent_label("v", 1).alias("t")).collect()] == ["6.2%", "17.5%"]


def test_flag_rates_long(spark):
    df = spark.createDataFrame([("F", 1, None), ("F", 0, 1), (None, 1, 1), ("F", None, 0)], "sex string, dx_a int, dx_b int")
    got = {(r.sex, r.flag): (r.cases, r.n, r.rate) for r in agg.flag_rates_long(df, ["sex"]).collect()}
    assert got[("F", "dx_a")] == (1, 2, 0.5)
    assert got[("F", "dx_b")] == (1, 2, 0.5)
    assert got[(None, "dx_a")] == (1, 1, 1.0)


def test_share_of_total_sums_to_one(spark):
    df = spark.createDataFrame([(1, 0, 1), (1, 1, 0)], "a int, b int, c int")
    got = {r.name: (r.n, r.share) for r in agg.share_of_total(df, ["a", "b", "c"]).collect()}
    assert got["a"] == (2, 0.5) and math.isclose(sum(s for _, s in got.values()), 1.0)
    zero = spark.createDataFrame([(0, 0, 0)], "a int, b int, c int")
    assert all(r.share is None for r in agg.share_of_total(zero, ["a", "b", "c"]).collect())


@pytest.mark.parametrize("probs", [[0.25, 0.5, 0.75]])
def test_approx_quantiles_are_values_within_rank_error(spark, probs):
    values = list(range(1000)) + [5000] * 10
    df = spark.createDataFrame([(0, float(v)) for v in values], "k int, v double")
    row = stats.approx_quantiles(df, ["k"], "v", probs).collect()[0]
    n = len(values)
    for p, q in zip(probs, row.quantiles):
        assert q in values
        below = sum(1 for v in values if v < q) / n
        at_most = sum(1 for v in values if v <= q) / n
        assert below <= p + 0.01 and at_most >= p - 0.01
