"""Physical plans: no Python evaluation in the reports, one scan per matrix, one shuffle to clean."""

from __future__ import annotations

import os

import pytest

from cohortkit.plans import clean_reports, feed_reports, store_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    (feed_reports, "patient_analysis_report"),
    (feed_reports, "delivery_quality_by_month"),
    (feed_reports, "cleaning_report"),
    (feed_reports, "diagnosis_cooccurrence_matrix"),
    (feed_reports, "flag_rate_by_sex"),
    (clean_reports, "age_histogram_20_bins"),
    (clean_reports, "age_box_by_hypertension"),
    (clean_reports, "age_box_outliers"),
    (clean_reports, "monthly_prevalence_trend"),
    (store_reports, "engine_agreement_check"),
]


def plan_text(df) -> str:
    """The executed physical plan, with subqueries, as planned without adaptive re-planning."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.fixture(scope="module")
def where():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("module,name", REPORTS)
def test_reports_run_without_python(spark, where, module, name):
    text = plan_text(getattr(module, name)(spark, where))
    assert not any(node in text for node in PYTHON_NODES), name


def test_correlation_matrix_reads_the_feed_once(spark, where):
    text = plan_text(feed_reports.diagnosis_pair_correlation(spark, where))
    assert text.count("FileScan parquet") == 1


def test_cleaning_shuffles_once_and_filters_before_it(spark, where):
    df = feed_reports.clean_records(spark, where)
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 1
    before_shuffle = text.split("Exchange hashpartitioning")[1]
    assert "atleastnnonnulls" in before_shuffle


@pytest.mark.parametrize(("name", "scans"), [("cleaning_report", 1), ("patient_analysis_report", 4)])
def test_reports_read_the_feed_as_often_as_they_say(spark, where, name, scans):
    assert plan_text(getattr(feed_reports, name)(spark, where)).count("FileScan parquet") == scans
