"""Each report with a SQL statement returns what DuckDB returns for that SQL, on two datasets.

The odd dataset is a small copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cohortkit.plans import clean_reports, cohort_reports, extract_jobs, feed_reports, loads, patient_timelines, store_reports
from cohortkit.plans.report_sql import report_sql
from tests.compare import assert_same_rows, duckdb_rows

MODULES = (feed_reports, clean_reports, cohort_reports, patient_timelines, store_reports, loads, extract_jobs)

# Reports whose row order is part of the result.
ORDERED = {"hypertension_by_age", "hypertension_value_counts", "diseases_by_age_interval", "top_diseases"}

SQL = report_sql()


def report(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_report_sql(spark, name, dataset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = report(name)(spark, folder)
    got = df.collect()
    want_cols, want = duckdb_rows(folder, SQL[name])
    assert_same_rows(df.columns, [tuple(r) for r in got], want_cols, want, ordered=name in ORDERED)
