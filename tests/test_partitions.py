"""Steps that hold rows in memory get them dealt out, not by whole input splits."""

from __future__ import annotations

import pytest

from cohortkit.operators.clean import drop_duplicate_rows
from cohortkit.operators.keyed import first_per_key


@pytest.fixture
def records(spark, tmp_path):
    # The second half repeats the first; the sign of a zero makes no difference.
    rows = [(i % 50, 0.0 if i < 300 else -0.0, f"f{i % 3}", i % 100) for i in range(600)]
    spark.createDataFrame(rows, "patient_id int, age double, source_file string, line_no int").write.parquet(str(tmp_path / "records"))
    return spark.read.parquet(str(tmp_path / "records"))


def steps_before_first_shuffle(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.rpartition("Exchange")[2]


def test_duplicates_are_dropped_after_dealing_rows_out(records, capsys):
    kept = drop_duplicate_rows(records)
    below = steps_before_first_shuffle(kept, capsys)
    assert "Scan" in below and "Aggregate" not in below
    assert kept.count() == 300


def test_first_arrivals_are_picked_after_dealing_rows_out(records, capsys):
    first = first_per_key(records, "patient_id", ["source_file", "line_no"])
    below = steps_before_first_shuffle(first, capsys)
    assert "Scan" in below and "Aggregate" not in below and "Sort" not in below
    expected = {}
    for r in records.collect():
        expected[r.patient_id] = min(expected.get(r.patient_id, ("z",)), (r.source_file, r.line_no))
    assert {r.patient_id: (r.source_file, r.line_no) for r in first.collect()} == expected
