"""Released and mined tables checked against brute-force versions in Python."""

from __future__ import annotations

import glob
import json
import math
import os
from collections import Counter
from itertools import combinations

import pytest

from cohortkit.plans import cohort_reports
from cohortkit.plans.tables import clean_feed
from cohortkit.schema import flag_columns


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_frequent_combinations(spark, folder):
    rows = clean_feed(spark, folder).collect()
    flags = sorted(f for f in (rows[0].asDict() if rows else []) if f.startswith("dx_"))
    sets = Counter()
    for r in rows:
        held = [f for f in flags if r[f] == 1]
        for size in range(1, len(held) + 1):
            sets.update(combinations(held, size))
    want = {",".join(s): n for s, n in sets.items() if len(s) > 1 and n * 100 >= len(rows)}
    got = cohort_reports.frequent_diagnosis_combinations(spark, folder).collect()
    assert {r.diagnoses: r.n for r in got} == want
    assert len(got) == len(want)
    for r in got:
        names = r.diagnoses.split(",")
        chance = math.prod(sets[(f,)] / len(rows) for f in names)
        assert r.size == len(names)
        assert r.share == pytest.approx(r.n / len(rows))
        assert r.lift == pytest.approx(r.share / chance)


def test_research_extract_withholds_small_groups(spark, folder, monkeypatch):
    made = []
    new = cohort_reports.new_run_folder
    monkeypatch.setattr(cohort_reports, "new_run_folder", lambda *a: made.append(new(*a)) or made[-1])
    got = cohort_reports.deidentified_research_extract(spark, folder, secret="made up for this test")
    clean = clean_feed(spark, folder)
    flags = flag_columns(clean)
    band = lambda age: "Under 30" if age < 30 else "30-50" if age < 50 else "50-70" if age < 70 else "70+"
    patients, rows = {}, clean.collect()
    for r in rows:
        patients.setdefault((r.sex, band(r.age)), set()).add(r.patient_id)
    kept = [r for r in rows if len(patients[r.sex, band(r.age)]) >= 11]
    assert got.columns == ["research_id", "sex", "age_group", *flags]
    released = got.collect()
    assert Counter(tuple(r)[1:] for r in released) == Counter((r.sex, band(r.age), *[r[f] for f in flags]) for r in kept)
    assert sorted(Counter(r.research_id for r in released).values()) == sorted(Counter(r.patient_id for r in kept).values())
    report = json.loads("".join(open(p).read() for p in glob.glob(made[0].removeprefix("file:") + "/report/*.json")))
    assert report == {"n_released": len(kept), "n_withheld": len(rows) - len(kept)}
