"""Reports whose answer is not stated in SQL, checked against brute-force versions in Python."""

from __future__ import annotations

import csv
import io
import json
import math
import os
import re

import pytest

from cohortkit.plans import clean_reports, extract_jobs, feed_reports, loads, models
from cohortkit.plans.tables import clean_feed, csv_extracts, feed
from cohortkit.sources import extracts

TOKENS = {"", "NA", "null", "NULL", "N/A", "n/a", "NaN", "#N/A", "None"}


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def brute_records(spark, where):
    """(file_name, delivered_at, header, records) per extract, parsed by Python's csv module."""
    out = []
    for row in csv_extracts(spark, where).collect():
        recs = [r for r in csv.reader(io.StringIO(row.content, newline="")) if r != []]
        out.append((row.file_name, row.delivered_at, recs[0], recs[1:]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_malformed_records(spark, dataset):
    got = {(r.file_name, r.record_no): r.n_fields for r in extract_jobs.csv_malformed_records(spark, folder(dataset)).collect()}
    want = {}
    for name, _, header, recs in brute_records(spark, folder(dataset)):
        for i, rec in enumerate(recs, start=1):
            if len(rec) != len(header):
                want[(name, i)] = len(rec)
    assert got == want


def _num(v, kind):
    if v is None:
        return None
    f = float(v)
    if kind == "double":
        return f
    return int(f) if f == math.floor(f) else "bad"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, dataset):
    got = {(r.file_name, r.record_no): tuple(r)[2:] for r in extract_jobs.ingest_csv_extracts(spark, folder(dataset)).collect()}
    want = {}
    for name, _, header, recs in brute_records(spark, folder(dataset)):
        kinds = ["bigint" if h == "patient_id" else "double" if h == "age" else "int" if h.startswith("dx_") else "str" for h in header]
        for i, rec in enumerate(recs, start=1):
            if len(rec) != len(header):
                continue
            vals = [None if v in TOKENS else v for v in rec]
            try:
                typed = tuple(v if k == "str" else _num(v, k) for v, k in zip(vals, kinds))
            except ValueError:
                continue
            if "bad" not in typed:
                want[(name, i)] = typed
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def _infer(values):
    ne = [v for v in values if v not in (None, "")]
    if all(re.fullmatch(r"[+-]?\d+", v) and -(2**31) <= int(v) < 2**31 for v in ne):
        return "int"
    if all(re.fullmatch(r"[+-]?\d+", v) and -(2**63) <= int(v) < 2**63 for v in ne):
        return "bigint"

    def is_number(v):
        try:
            float(v)
            return v.strip() == v
        except ValueError:
            return False

    return "double" if all(is_number(v) for v in ne) else "string"


def test_inferred_schema(spark):
    where = folder("sf0.01")
    got = {r.column_name: (r.position, r.inferred_type, r.n_null) for r in extract_jobs.csv_inferred_schema(spark, where).collect()}
    columns = {}
    header = None
    for _, _, header, recs in brute_records(spark, where):
        for rec in recs:
            for i, h in enumerate(header):
                columns.setdefault(h, []).append(rec[i] if i < len(rec) else None)
    for i, h in enumerate(header):
        vals = columns[h]
        assert got[h] == (i + 1, _infer(vals), sum(1 for v in vals if v in (None, ""))), h


def test_format_round_trip_counts(spark):
    where = folder("sf0.01")
    got = {r.format: r.n for r in loads.format_round_trip_counts(spark, where).collect()}
    assert got["csv"] == sum(len(recs) for _, _, _, recs in brute_records(spark, where))
    assert got["parquet"] == clean_feed(spark, where).count()


def test_store_from_extracts_keeps_first_record(spark):
    where = folder("sf0.01")
    got = {r.patient_id: (r.age, r.sex, r.note) for r in extract_jobs.reload_store_from_csv_extracts(spark, where).collect()}
    first = {}
    for name, delivered, header, recs in sorted(brute_records(spark, where), key=lambda f: (f[1], f[0])):
        for rec in recs:
            if len(rec) != len(header):
                continue
            vals = [None if v in TOKENS else v for v in rec]
            try:
                key = _num(vals[0], "bigint")
                age = _num(vals[1], "double")
                flags = [_num(v, "int") for v in vals[3:15]]
            except ValueError:
                continue
            if "bad" in flags or key == "bad":
                continue
            first.setdefault(key, (age, vals[2], vals[15]))
    assert got == first


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_deciles_within_rank_error(spark, dataset):
    where = folder(dataset)
    got = feed_reports.approx_age_deciles_by_sex(spark, where).collect()
    groups = {}
    for r in feed(spark, where).select("sex", "age").collect():
        if r.age is not None and not math.isnan(r.age):
            groups.setdefault(r.sex, []).append(r.age)
    assert {r.sex for r in got} == set(groups)
    for r in got:
        ages = groups[r.sex]
        n = len(ages)
        assert r.v in ages
        assert sum(a < r.v for a in ages) / n <= r.p + 0.01
        assert sum(a <= r.v for a in ages) / n >= r.p - 0.01


def test_approx_quartiles_within_rank_error(spark):
    where = folder("sf0.01")
    groups = {}
    for r in clean_feed(spark, where).select("dx_hypertension", "age").collect():
        groups.setdefault(r.dx_hypertension, []).append(r.age)
    for r in clean_reports.approx_age_quartiles_by_hypertension(spark, where).collect():
        ages = groups[r.dx_hypertension]
        assert r.n == len(ages)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert sum(a < v for a in ages) / len(ages) <= p + 0.01
            assert sum(a <= v for a in ages) / len(ages) >= p - 0.01


def test_approx_distinct_within_five_percent(spark):
    where = folder("sf0.01")
    exact = feed(spark, where).select("patient_id").where("patient_id IS NOT NULL").distinct().count()
    est = feed_reports.approx_distinct_patients(spark, where).collect()[0].n_patients_est
    assert abs(est - exact) <= 0.05 * exact


def test_json_documents_parse_back(spark):
    where = folder("odd")
    clean = {(r.source_file, r.line_no): r for r in clean_feed(spark, where).collect()}
    docs = loads.rows_as_json_documents(spark, where).collect()
    assert len(docs) == sum(1 for _ in clean_feed(spark, where).collect())
    for d in docs[:500]:
        doc = json.loads(d.doc)
        row = clean[(d.source_file, d.line_no)]
        assert set(doc) == set(row.asDict())
        for k, v in row.asDict().items():
            if k in ("recorded_at", "received_at"):
                assert doc[k] == v.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
            else:
                assert doc[k] == v


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("label,floor", [("dx_heart_failure", 0.8), ("dx_hypertension", 0.68)])
def test_risk_models_reach_held_out_auc(spark, label, floor):
    where = folder("sf0.01")
    scores, _auc_reported = models.risk_model_with_auc(spark, where, label)
    test = {(r.source_file, r.line_no): r[label] for r in clean_feed(spark, where).where("line_no % 5 = 0").collect()}
    got = scores.collect()
    assert len(got) == len(test)
    assert all(0.0 <= r.score <= 1.0 for r in got)
    import random

    sample = random.Random(3).sample(got, min(len(got), 2500))
    assert _auc([(r.score, test[(r.source_file, r.line_no)]) for r in sample]) >= floor


def test_delay_deciles_within_rank_error(spark):
    where = folder("sf0.01")
    groups = {}
    for r in feed(spark, where).select("received_at", "recorded_at").collect():
        month = r.received_at.strftime("%Y-%m")
        groups.setdefault(month, []).append((r.received_at - r.recorded_at).total_seconds() / 3600.0)
    got = feed_reports.delivery_delay_deciles_by_month(spark, where).collect()
    assert {r.month for r in got} == set(groups)
    for r in got:
        delays = groups[r.month]
        assert r.n == len(delays)
        assert any(abs(d - r.delay_hours) < 1e-9 for d in delays)
        assert sum(d < r.delay_hours - 1e-9 for d in delays) / len(delays) <= r.p + 0.01
        assert sum(d <= r.delay_hours + 1e-9 for d in delays) / len(delays) >= r.p - 0.01


def test_delivery_file_summary_finds_copies_and_gaps(spark):
    import datetime as dt

    from cohortkit.workspace import new_run_folder

    t = dt.datetime(2025, 1, 1, 8, 0, 0)
    later = t + dt.timedelta(hours=30)
    # a.csv: lines 1, 2, 5 (3 and 4 missing), line 2 delivered twice; b.csv: one line, one copy.
    rows = [("a.csv", 1, t), ("a.csv", 2, t), ("a.csv", 2, t), ("a.csv", 5, later), ("b.csv", 7, t), ("b.csv", 7, t)]
    folder = new_run_folder(spark, "test_delivery_files")
    spark.createDataFrame(rows, "source_file string, line_no int, received_at timestamp").write.parquet(f"{folder}/patient_rows.parquet")
    got = {r.source_file: tuple(r)[1:] for r in feed_reports.delivery_file_summary(spark, folder).collect()}
    assert got == {"a.csv": (4, 3, 1, 1, 5, 2, t, later), "b.csv": (2, 1, 1, 7, 7, 0, t, t)}


def test_extract_fields_follow_their_own_header(spark):
    schema = extracts.declared_schema(["patient_id", "age", "sex"])
    # Made-up extracts: one in the usual order, one reordered, one with a wrong header.
    texts = {"a": "patient_id,age,sex\n1,50,F\n2,45f,M\n", "b": 'sex,"patient_id",age\nM,3,60\n', "c": "patient_id,years,sex\n4,70,F\n"}
    files = spark.createDataFrame(list(texts.items()), "file_name string, content string")
    got = {(r.file_name, r.record_no): (r.patient_id, r.age, r.sex, r.problem) for r in extracts.parse_extracts(files, schema).collect()}
    assert got[("a", 1)] == (1, 50.0, "F", None)
    assert got[("a", 2)][3] == "unparsable"
    assert got[("b", 1)] == (3, 60.0, "M", None)
    assert got[("c", 1)] == (None, None, None, "header")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_extract_profile(spark, dataset):
    columns = {}
    for _, _, header, recs in brute_records(spark, folder(dataset)):
        for rec in recs:
            for name, v in zip(header, rec + [""] * len(header)):
                columns.setdefault(name, []).append(None if v in extracts.READER_MISSING_TOKENS else v)
    got = {r.column_name: r for r in extract_jobs.csv_extract_profile(spark, folder(dataset)).collect()}
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        known, r = [v for v in values if v is not None], got[name]
        kind = next(
            k for k, p in (("bigint", r"[+-]?\d+"), ("double", r"[+-]?\d+(\.\d*)?"), ("string", r"(?s).*")) if all(re.fullmatch(p, v) for v in known)
        )
        if kind != "string":
            known = [float(v) for v in known]
            assert (r.min_value, r.max_value) == (min(known), max(known))
            assert r.mean_value == pytest.approx(sum(known) / len(known))
        assert (r.inferred_type, r.n_missing, r.n_distinct) == (kind, len(values) - len(known), len(set(known)))
