"""Streaming jobs on a landing folder built here: copies across files, late rows, a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortkit.schema import ARRIVAL_ORDER, MAIN_FLAGS
from cohortkit.sources import store as st
from cohortkit.sources.extracts import declared_schema
from cohortkit.streaming import feed as sf
from cohortkit.workspace import new_run_folder

SCHEMA = (
    "patient_id bigint, age double, sex string, dx_hypertension int, dx_type2_diabetes int, dx_obesity int, "
    "dx_heart_failure int, source_file string, line_no int, recorded_at timestamp, received_at timestamp"
)
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def row(pid, age, file, line, recorded_h, received_h, flag=1):
    return (pid, age, "F", flag, 0, 1, 0, file, line, T0 + dt.timedelta(hours=recorded_h), T0 + dt.timedelta(hours=received_h))


# Three deliveries in arrival order. b.csv line 1 is delivered twice; c.csv line 2 arrives 50 hours
# after it was recorded; patient 1 appears again in a later file; one row has no patient id.
DELIVERIES = [
    [row(1, 40.0, "a.csv", 1, -3, 0), row(2, None, "a.csv", 2, -2, 0, flag=None)],
    [row(3, 71.0, "b.csv", 1, 20, 24), row(3, 71.0, "b.csv", 1, 20, 24), row(1, 41.0, "b.csv", 2, 21, 24)],
    [row(None, 25.0, "c.csv", 1, 40, 48), row(4, 30.0, "c.csv", 2, -2, 48)],
]


def land(spark, landing, upto):
    """Write deliveries [0, upto) that are not there yet, oldest first in modification time."""
    local = landing[len("file:"):] if landing.startswith("file:") else landing
    os.makedirs(local, exist_ok=True)
    for i, rows in enumerate(DELIVERIES[:upto]):
        target = os.path.join(local, f"delivery-{i}")
        if os.path.exists(target + ".parquet"):
            continue
        staging = f"{landing}-staging-{i}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
        src = staging[len("file:"):] if staging.startswith("file:") else staging
        part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
        os.replace(os.path.join(src, part), target + ".parquet")
        os.utime(target + ".parquet", (1_600_000_000 + i, 1_600_000_000 + i))


# One delivery per micro-batch and the default batching must give the same results.
@pytest.fixture(params=[1, sf.FILES_PER_TRIGGER], ids=["file-per-batch", "default-batching"])
def files_per_trigger(request):
    return request.param


@pytest.fixture
def two_runs(spark, files_per_trigger):
    def run_twice(spark, start):
        base = new_run_folder(spark, "test_stream")
        landing = f"{base}/landing"
        schema = spark.createDataFrame([], SCHEMA).schema
        land(spark, landing, 2)
        sf.run(start(sf.feed_stream(spark, landing, schema, files_per_trigger), base))
        land(spark, landing, 3)
        sf.run(start(sf.feed_stream(spark, landing, schema, files_per_trigger), base))
        return base, schema

    return run_twice


def all_rows():
    return [r for rows in DELIVERIES for r in rows]


def test_redelivery_dedup_after_restart(spark, two_runs):
    base, schema = two_runs(spark, lambda s, b: sf.dedup_redeliveries(s, f"{b}/out", f"{b}/ckpt"))
    got = sorted((r.source_file, r.line_no) for r in sf.read_batches(spark, f"{base}/out", schema).collect())
    assert got == sorted({(r[7], r[8]) for r in all_rows()})


def test_late_rows_go_to_quarantine(spark, two_runs):
    base, schema = two_runs(spark, lambda s, b: sf.split_late(s, f"{b}/main", f"{b}/late", f"{b}/ckpt"))
    late = sf.read_batches(spark, f"{base}/late", schema.add("delay_hours", "double")).collect()
    assert [(r.source_file, r.line_no, r.delay_hours) for r in late] == [("c.csv", 2, 50.0)]
    main = sf.read_batches(spark, f"{base}/main", spark.createDataFrame([], SCHEMA).schema).count()
    assert main == len(all_rows()) - 1


def test_daily_counts_skip_late_rows_and_copies(spark, two_runs):
    base, _ = two_runs(spark, lambda s, b: sf.daily_case_counts(s, f"{b}/out", f"{b}/ckpt"))
    got = {r.day: (r.n_records, r.hypertension, r.obesity) for r in sf.read_daily_case_counts(spark, f"{base}/out").collect()}
    assert got == {dt.date(2025, 3, 1): (2, 1, 2), dt.date(2025, 3, 2): (2, 2, 2), dt.date(2025, 3, 3): (1, 1, 1)}


def test_running_band_prevalence_covers_everything(spark, two_runs):
    base, _ = two_runs(spark, lambda s, b: sf.running_band_prevalence(s, f"{b}/out", f"{b}/ckpt"))
    got = {r.age_group: (r.hypertension_rate, r.n) for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {"30-50": (1.0, 3), "70+": (1.0, 2), "Under 30": (1.0, 1)}


def test_keyed_ingest_restart_inserts_each_key_once(spark, two_runs):
    holder = {}

    def start(stream, base):
        if "store" not in holder:
            holder["store"] = f"{base}/store"
            st.create_store(spark.createDataFrame([(4, "stored")], "patient_id bigint, source_file string"), holder["store"])
        return sf.keyed_ingest(
            spark, stream, holder["store"], f"{base}/ckpt", "patient_id", list(ARRIVAL_ORDER),
            lambda rows: rows.select("patient_id", "source_file"),
        )

    two_runs(spark, start)
    docs = sorted((r.patient_id, r.source_file) for r in st.documents(spark, holder["store"]).collect() if r.patient_id is not None)
    assert docs == [(1, "a.csv"), (2, "a.csv"), (3, "b.csv"), (4, "stored")]
    assert st.documents(spark, holder["store"]).where(F.col("patient_id").isNull()).count() == 1


def test_rows_dated_ahead_and_files_delivered_late_lose_nothing(spark):
    schema = "source_file string, line_no int, recorded_at timestamp, received_at timestamp, " + ", ".join(f"{c} int" for c in MAIN_FLAGS)
    day = dt.datetime(2025, 3, 10, 12)
    made_up = [("a", 1, day, day), ("a", 2, day + dt.timedelta(days=365), day), ("b", 1, day, day + dt.timedelta(hours=2)), ("late", 1, day - dt.timedelta(days=5), day - dt.timedelta(days=5)), ("a", 1, day, day)]
    base = new_run_folder(spark, "test_stream_order")
    for i, row in enumerate(made_up):
        spark.createDataFrame([(*row, *[1] * len(MAIN_FLAGS))], schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream = lambda: sf.feed_stream(spark, f"{base}/landing", spark.createDataFrame([], schema).schema, 1)
        if i >= 2:
            sf.run(sf.dedup_redeliveries(stream(), f"{base}/out", f"{base}/ckpt"))
            sf.run(sf.daily_case_counts(stream(), f"{base}/days", f"{base}/ckpt_days"))
    assert spark.read.parquet(f"{base}/out").count() == 4
    assert sorted(r.n_records for r in sf.read_daily_case_counts(spark, f"{base}/days").collect()) == [1, 1, 2]


def test_alerts_come_with_their_batch_and_once(spark):
    base = new_run_folder(spark, "test_alerts")
    schema = "patient_id bigint, dx_a int, dx_b int, source_file string, line_no int, recorded_at timestamp, received_at timestamp"
    documents = spark.createDataFrame([(1, 0, None), (2, 1, 0), (5, 0, 0)], "patient_id bigint, dx_a int, dx_b int")

    def line(patient, a, b, hour, n):
        return (patient, a, b, f"{hour}.csv", n, T0, T0 + dt.timedelta(hours=hour))

    batches = [
        [line(1, 1, 1, 0, 1), line(1, 1, 1, 0, 1), line(2, 0, None, 0, 2), line(3, 0, 1, 0, 3), line(3, 1, 0, 0, 4)],
        [line(1, 1, 0, 1, 1), line(2, 1, 1, 1, 2), line(3, 1, 1, 1, 3), line(4, 1, 0, 1, 4)],
        [line(4, 0, 1, 2, 1), line(5, None, None, 2, 2), line(1, 0, 1, 2, 3)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream = sf.feed_stream(spark, f"{base}/landing", spark.createDataFrame([], schema).schema)
        sf.run(sf.diagnosis_alerts(stream, documents, f"{base}/alerts", f"{base}/checkpoint", "patient_id", ["dx_a", "dx_b"]))
    found = spark.read.parquet(f"{base}/alerts").select("patient_id", "diagnosis", "source_file", "line_no", sf.BATCH_COL).collect()
    assert sorted(map(tuple, found)) == [(1, "dx_a", "0.csv", 1, 0), (2, "dx_b", "1.csv", 2, 1), (3, "dx_a", "0.csv", 4, 0), (4, "dx_b", "2.csv", 1, 2)]


def test_episodes_close_once_with_late_and_repeated_records(spark):
    base = new_run_folder(spark, "test_episodes")
    schema = "patient_id bigint, recorded_at timestamp, received_at timestamp"

    def line(patient, recorded, received):
        return (patient, T0 + dt.timedelta(days=recorded), T0 + dt.timedelta(days=received))

    batches = [
        [line(1, 0, 1), line(1, 0, 1), line(1, 30, 31), line(2, 0, 31), line(3, 500, 31)],
        [line(2, 20, 90), line(2, 60.5, 90), line(1, 0, 90), line(2, 10, 90)],
        [line(4, 200, 200)],
        [line(1, 115, 201), line(4, 201, 201)],
        [line(5, 400, 400)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream = sf.feed_stream(spark, f"{base}/landing", spark.createDataFrame([], schema).schema)
        sf.run(sf.closed_episodes(stream, f"{base}/episodes", f"{base}/checkpoint", "patient_id"))
    found = spark.read.parquet(f"{base}/episodes").collect()
    days = sorted((r.patient_id, (r.started_at - T0).total_seconds() / 86400, (r.ended_at - T0).total_seconds() / 86400, r.n_records) for r in found)
    assert days == [(1, 0, 30, 2), (1, 115, 115, 1), (2, 0, 20, 3), (2, 60.5, 60.5, 1), (4, 200, 201, 2)]


def test_many_small_extracts_share_a_micro_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(70):
        (landing / f"extract-{i}.csv").write_text(f"patient_id,age\n{i},40\n")
    schema = declared_schema(["patient_id", "age"])
    base = new_run_folder(spark, "test-many-extracts")
    sf.run(sf.extract_ingest(sf.extract_stream(spark, str(landing)), schema, f"{base}/rows", f"{base}/bad", f"{base}/checkpoint"))
    rows = spark.read.parquet(f"{base}/rows")
    assert sorted(r.patient_id for r in rows.collect()) == list(range(70))
    assert rows.select(sf.BATCH_COL).distinct().count() == 1
