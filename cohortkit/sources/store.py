"""A document store kept as a Parquet folder, with keyed loads and the store's summaries.

Each load writes its documents under its own ``load_id=<id>`` folder, so a load can be told
apart from what was stored before it (and dropped as a unit). A store holds each key value at
most once: keyed loads refuse rows whose key is already stored or repeated within the load, and
:func:`unique_key_violations` checks the whole store as building a unique index would.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.aggregate import count_by, usable
from cohortkit.operators.keyed import ROWS, first_per_key, load_report_from_candidates, unstored
from cohortkit.workspace import new_run_folder, staged

LOAD_COL = "load_id"
_COMMITS = "_commits"
_REPORTS = "_reports"


def new_load_id() -> str:
    """A fresh load id: UTC time and a random suffix, never all digits."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store, with the ``load_id`` that wrote each one."""
    return spark.read.parquet(path)


def documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store without load bookkeeping."""
    return read_store(spark, path).drop(LOAD_COL)


def _write(docs: DataFrame, path: str, load_id: str, mode: str, max_rows_per_file: int | None) -> None:
    writer = docs.withColumn(LOAD_COL, F.lit(load_id)).write.mode(mode).partitionBy(LOAD_COL)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)


def create_store(docs: DataFrame, path: str, max_rows_per_file: int | None = None) -> str:
    """Replace whatever is at ``path`` with ``docs`` as its first load; returns the load id."""
    load_id = new_load_id()
    _write(docs, path, load_id, "overwrite", max_rows_per_file)
    return load_id


def unique_key_violations(store: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one document (null is one value), with their counts."""
    return count_by(store, key, "n").where(F.col("n") > 1)


def assert_unique_key(store: DataFrame, key: str) -> None:
    """Fail if any key value is held by more than one document."""
    bad = unique_key_violations(store, key).limit(5).collect()
    if bad:
        raise ValueError(f"unique key {key!r} violated, for example by {[r[key] for r in bad]}")


def _write_report(spark: SparkSession, report: DataFrame, path: str, load_id: str) -> None:
    report.withColumn(LOAD_COL, F.lit(load_id)).coalesce(1).write.mode("overwrite").json(f"{path}/{_REPORTS}/{load_id}")


def reload_store(
    spark: SparkSession,
    feed: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[str],
    max_rows_per_file: int | None = 500,
) -> DataFrame:
    """Empty the store, then load ``feed`` under a unique ``key``, first arrival kept.

    Returns a one-row report ``n_offered, n_stored, n_skipped`` (also saved with the store). The
    stored set depends only on the feed, so a rerun leaves the same store.
    """
    stored = first_per_key(feed, key, order_by)
    load_id = create_store(stored, path, max_rows_per_file)
    # One pass over the stored keys both counts the documents and checks the unique key.
    per_key = documents(spark, path).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    check = per_key.agg(F.sum("__n").alias("n"), F.max("__n").alias("most")).collect()[0]
    if (check["most"] or 0) > 1:
        raise ValueError(f"unique key {key!r} violated after the load")
    n_offered = feed.count()
    n_stored = int(check["n"] or 0)
    report = spark.createDataFrame(
        [(n_offered, n_stored, n_offered - n_stored)], "n_offered bigint, n_stored bigint, n_skipped bigint"
    )
    _write_report(spark, report, path, load_id)
    return report


def insert_keyed(
    spark: SparkSession,
    feed: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[str],
    to_document: Callable[[DataFrame], DataFrame],
    max_rows_per_file: int | None = 500,
) -> tuple[str, DataFrame]:
    """Append the feed rows whose key is new to the store, first arrival per key.

    ``to_document`` turns chosen feed rows into documents with the store's columns. The report
    (``n_input, n_inserted, n_skipped, n_existing, n_repeated``) is computed from the store as it
    stands before the write and returned with the new load's id. Running the same feed again
    inserts nothing.
    """
    load_id = new_load_id()
    # The feed is reduced once to its first arrival per key (with the rows per key) and staged;
    # the report and the inserts are both read from that staged table.
    with staged(first_per_key(feed, key, order_by, count_rows=True), "keyed_insert") as candidates:
        current = documents(spark, path)
        report = load_report_from_candidates(candidates, current, key)
        report = spark.createDataFrame(report.collect(), report.schema)
        inserts = to_document(unstored(candidates.drop(ROWS), current, key))
        _write(inserts, path, load_id, "append", max_rows_per_file)
    _write_report(spark, report, path, load_id)
    return load_id, report


def group_documents(df: DataFrame, key: str | None = None, **accumulators: Column) -> DataFrame:
    """Group documents the way a store's ``$group`` stage does.

    The group value is returned as ``_id``; with no key every document falls in one group whose
    ``_id`` is null, and an empty input gives no row. Accumulators are named columns such as
    ``count=F.count(F.lit(1))``.
    """
    aggs = [expr.alias(name) for name, expr in accumulators.items()]
    if key is None:
        return df.groupBy(F.lit(None).cast("string").alias("_id")).agg(*aggs)
    return df.groupBy(F.col(key).alias("_id")).agg(*aggs)


def store_mean(column: str) -> Column:
    """``$avg``-style mean that skips null and NaN values."""
    return F.avg(usable(column))


def batch_of(key: str, n_batches: int) -> Column:
    """Deterministic batch number of a key value (null included)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_batches)).cast("int")


_COMMIT_SCHEMA = "batch int, load_id string, input string, staging string"


def committed_batches(spark: SparkSession, path: str) -> list[Row]:
    """The commit log of a store's current batched load (empty before the first commit)."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{path}/{_COMMITS}").collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def load_in_batches(
    spark: SparkSession,
    feed: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[str],
    input_name: str,
    n_batches: int = 16,
    max_batches: int | None = None,
    max_rows_per_file: int | None = 500,
) -> int:
    """Reload a store under a unique key in committed batches that survive a stop.

    The first arrival per key is computed once and staged in the shared folder, split by a hash of the
    key into ``n_batches`` batches, so each key's fate is settled inside its own batch. Each batch is
    then written to its own folder, replacing any partial output of an earlier attempt, and recorded
    in the commit log. A run stops after ``max_batches`` batches if given. ``input_name`` names the feed, such
    as by its folder or date: running again with the same one skips committed batches and finishes the rest. Another name, or a load after a
    complete one, starts anew and replaces the store. The staged copy stays in the shared folder, as
    a later run may need it. Returns the number of batches left.
    """
    log = [r for r in committed_batches(spark, path) if r["input"] == input_name]
    done = {r["batch"] for r in log}
    fresh = not done or len(done) >= n_batches
    staging = new_run_folder(spark, "batched_load") if fresh else log[0]["staging"]
    if fresh:
        done = set()
        batched = first_per_key(feed, key, order_by).withColumn("batch", batch_of(key, n_batches))
        batched.write.partitionBy("batch").parquet(staging)
    pending = [b for b in range(n_batches) if b not in done]
    run_id = new_load_id()
    for i, b in enumerate(pending):
        if max_batches is not None and i >= max_batches:
            return len(pending) - i
        part = spark.read.parquet(staging).where(F.col("batch") == b).drop("batch")
        writer = part.write.mode("overwrite")
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(f"{path}/{LOAD_COL}=batch-{b:05d}")
        spark.createDataFrame([(b, run_id, input_name, staging)], _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite" if fresh and i == 0 else "append").json(f"{path}/{_COMMITS}")
    # Every batch is committed: check the finished store's key as building a unique index would.
    assert_unique_key(batched_store(spark, path), key)
    return 0


def batched_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents that the current load of :func:`load_in_batches` has committed."""
    folders = [f"{path}/{LOAD_COL}=batch-{r['batch']:05d}" for r in committed_batches(spark, path)]
    return spark.read.parquet(*folders)
