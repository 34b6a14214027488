"""Loads under a unique key: first arrival per key, inserts that skip taken keys, load reports.

A unique key behaves like a store's unique index: a row whose key is already stored, or held by an
earlier row of the same load, is refused; stored rows never change. Null is one key value.

The first row per key is chosen with ``min_by`` in a hash aggregate rather than a ranking window,
so a key that holds a third of all rows (the placeholder patient id) is reduced to one candidate
per task before the shuffle instead of being sorted in one task. Rows are dealt out evenly before, since
a task sorts all that it holds, and an input split can hold many times more rows than it has to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.partitions import dealt_out

_FIRST = "__first"
_STORED_KEY = "__stored_key"
_PROBE_KEY = "__probe_key"


ROWS = "__rows"


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str], count_rows: bool = False) -> DataFrame:
    """One row per ``key`` value (null is one value): the first row in ``order_by`` ascending.

    Rows tied in ``order_by`` must be exact copies for the choice to be determined. With
    ``count_rows`` the number of rows holding each key is added as ``__rows`` by the same
    aggregate.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by])).alias(_FIRST)]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(ROWS))
    picked = dealt_out(df, order_by).groupBy(key).agg(*aggs)
    extra = [ROWS] if count_rows else []
    return picked.select(key, *[F.col(f"{_FIRST}.{c}").alias(c) for c in others], *extra).select(*df.columns, *extra)


def stored_keys(store: DataFrame, key: str) -> DataFrame:
    """Distinct key values of a store, as column ``__stored_key``."""
    return store.select(F.col(key).alias(_STORED_KEY)).distinct()


def unstored(candidates: DataFrame, store: DataFrame, key: str) -> DataFrame:
    """The candidate rows whose key no stored document holds (null-safe).

    The store's keys are not made distinct first: repeated keys cannot change an anti join, so
    that would only add an aggregate over the whole store.
    """
    taken = store.select(F.col(key).alias(_STORED_KEY))
    return candidates.join(taken, candidates[key].eqNullSafe(taken[_STORED_KEY]), "left_anti")


def unstored_few(candidates: DataFrame, store: DataFrame, key: str, max_broadcast_keys: int) -> DataFrame:
    """:func:`unstored` for a candidate set that is small next to the store, such as a micro-batch.

    The candidates' keys are counted; when there are at most ``max_broadcast_keys`` of them they
    are broadcast and the store's key column is semi-joined against them in place, so the store
    is scanned without being shuffled and only the stored keys among the candidates meet the
    anti join. Beyond the bound the same joins run as shuffle joins. ``candidates`` should be
    persisted or staged by the caller, as it is read twice.
    """
    probe = candidates.select(F.col(key).alias(_PROBE_KEY))
    if probe.count() <= max_broadcast_keys:
        probe = F.broadcast(probe)
    store_keys = store.select(F.col(key).alias(_STORED_KEY))
    taken = store_keys.join(probe, store_keys[_STORED_KEY].eqNullSafe(probe[_PROBE_KEY]), "left_semi")
    return candidates.join(taken, candidates[key].eqNullSafe(taken[_STORED_KEY]), "left_anti")


def load_report_from_candidates(candidates: DataFrame, store: DataFrame, key: str) -> DataFrame:
    """The keyed-load report from :func:`first_per_key` output made with ``count_rows``."""
    per_key = candidates.select(key, ROWS).withColumnRenamed(ROWS, "__rows")
    return _report(per_key, store, key)


def load_report(feed: DataFrame, store: DataFrame, key: str) -> DataFrame:
    """Counts of a keyed insert of ``feed`` into ``store``, as the store stands before it.

    One row: ``n_input`` (feed rows), ``n_inserted`` (distinct feed keys not stored),
    ``n_skipped`` (the rest), ``n_existing`` (feed rows whose key is stored) and ``n_repeated``
    (rows refused only because an earlier feed row holds their key). The feed is reduced to one
    count per key before it meets the store keys.
    """
    per_key = feed.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return _report(per_key, store, key)


def _report(per_key: DataFrame, store: DataFrame, key: str) -> DataFrame:
    taken = stored_keys(store, key).withColumn("__matched", F.lit(True))
    joined = per_key.join(taken, per_key[key].eqNullSafe(taken[_STORED_KEY]), "left")
    is_stored = F.coalesce(F.col("__matched"), F.lit(False))
    out = joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_input"),
        F.count(F.when(~is_stored, F.lit(1))).cast("bigint").alias("n_inserted"),
        F.coalesce(F.sum(F.when(is_stored, F.col("__rows"))), F.lit(0)).cast("bigint").alias("n_existing"),
        F.coalesce(F.sum(F.when(~is_stored, F.col("__rows") - 1)), F.lit(0)).cast("bigint").alias("n_repeated"),
    )
    return out.select(
        "n_input",
        "n_inserted",
        (F.col("n_input") - F.col("n_inserted")).alias("n_skipped"),
        "n_existing",
        "n_repeated",
    )


def newest_per_key(documents: DataFrame, records: DataFrame, key: str, date: str, doc_id: str, arrival: str) -> DataFrame:
    """The newest version per ``key`` among stored documents and records with the same columns.

    On equal dates a document beats a record, the greater ``doc_id`` beats other documents and the
    last ``arrival`` beats other records. ``change`` is ``kept`` for a document, ``updated`` for a
    record that replaces one and ``inserted`` for a new key.
    """
    stored = documents.withColumns({"__stored": F.lit(True), arrival: F.lit(None).cast(records.schema[arrival].dataType)})
    versions = stored.unionByName(records.withColumn("__stored", F.lit(False)))
    rank = F.struct(date, "__stored", F.when(F.col("__stored"), F.col(doc_id)), arrival)
    newest = versions.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in versions.columns if c != key]), rank).alias("v"), F.max("__stored").alias("known")
    )
    change = F.when(F.col("v.__stored"), "kept").when(F.col("known"), "updated").otherwise("inserted")
    return newest.select(*[F.col(c) if c == key else F.col(f"v.{c}") for c in documents.columns], change.alias("change"))
