"""Summaries of the document store and the check of its unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import aggregate as agg
from cohortkit.plans.sql_views import sql_query
from cohortkit.operators.keyed import first_per_key
from cohortkit.plans.tables import clean_feed, feed, stored_documents
from cohortkit.schema import ARRIVAL_ORDER, KEY, flag_columns
from cohortkit.sources.store import group_documents, store_mean, unique_key_violations
from cohortkit.workspace import new_run_folder


def store_patient_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents in the store."""
    return agg.row_count(stored_documents(spark, folder), "n")


def store_mean_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age of all documents under a null ``_id``; no row for an empty store."""
    return group_documents(stored_documents(spark, folder), None, avg_age=store_mean("age"))


def store_patients_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per exact sex value as ``_id`` and ``count``."""
    return group_documents(stored_documents(spark, folder), "sex", count=F.count(F.lit(1)))


def store_hypertension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per hypertension value as ``_id`` and ``count``."""
    return group_documents(stored_documents(spark, folder), "dx_hypertension", count=F.count(F.lit(1)))


def store_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total documents, mean age and documents per sex value as (metric, grp, value) rows.

    The total and the mean come from one global aggregate, which returns its row even for an
    empty store.
    """
    docs = stored_documents(spark, folder)
    overall = docs.agg(F.count(F.lit(1)).alias("n"), store_mean("age").alias("m"))
    none = F.lit(None).cast("string")
    entries = [F.struct(F.lit(m).alias("metric"), none.alias("grp"), F.col(c).cast("double").alias("value")) for m, c in (("total", "n"), ("mean_age", "m"))]
    by_sex = agg.count_by(docs, ["sex"], "n").select(
        F.lit("by_sex").alias("metric"), F.col("sex").alias("grp"), F.col("n").cast("double").alias("value")
    )
    return overall.select(F.inline(F.array(*entries))).unionByName(by_sex)


def store_unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Patient keys held by more than one document; an empty result confirms the key.

    A report in the job's folder says whether the check passed and how many keys break it.
    """
    path = new_run_folder(spark, "store_unique_key_check")
    unique_key_violations(stored_documents(spark, folder), KEY).write.parquet(f"{path}/violations")
    violations = spark.read.parquet(f"{path}/violations")
    report = violations.agg(F.lit(KEY).alias("key"), (F.count(F.lit(1)) == 0).alias("passed"), F.count(F.lit(1)).alias("n_violations"))
    report.write.json(f"{path}/report")
    return violations


def engine_agreement_check(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per hypertension value in the store against clean rows per value by SQL.

    Both sides are small grouped counts; they are matched null-safely so a null group on one
    side meets the null group on the other, and an absent side counts 0.
    """
    store = group_documents(stored_documents(spark, folder), "dx_hypertension", n_store=F.count(F.lit(1)))
    store = store.withColumnRenamed("_id", "dx_hypertension")
    sql = sql_query(spark, "SELECT dx_hypertension, COUNT(*) AS n_sql FROM patients GROUP BY dx_hypertension", patients=clean_feed(spark, folder))
    out = agg.reconcile_counts(store, sql, "dx_hypertension", "n_store", "n_sql")
    return out.withColumn("dx_hypertension", F.col("dx_hypertension").cast("int"))


def store_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """For each patient key held both in the store and in the feed, which values drifted.

    The feed's first arrival per key is compared with the stored document on age, sex and every
    flag (null equals null, NaN equals NaN). Columns: ``patient_id``, ``differs`` and
    ``differing_columns``, the names that differ in table order, comma-joined ('' when none).
    Both sides hold one row per key, so the join has no hot key.
    """
    docs = stored_documents(spark, folder)
    compared = ["age", "sex", *flag_columns(docs)]
    first = first_per_key(feed(spark, folder), KEY, list(ARRIVAL_ORDER)).select(
        KEY, *[F.col(c).alias(f"__feed_{c}") for c in compared]
    )
    joined = docs.select(KEY, *compared).join(first, KEY, "inner")
    names = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__feed_{c}")), F.lit(c)) for c in compared])
    )
    return joined.select(KEY, (F.size(names) > 0).alias("differs"), F.array_join(names, ",").alias("differing_columns"))
