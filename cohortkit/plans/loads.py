"""Jobs that write: store loads, exports and layouts, each returning what it wrote, read back.

Output folders are created under the session's shared folder (see ``cohortkit.workspace``), a
fresh one per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import json_document
from cohortkit.operators.keyed import load_report, newest_per_key
from cohortkit.plans.tables import clean_feed, csv_extracts, feed, stored_documents
from cohortkit.schema import ARRIVAL_ORDER, KEY, LINE_KEY, flag_columns
from cohortkit.sources import files as io
from cohortkit.sources import store as st
from cohortkit.sources.extracts import materialize_files
from cohortkit.workspace import new_run_folder

# Files of at most this many rows, for the loads that store rows in batches of a fixed size.
STORE_BATCH_ROWS = 500


def feed_documents(store_columns: list[str]):
    """A function turning chosen feed rows into documents with the store's columns.

    A new document's id is derived from the line it came from (24 hex digits), so a rerun
    produces the same id; its load time is the time of the load.
    """

    def convert(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        doc_id = F.substring(F.sha2(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in LINE_KEY]), 256), 1, 24)
        values = {"doc_id": doc_id, "loaded_at": F.current_timestamp()}
        return rows.select(*[values[c].alias(c) if c in values else F.col(c) for c in store_columns], *keep)

    return convert


def _stored_output(docs: DataFrame, extra: list[str]) -> DataFrame:
    return docs.select(KEY, "age", "sex", *flag_columns(docs), *extra)


def reload_document_store(spark: SparkSession, folder: str) -> DataFrame:
    """Empty a store and load the raw feed under a unique patient key, first arrival kept."""
    path = new_run_folder(spark, "reload_document_store")
    st.reload_store(spark, feed(spark, folder), path, KEY, list(ARRIVAL_ORDER), None)
    return _stored_output(st.documents(spark, path), list(LINE_KEY))


def _seeded_store(spark: SparkSession, folder: str, job: str) -> tuple[str, list[str]]:
    path = new_run_folder(spark, job)
    existing = stored_documents(spark, folder)
    st.create_store(existing, path)
    return path, existing.columns


def keyed_insert_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Insert feed rows with new patient keys into the store; report and return every document.

    ``origin`` tells documents that were stored before the load from those it inserted.
    """
    path, columns = _seeded_store(spark, folder, "keyed_insert_into_store")
    load_id, _report = st.insert_keyed(spark, feed(spark, folder), path, KEY, list(ARRIVAL_ORDER), feed_documents(columns), None)
    docs = st.read_store(spark, path)
    origin = F.when(F.col(st.LOAD_COL) == F.lit(load_id), F.lit("inserted")).otherwise(F.lit("stored"))
    return _stored_output(docs.withColumn("origin", origin), ["origin"])


def keyed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows offered, inserted, skipped, already stored and repeated in a keyed load of the feed."""
    return load_report(feed(spark, folder), stored_documents(spark, folder), KEY)


def refresh_store_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each stored document by the patient's newest record and add new patients.

    The refreshed store is written with a report of the documents kept, updated and inserted.
    """
    path = new_run_folder(spark, "refresh_store_from_feed")
    documents = stored_documents(spark, folder)
    records = feed_documents(documents.columns)(feed(spark, folder).withColumn("arrival", F.struct(*ARRIVAL_ORDER)), keep=["arrival", "recorded_at"])
    newest = newest_per_key(documents, records.withColumn("loaded_at", F.col("recorded_at")).drop("recorded_at"), KEY, "loaded_at", "doc_id", "arrival")
    st.create_store(newest, path)
    docs = st.documents(spark, path)
    docs.groupBy("change").count().coalesce(1).write.json(f"{path}/_reports/changes")
    return _stored_output(docs.withColumnRenamed("loaded_at", "as_of"), ["as_of", "change"])


def resume_interrupted_store_load(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """A batched keyed reload that is stopped halfway and then rerun to completion."""
    path = new_run_folder(spark, "resume_interrupted_store_load")
    rows = feed(spark, folder)
    left = st.load_in_batches(spark, rows, path, KEY, list(ARRIVAL_ORDER), folder, n_batches, max_batches=n_batches // 2, max_rows_per_file=None)
    if left:
        st.load_in_batches(spark, rows, path, KEY, list(ARRIVAL_ORDER), folder, n_batches, max_rows_per_file=None)
    return _stored_output(st.batched_store(spark, path), list(LINE_KEY))


def batch_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the clean rows to an empty store folder in files of at most 500 rows."""
    path = new_run_folder(spark, "batch_append_load")
    clean = clean_feed(spark, folder)
    io.append_in_batches(clean, path, STORE_BATCH_ROWS)
    return io.parquet_scan(spark, path, clean.schema)


def clean_and_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed, then store it in batches and export it as CSV and Parquet.

    The Parquet copy is written first and the other two outputs are produced from it, so the
    cleaning runs once; the result is the Parquet copy read back.
    """
    base = new_run_folder(spark, "clean_and_export")
    clean = clean_feed(spark, folder)
    io.parquet_export(clean, f"{base}/parquet")
    exported = io.parquet_scan(spark, f"{base}/parquet", clean.schema)
    io.append_in_batches(exported, f"{base}/store", STORE_BATCH_ROWS)
    io.csv_export(exported, f"{base}/csv")
    return exported


def csv_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean rows as CSV with a header and read them back unchanged."""
    path = new_run_folder(spark, "csv_export_round_trip")
    clean = clean_feed(spark, folder)
    io.csv_export(clean, path)
    return io.csv_scan_exact(spark, path, clean.schema)


def parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean rows as Parquet, replacing earlier output, and read them back."""
    path = new_run_folder(spark, "parquet_round_trip")
    clean = clean_feed(spark, folder)
    io.parquet_export(clean, path)
    return io.parquet_scan(spark, path, clean.schema)


def write_clustered_by_sex_age(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean rows with one folder per exact sex value, sorted by age, and read them back."""
    path = new_run_folder(spark, "write_clustered_by_sex_age")
    clean = clean_feed(spark, folder)
    io.write_clustered(clean, path, "sex", ["age"])
    return io.read_clustered(spark, path, clean.schema, "sex")


def rows_as_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row as one JSON document with every field present."""
    clean = clean_feed(spark, folder)
    return clean.select(*LINE_KEY, json_document(clean.columns).alias("doc"))


def format_round_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts of the raw CSV extracts and of the clean Parquet copy, each read back."""
    base = new_run_folder(spark, "format_round_trip_counts")
    materialize_files(csv_extracts(spark, folder), f"{base}/csv")
    io.parquet_export(clean_feed(spark, folder), f"{base}/parquet")
    return io.format_counts(spark, csv_path=f"{base}/csv", parquet_path=f"{base}/parquet")
