"""Reading the input tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table: ``patient_rows`` (the record feed),
``feed_file_manifest`` (the files the feed's sender says it sent),
``patient_documents`` (the document store as it stands) and ``patient_csv_files`` (raw CSV
extracts with their whole text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.clean import clean_records

FEED = "patient_rows"
MANIFEST = "feed_file_manifest"
STORE = "patient_documents"
EXTRACTS = "patient_csv_files"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw record feed, one row per delivered record line."""
    return table(spark, folder, FEED)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The sender's list of feed files: ``file_name`` and ``line_count``."""
    return table(spark, folder, MANIFEST)


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The record feed after the standard cleaning (see ``operators.clean.clean_records``)."""
    return clean_records(feed(spark, folder))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document store's contents before any load."""
    return table(spark, folder, STORE)


def csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV extract files: ``file_name``, ``delivered_at``, ``content``."""
    return table(spark, folder, EXTRACTS)
