"""Jobs over the raw CSV extracts: typed ingest with quarantine, malformed records, inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.keyed import first_per_key
from cohortkit.plans.tables import csv_extracts
from cohortkit.schema import KEY, flag_columns
from cohortkit.sources import files as io
from cohortkit.sources import store as st
from cohortkit.sources.extracts import (
    column_profile,
    declared_schema,
    first_header,
    header_line,
    inferred_type_name,
    malformed_records,
    materialize_files,
    parse_extracts,
    raw_fields,
    text_table,
    typed_rows,
    unquote,
    with_inferred_types,
    write_parsed,
)
from cohortkit.workspace import new_run_folder


def _ingest(spark: SparkSession, folder: str, path: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, object]:
    """Parse every extract once, write it by status to ``path`` and return the written table."""
    files = csv_extracts(spark, folder)
    schema = declared_schema(first_header(files))
    write_parsed(parse_extracts(files, schema, keep=keep), path)
    return spark.read.parquet(path), schema


def ingest_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every extract under its declared schema, quarantine bad records, write typed rows.

    Records are parsed once and written by status; the typed rows are read back from their
    folder, and the quarantine (file, record position, field count, raw text, problem) stays in
    the ``status=quarantined`` folder beside them.
    """
    path = f"{new_run_folder(spark, 'ingest_csv_extracts')}/parsed"
    parsed, schema = _ingest(spark, folder, path)
    return typed_rows(parsed, schema)


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    return malformed_records(csv_extracts(spark, folder))


def _written_extracts(spark: SparkSession, folder: str, job: str) -> str:
    path = f"{new_run_folder(spark, job)}/extracts"
    materialize_files(csv_extracts(spark, folder), path)
    return path


def read_csv_extracts_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The extracts written as files and read with a header and type inference."""
    return io.csv_scan(spark, _written_extracts(spark, folder, "read_csv_extracts_inferred"))


def csv_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Type the CSV reader infers for each extract column, with its count of empty or absent fields."""
    df = io.csv_scan(spark, _written_extracts(spark, folder, "csv_inferred_schema"))
    fields = df.schema.fields
    nulls = df.agg(*[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"__n{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(inferred_type_name(f.dataType)).alias("inferred_type"),
                F.col(f"__n{i}").cast("bigint").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return nulls.select(F.inline(entries))


def csv_extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every extract column, with missing-value tokens as missing and types inferred.

    The parsed records are written as text once, and again as a table with the inferred types.
    """
    base = new_run_folder(spark, "csv_extract_profile")
    files = csv_extracts(spark, folder)
    header = F.transform(raw_fields(header_line("content")), unquote)
    names = sorted(r["name"] for r in files.select(F.explode(header).alias("name")).distinct().collect())
    text_table(files, names).write.parquet(f"{base}/text")
    with_inferred_types(spark.read.parquet(f"{base}/text")).write.parquet(f"{base}/typed")
    return column_profile(spark.read.parquet(f"{base}/typed"))


def reload_store_from_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the extracts, empty a store and load it under a unique patient key, first record kept.

    Records are ordered by delivery time, file name and position in the file.
    """
    base = new_run_folder(spark, "reload_store_from_csv_extracts")
    parsed, schema = _ingest(spark, folder, f"{base}/parsed", keep=("delivered_at",))
    good = typed_rows(parsed, schema, keep=("delivered_at",))
    path = f"{base}/store"
    st.reload_store(spark, good, path, KEY, ["delivered_at", "file_name", "record_no"], None)
    docs = st.documents(spark, path)
    return docs.select(KEY, "age", "sex", *flag_columns(docs), "note")
