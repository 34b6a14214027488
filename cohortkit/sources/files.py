"""CSV and Parquet folders: scans, exports, batched appends and clustered layouts.

CSV is written so that it reads back exactly: quotes are doubled, padding spaces are kept, line
breaks inside text are quoted, timestamps carry microseconds in UTC, and an empty string (written
quoted) stays distinct from a missing value (written as an unquoted empty field).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.functions.columns import ISO_MICROS
from cohortkit.sources.extracts import READER_MISSING_TOKENS, parse_text, with_inferred_types

# Missing values are written as unquoted empty fields; on reading, the parser reports such a
# field as this sentinel, which is then read as null, while a quoted empty field stays "".
_NULL_SENTINEL = "\u0000"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": ISO_MICROS,
    "timeZone": "UTC",
}

# Folder name that stands for the empty string in a partitioned layout (Spark writes the empty
# string and null to the same default folder).
EMPTY_PARTITION_VALUE = "__EMPTY_STRING__"


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True, infer: bool = True
) -> DataFrame:
    """Read a CSV folder with a header; infer types when no schema is given and ``infer`` is set.

    ``multiLine`` keeps quoted line breaks inside one record; turn it off only for files known to
    have none, since it stops Spark from splitting a file between tasks.
    """
    reader = spark.read.options(**_CSV_COMMON).option("multiLine", str(multi_line).lower())
    if schema is None:
        reader = reader.option("inferSchema", str(infer).lower())
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_scan_na(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    na_values: Sequence[str] = READER_MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV folder where whole fields such as ``NA`` or ``null`` mean a missing value.

    Fields are read as text and every token in ``na_values`` becomes null, so one ``NA`` does not
    turn a numeric column into text. Without a schema the types are inferred from the remaining
    values (see :func:`~cohortkit.sources.extracts.with_inferred_types`).
    """
    raw = csv_scan(spark, path, schema=None, multi_line=multi_line, infer=False)
    tokens = list(na_values)
    text = raw.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in raw.columns])
    if schema is None:
        return with_inferred_types(text)
    return text.select(*[parse_text(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`csv_export` back to the same rows and types."""
    return (
        spark.read.options(**_CSV_COMMON)
        .option("multiLine", "true")
        .option("nullValue", _NULL_SENTINEL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )


def csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header, replacing earlier output by default."""
    (
        df.write.mode(mode)
        .options(**_CSV_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def parquet_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet folder, replacing earlier output by default."""
    df.write.mode(mode).parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_in_batches(df: DataFrame, path: str, batch_rows: int = 500, fmt: str = "parquet") -> None:
    """Append ``df`` to a folder in files of at most ``batch_rows`` rows, with no key check.

    Tasks write their files in parallel; every file is a batch. Appending the same rows twice
    stores them twice. Small batches make many small files, so raise the cap for large loads.
    """
    df.write.mode("append").option("maxRecordsPerFile", batch_rows).format(fmt).save(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str,
    sort_by: Sequence[str],
    files_per_value: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write Parquet with one folder per exact value of ``partition_by``, rows sorted by ``sort_by``.

    Range partitioning on (partition value, sort keys, row hash) spreads a large value over several
    tasks, even where all its sort keys are equal, and each file comes out sorted. Only rows that are
    equal in every column stay together.
    ``files_per_value`` fixes the number of range partitions (default: the shuffle partitions). The empty
    string gets its own folder (``EMPTY_PARTITION_VALUE``) instead of sharing the null folder;
    read the layout with :func:`read_clustered` to get the exact values back.
    """
    part = F.when(F.col(partition_by) == F.lit(""), F.lit(EMPTY_PARTITION_VALUE)).otherwise(F.col(partition_by))
    staged = df.withColumn(partition_by, part)
    keys = [F.col(partition_by), *[F.col(c) for c in sort_by], F.xxhash64(*df.columns)]
    # Without an explicit count the range partitions follow spark.sql.shuffle.partitions, sized
    # for the data by whoever runs the job, and adaptive execution can still merge small ones.
    staged = staged.repartitionByRange(files_per_value, *keys) if files_per_value else staged.repartitionByRange(*keys)
    staged = staged.sortWithinPartitions(partition_by, *sort_by)
    staged.write.mode(mode).partitionBy(partition_by).parquet(path)


def read_clustered(spark: SparkSession, path: str, schema: StructType, partition_by: str) -> DataFrame:
    """Read a :func:`write_clustered` folder with the original values and column order.

    The partition column keeps its declared type and is decoded with an expression over the
    partition value alone, so a filter on it still prunes folders.
    """
    df = spark.read.schema(schema).parquet(path)
    col = F.col(partition_by)
    decoded = F.when(col == F.lit(EMPTY_PARTITION_VALUE), F.lit("")).otherwise(col)
    return df.withColumn(partition_by, decoded).select(*schema.fieldNames())


def format_counts(spark: SparkSession, csv_path: str | None = None, parquet_path: str | None = None) -> DataFrame:
    """Row counts of stored copies, one ``(format, n)`` row per folder given.

    The CSV folder is read with a header and without type inference (a quoted line break does not
    start a record); the Parquet count comes from the files' metadata where Spark can use it.
    """
    rows = []
    if csv_path is not None:
        rows.append(("csv", csv_scan(spark, csv_path, schema=None, multi_line=True, infer=False).count()))
    if parquet_path is not None:
        rows.append(("parquet", parquet_scan(spark, parquet_path).count()))
    return spark.createDataFrame(rows, "format string, n bigint")
