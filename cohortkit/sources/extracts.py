"""Raw CSV extracts held as text: one row per delivered file with its whole content.

Records are split and typed with Spark's regular-expression functions, so parsing runs in the JVM
and every file is parsed by whichever task holds it. Quoting follows RFC 4180: fields may be
quoted, a quote inside a quoted field is doubled, and a quoted field may hold commas and line
breaks. A record ends at LF or CRLF outside quotes; blank lines hold no record.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortkit.schema import FLAG_PREFIX, KEY, MISSING_TOKENS

# One record: runs of unquoted characters and whole quoted fields, up to a line end outside
# quotes. Possessive quantifiers keep the Java matcher from backtracking on long notes.
RECORD_PATTERN = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'

# One field, matched after a leading comma: a quoted field or a run without commas and quotes.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def declared_schema(header: Sequence[str], flag_prefix: str = FLAG_PREFIX) -> StructType:
    """Types of an extract's columns from their names.

    The patient key is bigint, ``age`` double, each flag column int and anything else text.
    """

    def kind(name: str) -> DataType:
        if name == KEY:
            return LongType()
        if name == "age":
            return DoubleType()
        if name.startswith(flag_prefix):
            return IntegerType()
        return StringType()

    return StructType([StructField(n, kind(n), True) for n in header])


def header_line(content: Column | str) -> Column:
    """The first line of a file's text."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_extract(c, r"^([^\r\n]*)", 1)


def spread_files(files: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread file rows over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    A table of whole files has few, large rows, and a small table may arrive as a single split;
    a round-robin repartition then lets every core parse. Inputs that already have enough
    partitions, as large ones do, are left as they are.
    """
    target = min_partitions or files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= target:
        return files
    return files.repartition(target)


def split_records(files: DataFrame, name_col: str = "file_name", content_col: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """One row per data record: ``name_col``, ``record_no`` (from 1), ``header``, ``n_header``, ``record``.

    ``record`` is the raw record text without its line ending; ``header`` holds the column names of
    the file's header line and ``n_header`` their number. Columns named in ``keep`` are carried along. The header is
    read once per file, before the records are exploded, and the file text is not carried
    past the explode.
    """
    per_file = spread_files(files.select(name_col, *keep, content_col)).select(
        name_col,
        *keep,
        F.transform(raw_fields(header_line(content_col)), unquote).alias("header"),
        F.regexp_extract_all(F.col(content_col), F.lit(RECORD_PATTERN), 0).alias("__records"),
    )
    exploded = per_file.select(name_col, *keep, "header", F.posexplode("__records").alias("record_no", "record"))
    return exploded.where(F.col("record_no") > 0).select(
        name_col, *keep, F.col("record_no").cast("int").alias("record_no"), "header", F.size("header").alias("n_header"), "record"
    )


def raw_fields(record: Column | str) -> Column:
    """The fields of one record as written, quotes included."""
    r = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """The value of one field: outer quotes removed and doubled quotes halved."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_values(record: Column | str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Unquoted field values; a field equal to a missing-value token becomes null."""
    tokens = list(missing)
    values = F.transform(raw_fields(record), unquote)
    return F.transform(values, lambda v: F.when(~v.isin(tokens), v))


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_text(text: Column, data_type: DataType) -> Column:
    """A field's text as ``data_type``; null when it is not a number of that type.

    Casts alone would also read ``45f`` or ``1d`` as numbers, so the text must look like one first.

    Integers may be written with a zero fraction (``1.0``). Text is read as double first, which
    accepts both forms without the exception that a failed integer cast raises internally;
    integers beyond double's exact range are read as decimals instead.
    """
    if isinstance(data_type, (LongType, IntegerType, DoubleType)):
        text = F.when(text.rlike(NUMBER), text)
    if isinstance(data_type, (LongType, IntegerType)):
        target = "bigint" if isinstance(data_type, LongType) else "int"
        as_double = text.try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double.try_cast(target))
        if isinstance(data_type, LongType):
            as_decimal = text.try_cast("decimal(38,6)")
            big = F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast(target))
            whole = F.when(F.abs(as_double) < F.lit(2.0**53), whole).otherwise(big)
        return whole
    if isinstance(data_type, DoubleType):
        return text.try_cast("double")
    return text


def parse_records(records: DataFrame, schema: StructType, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Type the records of :func:`split_records` under ``schema``.

    Fields are found by their names in the file's own header, in whatever order it has them. Adds
    one column per schema field, ``n_fields`` and ``problem``: null for a good record, ``header`` when
    the file's header does not name every field of the schema, ``field count`` when the record does
    not have as many fields as the schema (or its file's header), ``unparsable`` when a numeric field holds text that is not a number of its type.
    """
    with_fields = records.withColumn("__values", field_values("record", missing))
    with_fields = with_fields.withColumn("n_fields", F.size("__values").cast("int"))
    expected = len(schema.fields)
    count_ok = (F.col("n_fields") == F.lit(expected)) & (F.col("n_header") == F.lit(expected))
    names = schema.fieldNames()
    header_ok = F.size(F.array_intersect("header", F.array(*[F.lit(n) for n in names]))) == expected
    # Values in the schema's order; most files have it already. Read only from records of the right length.
    by_name = F.array(*[F.get("__values", F.array_position("header", n).cast("int") - 1) for n in names])
    in_order = F.col("header") == F.array(*[F.lit(n) for n in names])
    with_fields = with_fields.withColumn("__values", F.when(count_ok & header_ok, F.when(in_order, F.col("__values")).otherwise(by_name)))
    typed = with_fields.select("*", *[parse_text(F.get("__values", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    any_bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, StringType):
            any_bad = any_bad | (F.get(F.col("__values"), i).isNotNull() & F.col(f.name).isNull())
    problem = F.when(~count_ok, F.lit("field count")).when(~header_ok, F.lit("header")).when(any_bad, F.lit("unparsable"))
    return typed.withColumn("problem", problem).drop("__values", "header")


STATUS_COL = "status"
GOOD = "ok"
QUARANTINED = "quarantined"


def parse_extracts(
    files: DataFrame,
    schema: StructType,
    name_col: str = "file_name",
    content_col: str = "content",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every record of the extracts, typed, with a ``status`` of ``ok`` or ``quarantined``.

    Columns: ``name_col``, ``record_no``, the kept columns, the schema's columns (null for a
    quarantined record), ``n_fields``, ``problem`` and ``record``, the raw text, kept only for
    quarantined records. Write this table once (see :func:`write_parsed`) and read the typed
    rows and the quarantine from the written copy: filtering the lazy table twice would parse
    every record twice.
    """
    parsed = parse_records(split_records(files, name_col, content_col, keep), schema)
    bad = F.col("problem").isNotNull()
    return parsed.select(
        name_col,
        "record_no",
        *keep,
        *schema.fieldNames(),
        "n_fields",
        "problem",
        F.when(bad, F.col("record")).alias("record"),
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(GOOD)).alias(STATUS_COL),
    )


def typed_rows(parsed: DataFrame, schema: StructType, name_col: str = "file_name", keep: Sequence[str] = ()) -> DataFrame:
    """The records of a parsed table that typed cleanly: file, position, kept columns, fields."""
    return parsed.where(F.col(STATUS_COL) == GOOD).select(name_col, "record_no", *keep, *schema.fieldNames())


def quarantined(parsed: DataFrame, name_col: str = "file_name", keep: Sequence[str] = ()) -> DataFrame:
    """The records of a parsed table that were quarantined, with their raw text and problem."""
    return parsed.where(F.col(STATUS_COL) == QUARANTINED).select(name_col, "record_no", *keep, "n_fields", "record", "problem")


def write_parsed(parsed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a parsed table as Parquet with one folder per status, parsing each record once."""
    parsed.write.mode(mode).partitionBy(STATUS_COL).parquet(path)


def malformed_records(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Records whose field count differs from their file's header: file, position, count, text."""
    records = split_records(files, name_col, content_col)
    counted = records.withColumn("n_fields", F.size(raw_fields("record")).cast("int"))
    return counted.where(F.col("n_fields") != F.col("n_header")).select(name_col, "record_no", "n_fields", "record")


def first_header(files: DataFrame, content_col: str = "content") -> list[str]:
    """Column names from the header line of one extract (reads a single row)."""
    row = files.select(F.transform(raw_fields(header_line(content_col)), unquote).alias("names")).limit(1).collect()
    if not row:
        raise ValueError("no extract to read a header from")
    return row[0]["names"]


#: Text that readers with missing-value detection take for a missing value (exact case).
READER_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def text_table(files: DataFrame, names: Sequence[str], missing: Sequence[str] = READER_MISSING_TOKENS) -> DataFrame:
    """All records as text columns ``names``, found by each file's own header.

    Missing-value tokens and fields that a record or its file lacks are null; surplus fields are ignored.
    """
    records = split_records(files).select("header", field_values("record", missing).alias("values"))
    return records.select(*[F.get("values", F.nullif(F.array_position("header", n), F.lit(0)).cast("int") - 1).alias(n) for n in names])


def with_inferred_types(text: DataFrame) -> DataFrame:
    """Text columns cast to bigint if all values are 64-bit integers, to double if all are numbers.

    A column without values becomes double; the others stay text. ``text`` is read once to decide.
    """

    def wholes(c: str) -> Column:
        return F.when(F.col(c).rlike(r"^\s*[+-]?\d+\s*$"), F.col(c).try_cast("bigint"))

    found = text.agg(
        *[F.struct(F.count(c).alias("n"), F.count(wholes(c)).alias("whole"), F.count_if(F.col(c).rlike(NUMBER)).alias("number")).alias(c) for c in text.columns]
    ).collect()[0]
    kinds = ["bigint" if 0 < f["n"] == f["whole"] else "double" if f["n"] == f["number"] else "string" for f in found]
    return text.select(*[F.col(c).try_cast(k).alias(c) for c, k in zip(text.columns, kinds, strict=True)])


def column_profile(table: DataFrame) -> DataFrame:
    """Type, missing and distinct values, and for numbers range and mean, of every column.

    Equal values are counted together before the columns are summed up, so frequent ones cost little.
    """
    kinds = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(kind).alias("inferred_type"),
                (F.col(c) if kind == "bigint" else F.lit(None).cast("bigint")).alias("whole"),
                (F.lit(None) if kind == "string" else F.col(c)).cast("double").alias("number"),
                (F.col(c) if kind == "string" else F.lit(None).cast("string")).alias("text"),
            )
            for c, kind in kinds.items()
        ]
    )
    values = table.select(F.inline(cells)).groupBy("column_name", "inferred_type", "whole", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    known = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    return values.groupBy("column_name", "inferred_type").agg(
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count_if(known).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.try_divide(F.sum(F.col("number") * F.col("n")), F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean_value"),
    )


def file_system_uri(folder: str, local: bool) -> str:
    """The folder's address as Arrow's file systems take it.

    A folder without a scheme is on one machine's disk, which only a ``local`` session shares.
    """
    scheme, colon, rest = folder.partition(":")
    if not colon:
        if not local:
            raise ValueError(f"name the file system of {folder!r}, such as hdfs:// or s3a://")
        return "file://" + os.path.abspath(folder)
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def write_files(files: DataFrame, folder: str, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Write each row's content byte for byte as the file ``folder/<name>``.

    Lazy: returns one row per file (``name_col``, ``bytes``) and writes when that result is
    computed. Each task writes the files of its own rows; a retried task rewrites the same bytes.
    File names must be plain names, without folders.
    """

    uri = file_system_uri(folder, files.sparkSession.sparkContext.master.startswith("local"))

    def write(batches):
        # Self-contained so that executors need only pandas and pyarrow, not this package.
        import pandas as pd
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(uri)
        fs.create_dir(root, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                if not name or "/" in name or name in (".", ".."):
                    raise ValueError(f"not a plain file name: {name!r}")
                data = content.encode("utf-8")
                with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({name_col: pdf[name_col], "bytes": pd.Series(sizes, dtype="int64")})

    return files.select(name_col, content_col).mapInPandas(write, f"{name_col} string, bytes bigint")


def materialize_files(files: DataFrame, folder: str, name_col: str = "file_name", content_col: str = "content") -> int:
    """Write every file now and return how many were written."""
    written = write_files(files, folder, name_col, content_col)
    return int(written.agg(F.count(F.lit(1))).collect()[0][0])


def inferred_type_name(data_type: DataType) -> str:
    """The type rule's name for a type inferred by the CSV reader.

    ``int`` and ``bigint`` for whole numbers within 32 and 64 bits, ``double`` for other numbers
    (a whole number beyond 64 bits, inferred as a decimal, included) and ``string`` for anything
    else, booleans and timestamps among them.
    """
    name = data_type.typeName()
    if name == "integer":
        return "int"
    if name == "long":
        return "bigint"
    if name in ("double", "float", "decimal"):
        return "double"
    return "string"
