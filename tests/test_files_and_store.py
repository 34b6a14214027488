"""Round trips of the file formats and the keyed store loads, on rows built here."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from cohortkit.operators import keyed
from cohortkit.sources import files as io_files
from cohortkit.sources import store as st
from cohortkit.sources.extracts import (
    declared_schema,
    file_system_uri,
    first_header,
    malformed_records,
    materialize_files,
    parse_extracts,
    parse_text,
    quarantined,
    typed_rows,
)
from cohortkit.workspace import new_run_folder, staged


def test_csv_round_trip_keeps_text(spark):
    rows = [(1, 'a "b", c', " F", ""), (2, "line one\nline two", "M ", None), (3, "é ü 体检", "", "x")]
    df = spark.createDataFrame(rows, "id int, note string, sex string, extra string")
    path = new_run_folder(spark, "test_csv")
    io_files.csv_export(df, path)
    back = io_files.csv_scan_exact(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    io_files.csv_export(df, path)
    assert io_files.csv_scan_exact(spark, path, df.schema).count() == 3


def test_batched_append_file_sizes(spark):
    df = spark.range(1201).repartition(1)
    path = new_run_folder(spark, "test_batches")
    io_files.append_in_batches(df, path, 500)
    sizes = sorted(r.n for r in spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.count(F.lit(1)).alias("n")).collect())
    assert sizes == [201, 500, 500]
    io_files.append_in_batches(df, path, 500)
    assert spark.read.parquet(path).count() == 2402


def test_clustered_layout_keeps_exact_values_and_prunes(spark):
    rows = [(i, s, a) for i, (s, a) in enumerate([("F", 50), (" F", 40), ("f", 30), ("", 20), ("F", 10), ("M", 60)])]
    df = spark.createDataFrame(rows, "id int, sex string, age int")
    path = new_run_folder(spark, "test_clustered")
    io_files.write_clustered(df, path, "sex", ["age"], files_per_value=2)
    back = io_files.read_clustered(spark, path, df.schema, "sex")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    local = path[len("file:"):] if path.startswith("file:") else path
    folders = sorted(d for d in os.listdir(local) if d.startswith("sex="))
    assert len(folders) == 5
    only_f = back.where(F.col("sex") == "F")
    assert sorted(r.age for r in only_f.collect()) == [10, 50]
    only_f.collect()
    plan = only_f._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "sex" in partition_filters


def test_keyed_insert_skips_taken_and_repeated_keys(spark):
    path = new_run_folder(spark, "test_keyed")
    st.create_store(spark.createDataFrame([(1, 100)], "id bigint, seq bigint").select("id", "seq"), path)
    feed = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None), (5, None)], "seq bigint, id bigint")
    load_id, report = st.insert_keyed(spark, feed, path, "id", ["seq"], lambda d: d.select("id", "seq"))
    docs = st.read_store(spark, path)
    inserted = sorted(r.seq for r in docs.where(F.col(st.LOAD_COL) == load_id).collect())
    assert inserted == [2, 4]
    r = report.collect()[0]
    assert (r.n_input, r.n_inserted, r.n_skipped, r.n_existing, r.n_repeated) == (5, 2, 3, 1, 2)
    _again, report2 = st.insert_keyed(spark, feed, path, "id", ["seq"], lambda d: d.select("id", "seq"))
    assert report2.collect()[0].n_inserted == 0
    assert st.documents(spark, path).count() == 3
    assert st.unique_key_violations(st.documents(spark, path), "id").count() == 0


def test_staged_rows_go_when_the_block_ends(spark):
    with staged(spark.range(3), "test_staged") as rows:
        assert rows.count() == 3
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file:"))
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)


@pytest.mark.parametrize("max_broadcast_keys", [0, 1_000])
def test_unstored_few_matches_brute_force(spark, max_broadcast_keys):
    # Stored keys repeat and include null, as in an unkeyed store; candidates hold null and new keys.
    store = spark.createDataFrame([(1,), (1,), (None,), (3,), (7,)], "id bigint")
    candidates = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (9, "e")], "id bigint, tag string")
    got = keyed.unstored_few(candidates, store, "id", max_broadcast_keys)
    stored = {r.id for r in store.collect()}
    expected = sorted(r.tag for r in candidates.collect() if r.id not in stored)
    assert sorted(r.tag for r in got.collect()) == expected == ["b", "e"]
    assert got.columns == candidates.columns


def test_resumed_batch_load_equals_one_run(spark):
    feed = spark.createDataFrame(
        [(i % 37 if i % 11 else None, i, f"v{i}") for i in range(400)] + [(5, 1000, "late")], "id bigint, seq bigint, v string"
    )
    one = new_run_folder(spark, "test_resume_one")
    st.load_in_batches(spark, feed, one, "id", ["seq"], "feed", n_batches=4)
    two = new_run_folder(spark, "test_resume_two")
    left = st.load_in_batches(spark, feed, two, "id", ["seq"], "feed", n_batches=4, max_batches=1)
    assert left == 3
    st.load_in_batches(spark, feed, two, "id", ["seq"], "feed", n_batches=4)
    st.load_in_batches(spark, feed, two, "id", ["seq"], "feed", n_batches=4)
    a = sorted((tuple(r) for r in st.batched_store(spark, one).collect()), key=str)
    b = sorted((tuple(r) for r in st.batched_store(spark, two).collect()), key=str)
    assert a == b and len(a) == 38
    assert dict((r[0], r[1]) for r in a)[5] == 5


def _extract(lines, ending="\n"):
    return ending.join(lines) + ending


# Made-up extract files for the test: quoting, CRLF, a quoted line break, tokens, a short and a
# long record, a number written as 1.0 and an unparsable age.
HEADER = "patient_id,age,sex,dx_a,dx_b,note"
FILES = [
    ("one.csv", _extract([HEADER, '1,45,F,1,0,"he said ""hi"", then left"', "2,NA, F ,1.0,0,", '3,50,M,0,1,"two\nlines"', "4,51,M,0"])),
    ("two.csv", _extract([HEADER, "5,abc,F,0,0,x", "6,33.5,null,None,1,n/a", "7,1,F,0,0,a,b", "", "8,2,M,#N/A,1,ok"], "\r\n")),
]


def _brute_force(content):
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]
    return records[0], records[1:]


def test_extract_parsing_matches_python_csv(spark):
    files = spark.createDataFrame(FILES, "file_name string, content string")
    schema = declared_schema(HEADER.split(","))
    parsed = parse_extracts(files, schema).persist()
    good = {(r.file_name, r.record_no): r for r in typed_rows(parsed, schema).collect()}
    bad = {(r.file_name, r.record_no): r for r in quarantined(parsed).collect()}
    tokens = {"", "NA", "null", "NULL", "N/A", "n/a", "NaN", "#N/A", "None"}
    for name, content in FILES:
        header, records = _brute_force(content)
        for i, rec in enumerate(records, start=1):
            key = (name, i)
            if len(rec) != len(header):
                assert key in bad and bad[key].problem == "field count" and bad[key].n_fields == len(rec)
                continue
            values = [None if v in tokens else v for v in rec]
            try:
                age = None if values[1] is None else float(values[1])
            except ValueError:
                assert key in bad and bad[key].problem == "unparsable"
                continue
            row = good[key]
            assert row.patient_id == int(values[0]) and row.age == age
            assert row.sex == values[2] and row.note == values[5]
            assert row.dx_a == (None if values[3] is None else int(float(values[3])))
    assert len(good) + len(bad) == sum(len(_brute_force(c)[1]) for _, c in FILES)
    malformed = {(r.file_name, r.record_no): r.record for r in malformed_records(files).collect()}
    assert malformed == {("one.csv", 4): "4,51,M,0", ("two.csv", 3): "7,1,F,0,0,a,b"}


def test_written_files_are_byte_exact(spark):
    files = spark.createDataFrame(FILES, "file_name string, content string")
    folder = new_run_folder(spark, "test_files")
    assert materialize_files(files, folder) == 2
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    for name, content in FILES:
        with open(os.path.join(local, name), "rb") as fh:
            assert fh.read() == content.encode("utf-8")
    n = io_files.csv_scan(spark, folder, infer=False).count()
    assert n == sum(len(_brute_force(c)[1]) for _, c in FILES)


def test_csv_scan_na_reads_tokens_as_missing(spark):
    folder = new_run_folder(spark, "test_na")
    files = spark.createDataFrame([("a.csv", "v,w,s\n<NA>,1,x\n40,2,null\n-nan,3,NA\n45.0,N/A,y\n")], "file_name string, content string")
    materialize_files(files, folder)
    df = io_files.csv_scan_na(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["double", "bigint", "string"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(None, 1, "x"), (40.0, 2, None), (None, 3, None), (45.0, None, "y")], key=str)
    assert io_files.csv_scan(spark, folder).schema["v"].dataType.simpleString() == "string"


def test_csv_scan_na_with_declared_schema(spark):
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

    folder = new_run_folder(spark, "test_na_schema")
    files = spark.createDataFrame([("a.csv", "v,w,s\nNA,1.0,x\n40,#N/A,None\n")], "file_name string, content string")
    materialize_files(files, folder)
    schema = StructType([StructField("v", DoubleType()), StructField("w", IntegerType()), StructField("s", StringType())])
    df = io_files.csv_scan_na(spark, folder, schema=schema)
    assert df.schema == schema
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(None, 1, "x"), (40.0, None, None)], key=str)


def test_clustered_write_splits_one_hot_pair(spark):
    df = spark.range(4000).select(F.col("id"), F.lit("F").alias("sex"), F.lit(47.0).alias("age"))
    path = new_run_folder(spark, "test_clustered_hot")
    io_files.write_clustered(df, path, "sex", ["age"], files_per_value=4)
    assert len(spark.read.parquet(path).inputFiles()) > 1 and spark.read.parquet(path).count() == 4000


def test_batched_load_continues_or_starts_anew(spark):
    path, schema = new_run_folder(spark, "test_batched_reload"), "k long, at long"
    first, second = (spark.createDataFrame([(k, 1) for k in keys], schema) for keys in ((1, 2, 3), (7, 8)))
    assert st.load_in_batches(spark, first, path, "k", ["at"], "feed", 2, max_batches=1) == 1
    assert st.load_in_batches(spark, first, path, "k", ["at"], "feed", 2) == 0
    assert st.load_in_batches(spark, second, path, "k", ["at"], "feed", 2) == 0
    assert sorted(r.k for r in st.batched_store(spark, path).collect()) == [7, 8]


def test_text_that_only_starts_like_a_number_is_none(spark):
    texts = ["45", " 45.0 ", "45f", "1d", "1e1", "x", None]
    row = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_text(F.col("t"), LongType()).alias("n"), parse_text(F.col("t"), DoubleType()).alias("d")).collect()
    assert [r.n for r in row] == [45, 45, None, None, 10, None, None] and [r.d for r in row] == [45.0, 45.0, None, None, 10.0, None, None]


def test_batched_load_of_another_input_starts_anew(spark, tmp_path):
    path = str(tmp_path / "store")
    first = spark.createDataFrame([(k, 0) for k in range(20)], "k int, at int")
    second = spark.createDataFrame([(k, 0) for k in range(100, 130)], "k int, at int")
    assert st.load_in_batches(spark, first, path, "k", ["at"], "first", 4, max_batches=3) == 1
    assert st.load_in_batches(spark, second, path, "k", ["at"], "second", 2) == 0
    assert sorted(r.k for r in st.batched_store(spark, path).collect()) == list(range(100, 130))
    assert not [f for f in os.listdir(path) if "staging" in f]


def test_extract_folders_on_cluster_file_systems():
    assert file_system_uri("s3a://bucket/x", local=False) == "s3://bucket/x"
    assert file_system_uri("hdfs://host:8020/x", local=False) == "hdfs://host:8020/x"
    assert file_system_uri("file:/tmp/x", local=False) == "file:///tmp/x"
    assert file_system_uri("/tmp/x", local=True) == "file:///tmp/x"
    with pytest.raises(ValueError):
        file_system_uri("/tmp/x", local=False)


def test_quoted_column_names_are_read(spark):
    files = spark.createDataFrame([("a.csv", '"patient_id","age","no""te"\n1,40.5,"a,b"\n')], "file_name string, content string")
    assert first_header(files) == ["patient_id", "age", 'no"te']
    schema = declared_schema(first_header(files))
    rows = typed_rows(parse_extracts(files, schema), schema).collect()
    assert [tuple(r) for r in rows] == [("a.csv", 1, 1, 40.5, "a,b")]
