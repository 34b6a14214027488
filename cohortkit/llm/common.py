"""Helpers that several corpus operators share: saved steps, running sums, connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.workspace import shared_folder

#: A word is a run of anything but ASCII white space; Python's ``bytes.split()`` cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"

#: Hash slices a running sum is computed in: each holds 1/4096 of its group, at any table size.
SLICE_BITS = 12


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so lost executors never recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unused_name(df: DataFrame, base: str) -> str:
    """``base`` with as many underscores as make it differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def running_sum(rows: DataFrame, by: Sequence[str], value: str, key: str, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``key``, a 64-bit hash, then ``ties``. Each group is cut into slices by the
    hash's top bits; sums per slice give every slice its start, and only the rows of one slice are
    ordered together. A group that holds a third of the table is so spread over 4096 sorts.
    ``rows`` is read twice: save it first if it is costly. The ``by`` columns must not be null.
    """
    cut = rows.withColumn("slice", F.shiftrightunsigned(key, 64 - SLICE_BITS))
    keys = [*by, "slice"]
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("in_slice"))
    earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy("slice")
    starts = totals.select(*keys, (F.sum("in_slice").over(earlier) - F.col("in_slice")).alias("start"))
    inside = Window.partitionBy(*keys).orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    upto = cut.withColumn("upto", F.sum(value).over(inside))
    return upto.join(starts, keys).withColumn("before", F.col("start") + F.col("upto") - F.col(value)).drop("slice", "start", "upto")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row ``(node, root)`` per node, root the least node.

    Each round gives a node the least root among its neighbours, then that root's own root, so the
    number of rounds grows with the logarithm of the longest chain. Nothing is collected but the
    number of changed nodes; every round's state is saved.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    state = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")))
    while True:
        near = both.join(state, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        hooked = state.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        parent = state.select(F.col("node").alias("root"), F.col("root").alias("up"))
        new = saved(hooked.join(parent, "root").select("node", "old", F.least("root", "up").alias("root")))
        state = new.select("node", "root")
        if new.where("root != old").isEmpty():
            return state


def row_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` in each; one row is never cut."""
    for batch in batches:
        start = size = 0
        for i, x in enumerate(batch.column(column)):
            size += len(x.as_buffer()) if x.is_valid else 0
            if size >= most_bytes:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
