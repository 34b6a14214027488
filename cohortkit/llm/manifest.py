"""A manifest of digests over a table, by which every row can be checked on its own.

Rows are leaves of a tree whose nodes hold the digest of up to 16 children. Every group of rows has its
own tree, and the roots of the groups are the leaves of one tree above them. A row is proven by the
digests beside its way up: whoever trusts the root can tell from them whether the row was changed.

Every node carries the interval of leaf ranks that it covers. An ancestor is a node whose interval
contains that of the row, and siblings are what the parent covers beyond the node itself. Intervals of
one level have equal width, so containment joins meet in buckets of that width: a node has at most 16
children, and no join or group holds more, however large the table or a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import saved

#: Most children of a node.
FAN = 16

#: The digests to the left and right of a node within its parent, for every node on the way up.
STEPS = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """SHA-256 of a text, as 64 lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]))


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the place of a row in its ``tree`` by ``order`` from 0, and ``size``, the tree's rows.

    Rows are sorted by range over all tasks. Then one row for every task and tree tells how many rows of
    the tree earlier tasks hold. A large tree is so spread over many tasks.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread = saved(spread.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("of")
    pieces = spread.groupBy(F.col("tree").alias("of"), F.col("part").alias("piece")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = pieces.select("of", "piece", (F.sum("n").over(tree.orderBy("piece")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = spread.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("piece")))
    return saved(placed.select(*rows.columns, (F.col("at") + F.col("shift")).alias("rank"), "size"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes above ranked ``leaves``, a table for every level from the lowest up."""
    nodes, levels, width = _as_nodes(leaves), [], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        parents = nodes.where(F.col("size") > width).groupBy("tree", "size", F.floor(F.col("low") / (FAN * width)).alias("bucket"))
        width *= FAN
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")
        nodes = parents.agg(F.min("low").alias("low"), F.max("high").alias("high"), children)
        nodes = saved(nodes.withColumn("digest", digest(F.array_join("children.digest", ""))))
        levels.append(nodes)
    return levels


def _as_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.withColumns({"low": F.col("rank"), "high": F.col("rank")})


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``top``, the digest of its root, for every tree."""
    tops = [n.where(F.col("size") <= FAN**k).select("tree", F.col("digest").alias("top")) for k, n in enumerate([leaves, *levels])]
    return saved(reduce(DataFrame.unionByName, tops))


def _proven(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` with ``top`` of their tree and ``steps``, the way up to it and on from there.

    ``roots`` has ``top`` and, for the way on, ``steps`` of every tree. From the highest level down, a root
    takes these, and every other node joins the ancestor that contains its interval.
    """
    of_root = roots.select(F.col("tree").alias("of"), "top", "steps")
    ancestors = None
    for k, nodes in reversed(list(enumerate([_as_nodes(leaves), *levels]))):
        width = FAN ** (k + 1)
        top = nodes.where(F.col("size") <= FAN**k).join(of_root, F.col("tree").eqNullSafe(F.col("of"))).drop("of")
        if ancestors is None:
            ancestors = top
            continue
        above = ancestors.select(
            F.col("tree").alias("of"), F.col("bucket").alias("in"), F.col("low").alias("from"), F.col("high").alias("to"),
            F.col("children").alias("siblings"), "top", F.col("steps").alias("further"),
        )
        inside = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
        met = nodes.withColumn("at", F.floor(F.col("low") / width)).join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("at") == F.col("in")) & inside)
        left = F.filter("siblings", lambda c: c["high"] < F.col("low"))
        right = F.filter("siblings", lambda c: c["low"] > F.col("high"))
        step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
        ancestors = top.unionByName(met.select(*nodes.columns, "top", F.concat(F.array(step), "further").alias("steps")))
    return ancestors


def with_proofs(rows: DataFrame, group: str, key: str, leaf: Column, found: Column | None = None) -> DataFrame:
    """Build the manifest of ``rows`` and return every row's proof: ``key, leaf, found, subroot, root, steps``.

    ``leaf`` is the digest of a row, ``subroot`` that of its ``group``, in which rows stand by ``key``, then
    ``leaf``, and ``root`` that of all groups. ``steps`` holds the digests beside the way from the leaf to
    the root. ``found`` is carried along: a digest of the row as it is now, to be checked. One row per
    row; a null is a group and a key of its own, before all others; repeated rows are leaves of their own.
    """
    found = leaf if found is None else found
    leaves = ranked(saved(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), found.alias("found"))), ["key", "digest"])
    levels = _levels(leaves)
    groups = _roots(leaves, levels)
    tops = ranked(groups.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")), ["name"])
    over = _levels(tops)
    last = _roots(tops, over).withColumn("steps", F.array().cast(STEPS))
    proven = _proven(tops, over, last)
    ways = saved(proven.select(F.col("name").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "steps"))
    return _proven(leaves, levels, ways).select(F.col("key").alias(key), F.col("digest").alias("leaf"), "found", "top.subroot", "top.root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a ``leaf`` and the digests beside its way up."""
    return F.aggregate(steps, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def siblings(steps: Column) -> Column:
    """The digests of ``steps`` in one text, level by level, left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")
