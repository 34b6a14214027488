"""Sharding a corpus so that linked documents share a shard and all shards hold as many documents.

Balanced label propagation: documents start in hash-random shards and groups of linked documents
move, round by round, to the shard where most of their neighbours are, as far as its quota has
room. Documents without links then fill every shard up to the exact count.

The state between rounds is one row per (group, shard) with a number of documents, since linked
documents of a group in one shard are interchangeable. A group of any size is thus at most as many
rows as there are shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import running_sum, saved, unused_name


def _per_shard(cells: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [int(found.get(s) or 0) for s in range(shards)]


def _array(values) -> F.Column:
    return F.array(*[F.lit(int(v)) for v in values])


def propagate(cells: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Move the documents of ``cells`` (link, shard, n) towards their neighbours' shards.

    In each round a group's target is the shard with room that holds most of it; the documents in
    shards that hold fewer ask to move there, and each shard admits as large a part of every request
    as its quota allows. Ends when nothing asks to move, or after ``rounds``.
    """
    for i in range(rounds):
        load = _per_shard(cells, shards)
        room = _array(max(0, quota - x) for x in load)
        open_ = cells.where(F.get(room, F.col("shard")) > 0)
        best = open_.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard"), "shard")).alias("best"))
        asked = cells.join(best, "link", "left").withColumn("to", F.when((F.col("best.n") > F.col("n")) | ((F.col("best.n") == F.col("n")) & (F.col("best.shard") != F.col("shard")) & (F.get(room, F.col("shard")) > 0)), F.col("best.shard")))
        asked = saved(asked.select("link", "shard", "n", "to"))
        wanted = _per_shard(asked.where("to is not null").select(F.col("to").alias("shard"), "n"), shards)
        if not any(wanted):
            break
        part = F.array(*[F.lit(min(1.0, max(0, quota - x) / w) if w else 0.0) for x, w in zip(load, wanted, strict=True)])
        draw = F.pmod(F.xxhash64("link", "shard", F.lit(i)), F.lit(1 << 20)) / float(1 << 20)
        moved = F.when(F.col("to").isNotNull(), F.floor(F.col("n") * F.get(part, F.col("to")) + draw)).otherwise(0)
        split = asked.withColumn("moved", F.least(moved, F.col("n")))
        stay = split.select("link", "shard", (F.col("n") - F.col("moved")).alias("n"))
        come = split.where("moved > 0").select("link", F.col("to").alias("shard"), F.col("moved").alias("n"))
        cells = saved(stay.union(come).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"))
    return cells


def balanced_shards(docs: DataFrame, shards: int = 16, rounds: int = 12) -> DataFrame:
    """Shard of every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``docs`` needs ``doc_id`` and ``text``; documents with equal texts are linked. Shards hold as
    many documents as each other, at most one apart (law ``rows``), and ``slot`` numbers a shard's
    documents from 0. Groups larger than a shard fill as few shards as they can. ``size`` is the
    text's UTF-8 bytes plus 1. A null text has no neighbours, size 1 and a null checksum; repeated
    rows are documents of their own; an empty table gives an empty result.
    """
    text = F.col("text")
    rows = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.when(text.isNotNull(), F.xxhash64(text, F.octet_length(text))).alias("link"),
            F.xxhash64("doc_id", F.lit(5)).alias("place"),
            F.lit(1).alias("one"),
        )
    )
    total = rows.count()
    groups = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    linked = saved(rows.join(groups, "link").drop("members"))
    start = linked.groupBy("link", F.pmod("place", F.lit(shards)).cast("int").alias("shard")).agg(F.count("*").alias("n"))
    cells = propagate(saved(start), total // shards, shards, rounds)

    # What a shard holds beyond its quota gives up its place and is dealt out with the unlinked.
    spread = saved(cells.withColumn("place", F.xxhash64("link", F.lit(7))))
    room = F.least(F.col("n"), F.greatest(F.lit(0), F.lit(total // shards) - F.col("before")))
    held = saved(running_sum(spread, ["shard"], "n", "place", ["link"]).select("link", "shard", room.alias("n")).where("n > 0"))
    order = Window.partitionBy("link").orderBy("shard")
    bounds = held.withColumn("upto", F.sum("n").over(order)).groupBy("link").agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("bounds"))
    member = running_sum(linked, ["link"], "one", "place", ["doc_id"]).join(bounds, "link", "left")
    settled = F.get(F.filter("bounds", lambda b: b["upto"] > F.col("before")), F.lit(0))["shard"]
    columns = ["doc_id", "size", "text_crc32", "place", "one"]
    member = saved(member.select(*columns, settled.alias("shard")))

    want = [total // shards + (s < total % shards) for s in range(shards)]
    have = _per_shard(member.where("shard is not null").withColumn("n", F.lit(1)), shards)
    ends = _array(accumulate(w - h for w, h in zip(want, have, strict=True)))
    single = rows.join(groups, "link", "left_anti").select(*columns)
    free = saved(single.union(member.where("shard is null").select(*columns)))
    fill = F.size(F.filter(ends, lambda e: e <= F.col("before")))
    dealt = running_sum(free, [], "one", "place", ["doc_id"]).select(*columns, fill.alias("shard"))
    placed = saved(member.where("shard is not null").union(dealt))
    return running_sum(placed, ["shard"], "one", "place", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("before").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def sharded_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with its ``shard`` and ``slot``, ready to be written by shard.

    Documents that are in the table more than once (a mix repeats them) are given their shards one
    by one: the places of a doc_id are handed to its rows in order. Columns of these names that
    ``docs`` already has are replaced.
    """
    docs = docs.drop("shard", "slot")
    key, nth, place = (unused_name(docs, x) for x in ("shard_key", "shard_nth", "shard_place"))
    places = balanced_shards(docs, shards)
    in_order = F.row_number().over(Window.partitionBy("doc_id").orderBy("shard", "slot"))
    places = places.select(F.col("doc_id").alias(key), in_order.alias(place), "shard", "slot")
    rows = docs.withColumn(nth, F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return rows.join(places, rows["doc_id"].eqNullSafe(places[key]) & (rows[nth] == places[place])).drop(key, nth, place)
