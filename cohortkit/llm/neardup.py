"""Near-duplicate groups by SimHash: fingerprints, Pigeonring candidate search, connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import components, row_slices, saved, unused_name

SEGMENTS = 8
WIDTH = 64 // SEGMENTS

#: Buckets with more distinct fingerprints than this are linked through common neighbours instead of pairs.
MOST_PAIRED = 64


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``shingle`` lower-cased words; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)), np.uint64, n)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One 64-bit fingerprint per array: a bit is 1 if more than half of the array's hashes have it."""
    sizes = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    flat = np.concatenate([hashes[i] for i in full])
    # Eight bits are counted at once in the bytes of one word, over runs short enough for a byte.
    runs = -(-sizes[full] // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_starts = np.repeat(np.cumsum(sizes[full]) - sizes[full], runs) + within * 255
    for shift in range(8):
        lanes = (flat >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        by_run = np.add.reduceat(lanes, run_starts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts = np.add.reduceat(by_run, first_run, axis=0)
        for byte in range(8):
            bit = (2 * counts[:, byte] > sizes[full]).astype(np.uint64)
            out[full] |= bit << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` with the SimHash of each whole text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            prints = majority_bits([shingle_hashes(x or b"", shingle) for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _rotated(value: Column, by: int) -> Column:
    return value if by == 0 else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``value`` at ``max_bits`` (0 to 2) or fewer bits.

    The 64 bits form a ring of eight segments. Two fingerprints within ``max_bits`` have a segment
    from which every chain of consecutive segments stays within its share of the budget: the first
    few segments are equal, which is a join key, and the longer chains are checked before the full
    distance. Where a key is shared by more than ``MOST_PAIRED`` fingerprints, each is linked to all
    values one bit away instead: two fingerprints are two bits apart just when they meet in one.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("value").alias("a"), F.col("value").alias("b")).limit(0)
    equal = -(-SEGMENTS // max_bits) - 1
    turns = F.array(*[F.struct(F.lit(i).alias("turn"), _rotated(F.col("value"), i * WIDTH).alias("ring")) for i in range(SEGMENTS)])
    ring = prints.select("value", F.explode(turns).alias("t")).select("value", "t.turn", "t.ring")
    ring = saved(ring.withColumn("key", F.shiftrightunsigned("ring", 64 - equal * WIDTH)))
    crowd = ring.groupBy("turn", "key").agg(F.count("*").alias("n")).where("n > 1")
    few = ring.join(crowd.where(F.col("n") <= MOST_PAIRED), ["turn", "key"])
    x, y = few.select("turn", "key", F.col("value").alias("a"), F.col("ring").alias("ring_a")), few.select("turn", "key", F.col("value").alias("b"), F.col("ring").alias("ring_b"))
    apart = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    chains = F.lit(True)
    for length in range(equal + 1, SEGMENTS + 1):
        chains = chains & (F.bit_count(F.shiftrightunsigned(apart, 64 - length * WIDTH)) <= length * max_bits // SEGMENTS)
    pairs = x.join(y, ["turn", "key"]).where((F.col("a") < F.col("b")) & chains).select("a", "b")

    many = ring.join(crowd.where(F.col("n") > MOST_PAIRED), ["turn", "key"]).select("value").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("value").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    near = many.select("value", F.explode(F.concat(F.array("value"), flips)).alias("hub"))
    hubs = near.groupBy("hub").agg(F.min("value").alias("b"), F.count("*").alias("n"), F.max(F.col("value") == F.col("hub")).alias("own")).where("n > 1")
    if max_bits == 1:
        hubs = hubs.where("own").withColumn("b", F.col("hub"))
    return pairs.union(near.join(hubs, "hub").where("value != b").select(F.col("value").alias("a"), "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group of every document: ``doc_id, fingerprint, component_id``.

    ``docs`` needs ``doc_id`` and ``text``. Documents link when their SimHash fingerprints over
    ``shingle``-word runs differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    doc_id reachable over links. Equal fingerprints are reduced to one before any are compared.
    Texts without words (null, empty) have fingerprint 0 and link like any other. Repeated rows
    stay; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle))
    distinct = saved(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first")))
    groups = components(close_pairs(distinct.select("value"), max_bits))
    rooted = distinct.join(groups, F.col("value") == F.col("node"), "left").select("value", "first", F.coalesce("root", "value").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("value").alias("fingerprint"), "component_id")
    joined = prints.join(named, "fingerprint")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of each near-duplicate group.

    Rows equal in doc_id and text are one document. Different texts are different documents, also
    under one doc_id or none; those without a doc_id come last in their group.
    """
    key = unused_name(docs, "kept_id")
    digest = F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))
    keyed = docs.withColumn(key, F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), digest.alias("digest")))
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle, max_bits)
    kept = groups.select(F.col("component_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
