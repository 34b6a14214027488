"""Finding every stretch of text that also occurs earlier in the corpus, for any unit and length.

Texts are sequences of units (words or bytes). A window is ``length`` units of one document; it is a
copy if an equal window starts earlier in the corpus. Sending every window through a shuffle would
cost many times the text, so windows meet by anchors: the ``anchor`` units with the least hash
among those of a window. Equal windows have the same anchor at the same place.

1. Anchors that occur once are dropped. The rest carry a hash of their context, which is all the
   windows around them. Where a context occurs again, every window in it is a copy.
2. An anchor with several contexts stands at the edge of a copied passage. Only there, and only for the
   first place of each context, are windows compared one by one. Every window around an anchor holds
   one of two strings of half its length; where neither occurs again, no window does. The text
   around strings that do occur again is grouped by string, and each task compares the windows in its groups.
3. A string with very many places would overfill its task. Its windows are compared by an aggregate
   over all tasks instead.

All other comparisons are aggregates that combine before the shuffle, or joins that Spark can split, so
a passage that a third of all documents hold does not meet in one task. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import row_slices
from cohortkit.workspace import new_run_folder

STEP = 1 << 19

#: Most places of one string whose surroundings a single task compares.
MOST_PLACES = 5000

#: Tasks over which the rows of a very frequent key are dealt when they are joined.
SPREAD = 64
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))))


class Hashes:
    """Hashes of any runs of units, from running sums of the units' values times powers of a base."""

    def __init__(self, units: np.ndarray):
        values = _BYTE_VALUES[units] if units.dtype == np.uint8 else units
        size = 1 << len(units).bit_length()
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, size)[: len(units)])))
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)

    def __call__(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` units at ``starts``; ``slice(None)`` means at all places."""
        if isinstance(starts, slice):
            n = len(self.sums) - length
            h = (self.sums[length:] - self.sums[:n]) * self.back[:n]
        else:
            h = (self.sums[starts + length] - self.sums[starts]) * self.back[starts]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xC2B2AE3D27D4EB4F)
        return h ^ (h >> np.uint64(29))


def hashes_at(units: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` units at sorted ``starts``, a stretch of the text at a time."""
    out = np.empty(len(starts), np.uint64)
    for low in range(0, len(units), STEP):
        a, b = np.searchsorted(starts, (low, low + STEP))
        if a < b:
            out[a:b] = Hashes(units[low : low + STEP + length])(starts[a:b] - low, length)
    return out


def _extremes(values: np.ndarray, length: int, pick: Callable) -> np.ndarray:
    size = 1 << (length.bit_length() - 1)
    reach = 1
    while reach < size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (length - size)], values[length - size :])


@dataclass(frozen=True)
class Copies:
    """Search for copied windows of ``length`` units, found by anchors of ``anchor`` units."""

    units: Callable[[bytes], np.ndarray]
    length: int
    anchor: int

    @property
    def slack(self) -> int:
        return self.length - self.anchor

    def anchors(self, units: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places, anchor hashes and context hashes in texts that stand one after another.

        ``ends`` gives the end of its text for every unit.
        """
        for start in range(0, len(units), STEP):
            low, high = max(0, start - 2 * self.length), min(len(units), start + STEP + 2 * self.length)
            if high - low < self.length:
                continue
            part, end = units[low:high], ends[low:high] - low
            hash_of = Hashes(part)
            hashes, windows = hash_of(slice(None), self.anchor), len(part) - self.length + 1
            inside = np.arange(windows) + self.length <= end[:windows]
            least = np.where(inside, _extremes(hashes, self.slack + 1, np.minimum), np.uint64(0))
            edge = np.zeros(self.slack, np.uint64)
            chosen = _extremes(np.concatenate((edge, least, edge)), self.slack + 1, np.maximum) == hashes
            at = np.flatnonzero(chosen & (hashes > 0))
            at = at[(at + low >= start) & (at + low < start + STEP)]
            first, last = self.reach(at + low, ends[at + low], units=ends)
            around = hash_of(first - low, self.length) * np.uint64(_BASE) + hash_of(last - low, self.length)
            context = around * np.uint64(_BASE) + ((at + low - first) * self.length + last - first).astype(np.uint64)
            yield at + low, hashes[at], context

    def reach(self, at: np.ndarray, end: np.ndarray, units: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the windows that contain the anchors at ``at`` and stay in their text."""
        first, last = np.maximum(0, at - self.slack), np.minimum(at, end - self.length)
        if units is not None:
            # Texts follow each other: where the window would start in an earlier text, move to its own.
            other = units[first] != end
            if other.any():
                first[other] = np.searchsorted(units, end[other], side="left")
        return first, last

    @property
    def half(self) -> int:
        """Length of the strings of which every window around an anchor holds one."""
        return self.anchor + self.slack // 2

    def covered(self, n: int, copies: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Mask of the units of a text of ``n`` that copied contexts, or windows that start in ``ranges``, cover."""
        first, last = self.reach(copies, np.full(len(copies), n))
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, np.concatenate((first, ranges[:, 0])), 1)
        np.add.at(change, np.concatenate((last, ranges[:, 1])) + self.length, -1)
        return np.cumsum(change[:-1]) > 0

    def halves(self, units: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the half-length strings that start or end with the anchors at ``at``."""
        starts = np.unique(np.concatenate((at, at - self.slack // 2)))
        starts = starts[(starts >= 0) & (starts + self.half <= len(units))]
        return starts, hashes_at(units, starts, self.half)

    def windows(self, units: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows that hold a half-length string at ``at``, each once."""
        first, last = np.maximum(0, at + self.half - self.length), np.minimum(at, len(units) - self.length)
        counts = np.maximum(0, last - first + 1)
        starts = np.unique(np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
        return starts, hashes_at(units, starts, self.length)

    def surroundings(self, units: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The units of all windows that hold a half-length string at ``at``."""
        return [units[max(0, x + self.half - self.length) : x + self.length].tobytes() for x in at.tolist()]

    def copied_ranges(self, groups: np.ndarray, at: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows in ``around`` that an earlier row of the same group holds at the same distance from ``at``.

        Returns the row, first start and last start of every run of such windows.
        """
        units = np.frombuffer(b"".join(around), self.units(b"").dtype)
        sizes = np.array([len(x) for x in around]) // units.itemsize
        ends = np.cumsum(sizes)
        if len(units) < self.length:
            return (np.zeros(0, np.int64),) * 3
        hashes = Hashes(units)(slice(None), self.length)
        row = np.repeat(np.arange(len(at)), sizes)[: len(hashes)]
        place = np.flatnonzero(np.arange(len(hashes)) + self.length <= ends[row])
        row = row[place]
        start = np.maximum(0, at + self.half - self.length)[row] + place - (ends - sizes)[row]
        base = np.uint64(_BASE)
        keys = (hashes[place] * base + groups.view(np.uint64)[row]) * base + (at[row] - start).astype(np.uint64)
        copied = np.ones(len(keys), bool)
        copied[np.unique(keys, return_index=True)[1]] = False
        row, start = row[copied], start[copied]
        breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) != 1)) + 1
        first = np.concatenate((np.zeros(min(1, len(row)), np.int64), breaks))
        last = np.append(first[1:], len(row))[: len(first)] - 1
        return row[first], start[first], start[last]


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``column`` anew, so that rows of equal value stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
            values = rows.column(column).to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield rows.slice(0, cut)
            rest = [rows.slice(cut)]
    yield from rest


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _joined(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows``, which have ``doc_id`` and ``at``, with the ``facts`` of their ``keys``.

    ``facts`` must be saved and have one row per keys, with the number ``n`` of rows that hold them. Keys held by
    more than a thousandth of those rows, which are under a thousand keys, are dealt over ``SPREAD`` tasks.
    """
    key = F.xxhash64(*keys)
    total = facts.agg(F.sum("n")).first()[0] or 0
    frequent = key.isin([r[0] for r in facts.where(F.col("n") > total / 1000).select(key).collect()])
    dealt = rows.withColumn("part", F.when(frequent, F.pmod(F.xxhash64("doc_id", "at"), F.lit(SPREAD))).otherwise(0))
    parts = F.when(frequent, F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    return dealt.join(facts.drop("n").withColumn("part", F.explode(parts)), [*keys, "part"], how).drop("part")


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` compressed, as they go through two or three joins."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([squeeze(x or b"") for x in batch.column("text").to_pylist()], pa.binary())], ["doc_id", "text"])

    return texts.mapInArrow(pack, texts.schema)


def _unpacked(column: pa.Array) -> Iterator[bytes]:
    expand = zstandard.ZstdDecompressor().decompress
    return (expand(x.as_py()) for x in column)


def rows_of(ids: pa.Array, rows: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """A batch of ``columns``, each row with the ``doc_id`` of the row of ``ids`` it comes from."""
    return pa.RecordBatch.from_pydict({"doc_id": ids.take(pa.array(rows)), **columns})


def _same_as_before(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first equals the one before it."""
    fields = ids.flatten() if pa.types.is_struct(ids.type) else [ids]
    return np.logical_and.reduce([pc.equal(x[1:], x[:-1]).to_numpy(zero_copy_only=False) for x in fields])


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(x, np.int64) if x else np.zeros(0, np.int64) for x in column.to_pylist()]


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, where ``doc_id`` tells apart different texts under one id.

    Where any id has several texts, ``doc_id`` becomes a pair of the id and a ``version``: a hash of the
    text for such ids and 0 for others. Plain ids take less room in every later shuffle.
    """
    version = F.xxhash64("text")
    several = docs.where("doc_id is not null").groupBy("doc_id").agg((F.min(version) != F.max(version)).alias("several")).where("several")
    several = _written(several, "ids_with_several_texts")
    text = F.col("text").cast("binary").alias("text")
    if several.isEmpty():
        return docs.select("doc_id", text)
    version = F.when(F.col("several"), version).otherwise(F.lit(0).cast("long")).alias("version")
    rows = docs.select("doc_id", "text").join(several, "doc_id", "left")
    return rows.select(F.struct("doc_id", version).alias("doc_id"), text)


def without_copies(docs: DataFrame, search: Copies, describe: Callable[[bytes, np.ndarray], tuple], schema: str) -> DataFrame:
    """Apply ``describe(text, mask of copied units)`` to every document; returns doc_id and its ``schema``.

    ``docs`` needs ``doc_id`` and ``text``. Documents are ordered by doc_id. A null text is an empty
    one. Documents without an id stay whole and are compared with none; rows that repeat a document
    in full count as one and get equal results. Different texts under one doc_id are documents of
    their own, in an order that depends on the texts alone.
    """
    texts = _with_own_ids(docs)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    given_id = F.col("doc_id" if texts.schema["doc_id"].dataType == docs.schema["doc_id"].dataType else "doc_id.doc_id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 4 << 20):
            units = [search.units(x or b"") for x in batch.column("text").to_pylist()]
            sizes = np.array([len(x) for x in units])
            flat, ends = np.concatenate(units), np.repeat(np.cumsum(sizes), sizes)
            for at, anchor, context in search.anchors(flat, ends):
                row = np.searchsorted(np.cumsum(sizes), at, side="right")
                place = at - (np.cumsum(sizes) - sizes)[row]
                yield rows_of(batch.column("doc_id"), row, {"at": place.astype(np.int32), "anchor": anchor.view(np.int64), "context": context.view(np.int64)})

    found = texts.where(given_id.isNotNull()).mapInArrow(find, f"doc_id {id_type}, at int, anchor long, context long")
    again = _written(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor_counts")
    seen = _written(_joined(found, again, ["anchor"]), "repeated_anchors")
    place = F.struct("doc_id", "at")
    contexts = _written(seen.groupBy("anchor", "context").agg(F.min(place).alias("first"), F.count("*").alias("n")), "anchor_contexts")
    mixed = _written(contexts.groupBy("anchor").agg(F.sum("n").alias("n"), (F.count("*") > 1).alias("mixed")).where("mixed"), "mixed_anchors")
    marked = _joined(_joined(seen, contexts, ["anchor", "context"]), mixed, ["anchor"], "left").select("doc_id", "at", (place != F.col("first")).alias("copied"), "mixed")
    marks = _written(
        marked.where("copied or mixed").groupBy("doc_id").agg(F.collect_set(F.when(F.col("copied"), F.col("at"))).alias("copies"), F.collect_set(F.when(~F.col("copied"), F.col("at"))).alias("edges")),
        "copied_places",
    )

    packed = _packed(texts)

    def find_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, at) in enumerate(zip(_unpacked(batch.column("text")), _lists(batch.column("edges")), strict=True)):
                starts, hashes = search.halves(search.units(text), at)
                yield rows_of(batch.column("doc_id"), np.full(len(starts), i), {"at": starts.astype(np.int32), "hash": hashes.view(np.int64)})

    edges = marks.where(F.size("edges") > 0).select("doc_id", "edges")
    halves = _written(packed.join(edges, "doc_id").mapInArrow(find_halves, f"doc_id {id_type}, at int, hash long"), "edge_halves")
    shared = halves.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash", (F.col("n") > MOST_PLACES).cast("long").alias("hot"))
    shared_halves = halves.join(shared, "hash").groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("at", "hash", "hot"))).alias("edges"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, flat) in enumerate(zip(_unpacked(batch.column("text")), _lists(batch.column("edges")), strict=True)):
                units, (at, groups, hot) = search.units(text), flat.reshape(-1, 3).T
                starts, hashes = search.windows(units, at[hot == 1])
                around = search.surroundings(units, at[hot == 0])
                places, keys = np.concatenate((at[hot == 0], starts)), np.concatenate((groups[hot == 0], hashes.view(np.int64)))
                texts = pa.array(around + [None] * len(starts), pa.binary())
                yield rows_of(batch.column("doc_id"), np.full(len(places), i), {"at": places.astype(np.int32), "hash": keys, "around": texts})

    around = _written(packed.join(shared_halves, "doc_id").mapInArrow(surround, f"doc_id {id_type}, at int, hash long, around binary"), "edge_surroundings")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, "hash"):
            ids, at, groups = batch.column("doc_id"), batch.column("at").to_numpy().astype(np.int64), batch.column("hash").to_numpy()
            repeated = np.append(False, (np.diff(at) == 0) & (np.diff(groups) == 0) & _same_as_before(ids))
            once = np.flatnonzero(~repeated)
            row, first, last = search.copied_ranges(groups[once], at[once], batch.column("around").take(pa.array(once)).to_pylist())
            yield rows_of(ids, once[row], {"first": first.astype(np.int32), "last": last.astype(np.int32)})

    in_groups = around.where("around is not null").repartition("hash").sortWithinPartitions("hash", "doc_id", "at")
    windows = around.where("around is null")
    earliest = windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(earliest, "hash").where(place != F.col("first")).select("doc_id", F.col("at").alias("first"), F.col("at").alias("last"))
    ranges = in_groups.mapInArrow(compare, f"doc_id {id_type}, first int, last int").union(single)
    starts = ranges.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("starts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for whole, copies, single in zip(_unpacked(batch.column("text")), _lists(batch.column("copies")), _lists(batch.column("starts")), strict=True):
                n = len(search.units(whole)) if len(copies) + len(single) else 0
                rows.append(describe(whole, search.covered(n, copies, single.reshape(-1, 2)) if n else None))
            columns = [pa.array(x) for x in zip(*rows, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    names = [x.split()[0] for x in schema.split(", ")]
    all_marks = marks.select("doc_id", "copies").join(starts, "doc_id", "full")
    return packed.join(all_marks, "doc_id", "left").select("doc_id", "text", "copies", "starts").mapInArrow(finish, f"doc_id {id_type}, {schema}").select(given_id.alias("doc_id"), *names)
