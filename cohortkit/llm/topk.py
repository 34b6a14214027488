"""Exact top-k search by inner product, reading sorted lists without random access.

Every component is a list of the candidates sorted by value. The lists are read side by side from
the end that suits the query's sign. A candidate's score is bounded by what has been read of it and
by where the lists stand for the rest. Once no outsider's upper bound reaches the k-th best lower
bound, only the few candidates left get their final scores.

Lists are kept per block of candidates and read in growing steps, so that a step's bounds for many
queries are a few matrix products. The best scores so far are carried from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that travel to the tasks at once, queries bounded together, and candidates of a block.
QUERY_BLOCK, QUERY_GROUP, CANDIDATE_BLOCK = 20_000, 512, 4096


class SortedLists:
    """The sorted lists of one block of candidates ``(ids, whole-number vectors)``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, order, axis=0)
        self.place = np.empty(order.shape, np.int32)
        np.put_along_axis(self.place, order, np.arange(len(ids), dtype=np.int32)[:, None], axis=0)

    def bounds(self, up: np.ndarray, down: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper scores of all candidates after ``depth`` entries of every list.

        ``up`` and ``down`` are the queries' positive and negative parts: positive ones read a list
        from its highest value, negative ones from its lowest.
        """
        n = len(self.ids)
        seen_high, seen_low = self.place >= n - depth, self.place < depth
        high, low = self.sorted[max(0, n - depth)], self.sorted[min(n, depth) - 1]
        best = up @ np.where(seen_high, self.vectors, high).T + down @ np.where(seen_low, self.vectors, low).T
        least = up @ np.where(seen_high, self.vectors, self.sorted[0]).T + down @ np.where(seen_low, self.vectors, self.sorted[-1]).T
        return least, best

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(query, candidate places, scores)`` of all that can be in a query's top k.

        ``floor`` holds the k-th best score that each query has found elsewhere.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        left, depth = np.arange(len(queries)), max(1, len(self.ids) // 4)
        while len(left):
            least, best = self.bounds(up[left], down[left], depth)
            own = self.ids[None, :] == query_ids[left, None]
            least[own], best[own] = -np.inf, -np.inf
            kth = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] >= k else np.full(len(left), -np.inf)
            able = (best >= np.maximum(kth, floor[left])[:, None]) & ~own
            whole = depth >= len(self.ids)
            done = (able.sum(1) <= 8 * k) | whole
            for row in np.flatnonzero(done):
                at = np.flatnonzero(able[row])
                yield left[row], at, self.vectors[at] @ queries[left[row]]
            left, depth = left[~done], min(len(self.ids), depth * 2)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of every query among all other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` and ``embedding``. Components become ``floor(scale * x)`` and the
    score is the exact inner product of those whole numbers; ties go to the smaller vec_id. Vectors
    that are null, or hold null or non-finite components, take no part, nor do rows without an id.
    A vector of another length scores as if padded with zeros. Repeated rows are rows of their own,
    but a row never matches its own id. Queries are sent to the candidates in blocks of bounded
    size, so more queries mean more passes, not larger tasks.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.where(sound).select("vec_id", whole.alias("v"))
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    asked = rows.where(is_query)
    blocks = asked.count() // QUERY_BLOCK + 1
    found = None
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).distinct().toArrow()
        hits = _matches(rows, block, size, k)
        found = hits if found is None else found.union(hits)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _dense(batch: pa.RecordBatch | pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(batch.column("vec_id").to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch.column("vec_id").to_numpy())
    lists = batch.column("v")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy()) if len(ids) else np.zeros(0, int)
    out = np.zeros((len(ids), size))
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return ids, out


def _matches(rows: DataFrame, asked: pa.Table, size: int, k: int) -> DataFrame:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, asked.schema) as out:
        out.write_table(asked)
    sent = rows.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = _dense(pa.ipc.open_stream(sent.value).read_all(), size)
        kept: list[np.ndarray] = [np.zeros((0, 2), np.int64)] * len(query_ids)
        floor = np.full(len(query_ids), -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows if len(query_ids) else 0, CANDIDATE_BLOCK):
                lists = SortedLists(*_dense(batch.slice(start, CANDIDATE_BLOCK), size))
                for first in range(0, len(query_ids), QUERY_GROUP):
                    group = slice(first, first + QUERY_GROUP)
                    for q, at, scores in lists.search(query_ids[group], queries[group], floor[group], k):
                        both = np.concatenate((kept[first + q], np.column_stack((lists.ids[at], scores.astype(np.int64)))))
                        kept[first + q] = both = both[np.lexsort((both[:, 0], -both[:, 1]))[:k]]
                        if len(both) == k:
                            floor[first + q] = both[-1, 1]
        counts = [len(x) for x in kept]
        flat = np.concatenate([*kept, np.zeros((0, 2), np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, counts).astype(np.int64)), pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score long")
