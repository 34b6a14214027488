"""Finding and collapsing words that repeat periodically, such as a line pasted many times over.

A run is a stretch of words in which every word equals the one ``period`` words later, and which no
neighbouring word extends. Every run contains a root: a Lyndon word (smaller than all its own suffixes)
as long as the period. The longest Lyndon word at each place, under an alphabet and its reverse, so
gives all candidates. Each is extended in both directions by asking how far two places of the text
agree: suffix trees of the text and of its reversal answer this in constant time.

The trees are built by a Python loop. To spare it most of the text, only stretches in which every few
words occur again close by go into them; no run has any others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import row_slices

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words compared to find out where runs may be.
SEEN = 5

RUNS = "array<struct<start: long, length: long, period: long>>"


class SuffixTree:
    """Suffix tree of ``text``, a list of small integers whose last one occurs nowhere else.

    Built by Ukkonen's algorithm. :meth:`tour` visits its leaves in the order of an alphabet.
    """

    def __init__(self, text: list[int]):
        self.size = size = max(text) + 1
        self.text, n = text, len(text)
        begin, end, link, child = [0], [0], [0], {}
        node = edge = length = left = 0
        for i, c in enumerate(text):
            left += 1
            last = 0
            while left:
                if not length:
                    edge = i
                key = node * size + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(i)
                    end.append(n)
                    link.append(0)
                    if last:
                        link[last] = node
                        last = 0
                else:
                    at = begin[below]
                    span = end[below] - at
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[at + length] == c:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    fork = len(begin)
                    child[key] = fork
                    child[fork * size + c] = fork + 1
                    child[fork * size + text[at + length]] = below
                    begin[below] = at + length
                    begin += at, i
                    end += at + length, n
                    link += 0, 0
                    if last:
                        link[last] = fork
                    last = fork
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        self.begin, self.end = begin, end
        self.keys = np.fromiter(child.keys(), np.int64, len(child))
        self.below = np.fromiter(child.values(), np.int64, len(child))

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of every suffix when symbols compare by ``order``, and the depths met between leaves.

        An Euler tour of the tree; of the nodes between two leaves it keeps the depth of the least
        deep one, their lowest common ancestor.
        """
        parent, symbol = np.divmod(self.keys, self.size)
        ranked = np.lexsort((-order[symbol], parent))
        below = self.below[ranked].tolist()
        first = np.searchsorted(parent[ranked], np.arange(len(self.begin) + 1)).tolist()
        begin, end, n = self.begin, self.end, len(self.text)
        depth, above = [0] * len(begin), [0] * len(begin)
        leaves, between, fresh = [], [], True
        stack = below[: first[1]]
        while stack:
            node = stack.pop()
            up = depth[above[node]]
            if fresh:
                between.append(up)
                fresh = False
            a, b = first[node], first[node + 1]
            if a == b:
                leaves.append(begin[node] - up)
                fresh = True
            else:
                depth[node] = up + end[node] - begin[node]
                kids = below[a:b]
                for kid in kids:
                    above[kid] = node
                stack += kids
        rank = np.empty(n, np.int64)
        rank[leaves] = np.arange(n)
        return rank, np.array(between[1:], np.int32)


class Agreement:
    """How many symbols two places of a text have in common from there on, in constant time."""

    def __init__(self, rank: np.ndarray, between: np.ndarray):
        self.rank, self.least = rank, [between]
        step = 1
        while 2 * step <= len(between):
            row = self.least[-1]
            self.least.append(np.minimum(row[:-step], row[step:]))
            step *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.sort((self.rank[a], self.rank[b]), axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every place the next one of lower rank: the end of the longest Lyndon word that starts there."""
    values, out, stack = rank.tolist(), [len(rank)] * len(rank), []
    for i, r in enumerate(values):
        while stack and values[stack[-1]] > r:
            out[stack.pop()] = i
        stack.append(i)
    return np.array(out)


def runs_of(words: np.ndarray, breaks: int = 0) -> np.ndarray:
    """All runs ``(start, length, period)`` with two or more periods, by start, then period.

    ``words`` are numbered from 0 without gaps. The first ``breaks`` numbers stand for breaks, each in
    one place only, that no run crosses.
    """
    n = len(words)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    text = (words + 1).tolist()
    symbols = int(words.max()) + 2
    up = np.arange(symbols)
    down = np.concatenate((up[: breaks + 1], up[: breaks : -1]))
    ahead_tree = SuffixTree([*text, 0])
    rank, between = ahead_tree.tour(up)
    ahead = Agreement(rank, between)
    back = Agreement(*SuffixTree([*text[::-1], 0]).tour(up))
    place = np.arange(n)
    found = []
    for order in (rank, ahead_tree.tour(down)[0]):
        root_end = _next_smaller(order)[:n]
        inside = (root_end < n) & (words >= breaks)
        a, b = place[inside], root_end[inside]
        after = ahead(a, b)
        before = np.zeros(len(a), np.int64)
        both = a > 0
        before[both] = back(n - a[both], n - b[both])
        period = b - a
        length = period + after + before
        full = length >= 2 * period
        found.append(np.stack((a - before, length, period), 1)[full])
    return np.unique(np.concatenate(found), axis=0)


def _in_possible_runs(words: np.ndarray, text: np.ndarray, periods: int) -> np.ndarray:
    """Mask of the places where a run may hold ``SEEN`` words, in texts that stand one after another.

    In a run of at least ``periods`` periods, these words occur again within one period. So
    their distance to the next equal ones is at most that share of a stretch of such places. Sequences are
    compared by hash: a few more places may be marked, but none is missed.
    """
    m = len(words) - SEEN + 1
    if m < 2:
        return np.zeros(max(m, 0), bool)
    keys = text[:m].astype(np.uint64)
    for i in range(SEEN):
        keys = keys * _BASE + words[i : i + m].astype(np.uint64)
        keys ^= keys >> np.uint64(32)
    order = np.argsort(keys, kind="stable")
    gap = np.where(np.diff(keys[order]) == 0, np.diff(order), m)
    nearest = np.full(m, m)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    marked = (nearest < m) & (text[:m] == text[SEEN - 1 :])
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.view(np.int8), [0]))))
        first, last = edges[::2], edges[1::2]
        longest = np.repeat((last - first + SEEN - 1) // periods, last - first)
        far = nearest[marked] > longest
        if not far.any():
            return marked
        marked[np.flatnonzero(marked)[far]] = False


def long_runs(words: np.ndarray, marked: np.ndarray, least: int, periods: int) -> np.ndarray:
    """Runs of at least ``least`` words and ``periods`` periods in one text, of which only marked places count."""
    near = np.zeros(len(words), bool)
    for i in range(SEEN):
        near[i : i + len(marked)] |= marked
    at = np.flatnonzero(near)
    if len(at) < least:
        return np.zeros((0, 3), np.int64)
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    symbols = np.unique(words[at], return_inverse=True)[1] + len(gaps)
    runs = runs_of(np.insert(symbols, gaps, np.arange(len(gaps))), len(gaps))
    runs = runs[runs[:, 1] >= np.maximum(least, periods * runs[:, 2])]
    runs[:, 0] = np.insert(at, gaps, -1)[runs[:, 0]]
    return runs


def collapse_runs(docs: DataFrame, least: int = 6, periods: int = 4) -> DataFrame:
    """Find all runs in ``text`` and keep the first period of each: ``doc_id, n_words, runs, collapsed``.

    A run counts if it has at least ``least`` (6 or more) words and ``periods`` (4 or more) periods;
    ``runs`` lists them by start, then period, words numbered from 0. ``collapsed`` holds the words
    left, joined by one space. One row per row of ``docs``, repeated rows and ids included; other columns
    are not read. A null or empty text has no words, no runs and an empty ``collapsed``.
    """
    if least <= SEEN or periods < 4:
        raise ValueError("a run needs at least 6 words and 4 periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 4 << 20):
            texts = [(x or b"").split() for x in batch.column("text").to_pylist()]
            sizes = np.array([len(x) for x in texts])
            number = defaultdict(count().__next__)
            words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            possible = _in_possible_runs(words, np.repeat(np.arange(len(texts)), sizes), periods)
            runs, collapsed, start = [], [], 0
            for text in texts:
                end, found = start + len(text), []
                marked = possible[start : max(start, end - SEEN + 1)]
                if marked.any():
                    found = long_runs(words[start:end], marked, least, periods).tolist()
                for a, length, period in reversed(found):
                    text[a + period : a + length] = [None] * (length - period)
                collapsed.append(b" ".join([w for w in text if w is not None] if found else text))
                runs.append([{"start": a, "length": b, "period": c} for a, b, c in found])
                start = end
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, _ARROW_RUNS), pa.array(collapsed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(find, f"doc_id {id_type}, n_words long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


_ARROW_RUNS = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
