"""A byte-level convolutional text classifier in numpy: trained on a bounded sample, applied in tasks.

The network reads bytes, each with a flag that says whether its word has just been repeated several
times. Filters slide over the whole text in overlapping chunks; the strongest response of each
filter anywhere in the text is kept and the responses are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 15
REPEATS = 3


def byte_codes(text: bytes) -> np.ndarray:
    """Bytes of a text as numbers, plus 256 where a word equals the ``REPEATS`` words before it."""
    raw = np.frombuffer(text, np.uint8)
    codes = raw.astype(np.int16)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    if len(starts) > REPEATS:
        value = (raw.astype(np.uint64) + np.uint64(1)) * ~gap
        place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))), axis=0) if starts[0] == 0 else None
        if place is None:
            value, codes_at = value[starts[0] :], starts[0]
            place = np.arange(len(value)) - np.repeat(starts - codes_at, np.diff(np.append(starts, len(raw))))
            starts = starts - codes_at
        else:
            codes_at = 0
        words = np.add.reduceat(value * _POWERS[place & 63], starts)
        same = np.concatenate(([False], words[1:] == words[:-1]))
        run = same.copy()
        for back in range(1, REPEATS):
            run[back:] &= same[:-back]
            run[:back] = False
        codes[codes_at:] += 256 * np.repeat(run, np.diff(np.append(starts, len(value)))).astype(np.int16)
    return codes


_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


@dataclass
class ByteConvNet:
    """Filters ``tables`` (width, 512, filters) over byte codes, and how their responses combine."""

    tables: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fresh(cls, filters: int = 8, width: int = 4, seed: int = 1) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.1, (width, 512, filters)).astype(np.float32), rng.normal(0, 0.5, filters), 0.0)

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter, and the codes under it (width, filters)."""
        width, _, filters = self.tables.shape
        codes = byte_codes(text or b"\0")
        codes = np.concatenate((codes, np.zeros(width - 1, np.int16)))
        best, where = np.full(filters, -np.inf), np.zeros(filters, np.int64)
        for start in range(0, len(codes) - width + 1, CHUNK):
            part = codes[start : start + CHUNK + width - 1]
            n = len(part) - width + 1
            response = self.tables[0][part[:n]]
            for j in range(1, width):
                response += self.tables[j][part[j : j + n]]
            at = response.argmax(0)
            top = response[at, np.arange(filters)]
            where = np.where(top > best, at + start, where)
            best = np.maximum(best, top)
        return best, codes[where + np.arange(width)[:, None]]

    def probability(self, text: bytes | None) -> float:
        best, _ = self.strongest(text or b"")
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights @ np.tanh(best), -30, 30))))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, seed: int = 2) -> ByteConvNet:
        """Gradient descent with per-parameter rates; only the filters' strongest windows learn."""
        rng = np.random.default_rng(seed)
        seen_t, seen_w, seen_b = np.full(self.tables.shape, 1e-2, np.float32), np.full(len(self.weights), 1e-2), 1e-2
        width, lanes = np.arange(len(self.tables))[:, None], np.arange(len(self.weights))
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                best, codes = self.strongest(texts[i])
                active = np.tanh(best)
                error = 1 / (1 + np.exp(-np.clip(self.bias + self.weights @ active, -30, 30))) - labels[i]
                grad_w, grad_t = error * active, error * self.weights * (1 - active**2)
                seen_w += grad_w**2
                seen_b += error**2
                seen_t[width, codes, lanes] += grad_t**2
                self.tables[width, codes, lanes] -= rate * grad_t / np.sqrt(seen_t[width, codes, lanes])
                self.weights -= rate * grad_w / np.sqrt(seen_w)
                self.bias -= rate * error / seen_b**0.5
        return self


def train_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, most_docs: int = 3000, most_bytes: int = 1 << 15) -> ByteConvNet:
    """Fit the classifier on labelled documents: 1 in ``labels.quality`` is good, 0 is bad.

    The sample is bounded by ``most_docs`` rows of at most ``most_bytes`` bytes each, taken by a
    hash of the doc_id, so reruns learn the same. ``learn`` limits which documents may be learned
    from. Null labels and null texts are left out; with no labelled rows every text scores 0.5.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    text = F.col("text").cast("binary").alias("text")
    pool = docs.where(F.col("text").isNotNull() & (F.octet_length("text") <= most_bytes) & (F.lit(True) if learn is None else learn))
    ids = pool.select("doc_id").join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    rows = pool.select("doc_id", text).join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    net = ByteConvNet.fresh()
    if not rows:
        net.weights[:] = 0
        return net
    return net.fit([bytes(r["text"]) for r in rows], np.array([r["quality"] for r in rows]))


def quality_score(text: Column, net: ByteConvNet) -> Column:
    """Probability that a text is of good quality; null and empty texts have one as well."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([net.probability(x) for x in batch], dtype="float64")

    return score(text.cast("binary"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier finds bad (probability below one half)."""
    return docs.where(quality_score(F.col("text"), train_quality(docs, labels)) >= 0.5)
