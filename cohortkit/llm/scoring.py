"""Scoring texts by a language model learned from the corpus.

The model predicts each word, and the end of the text, from the two words before it. It counts every word,
pair and triple of the training documents, however rare, so it grows with the corpus and no machine
holds all of it:

1. Texts are packed in slices. Each slice sends the distinct n-grams it holds, with its own counts, to
   parts of the model by their hash.
2. Each part adds up the counts and answers every slice that asked.
3. Each slice meets its answers and scores its texts.

A probability is the n-gram's count plus a prior weight times the probability after one word less, as a
share of the context's count plus that weight. N-grams are told apart by ``KEY_BITS`` bits of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import row_slices, saved

#: How many occurrences the next lower order counts for, in the probabilities of pairs and of triples.
PAIR_PRIOR, TRIPLE_PRIOR = 3000.0, 10.0
END = 1
KEY_BITS = 50

#: Text in a slice, and text for each part of the model.
SLICE_BYTES = 8 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def with_ends(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts, one after another, each between two ``END``; and where texts start."""
    sizes = lengths + 2
    starts = np.cumsum(sizes) - sizes
    out = np.full(sizes.sum(), END, np.uint64)
    out[np.arange(len(words)) + 2 * np.repeat(np.arange(len(lengths)), lengths) + 1] = words
    return out, starts


def _keys(values: np.ndarray, is_word: bool) -> np.ndarray:
    """Keys of ``KEY_BITS`` bits; those of words are odd, those of longer n-grams even."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _BASE
    return (mixed >> np.uint64(65 - KEY_BITS)) << np.uint64(1) | np.uint64(is_word)


def gram_keys(texts: list[bytes | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the words, pairs and triples that end at each place; the texts' starts and lengths.

    Places are those of :func:`with_ends`. No n-gram ends at a start, and no triple just after it.
    """
    split = [(x or b"").lower().split() for x in texts]
    lengths = np.array([len(t) for t in split], np.int64)
    words, starts = with_ends(word_hashes([w for t in split for w in t]), lengths)
    pairs = np.append(np.uint64(0), words[:-1] * _BASE + words[1:])
    triples = np.append(np.uint64(0), (pairs[:-1] ^ (pairs[:-1] >> np.uint64(31))) * _BASE + words[1:])
    return [_keys(words, True), _keys(pairs, False), _keys(triples, False)], starts, lengths


def _distinct(keys: list[np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all n-grams and how often each occurs."""
    ends = np.ones(len(keys[0]), bool)
    ends[starts] = False
    triples = ends.copy()
    triples[starts + 1] = False
    flat = np.sort(np.concatenate((keys[0][ends], keys[1][ends], keys[2][triples])))
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    return flat[first], np.diff(np.append(first, len(flat)))


def _planes(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second bytes and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed(texts: DataFrame) -> DataFrame:
    """Rows in compressed slices, each of documents that are all ``held_out`` or all not."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for held_out in (False, True):
                for part in row_slices(iter([batch.filter(pc.equal(batch.column("held_out"), held_out))]), "text", SLICE_BYTES):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                        out.write_batch(part)
                    size = part.column("text").nbytes
                    yield pa.RecordBatch.from_pydict({"slice": [number], "held_out": [held_out], "size": [size], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                    number += 1

    return saved(texts.mapInArrow(pack, "slice long, held_out boolean, size long, rows binary"))


def _unpacked(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def gram_counts(packed: DataFrame) -> DataFrame:
    """Training counts of the n-grams of each slice, in the order of their keys: ``slice, part, counts``.

    ``words`` and ``tokens`` add up to the distinct and all words of the training documents, ends included.
    """
    size = packed.agg(F.sum("size")).first()[0] or 0
    bits = (size // SLICE_BYTES).bit_length()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, held_out, rows in zip(batch.column("slice"), batch.column("held_out"), batch.column("rows"), strict=True):
                keys, starts, _ = gram_keys(_unpacked(rows).column("text").to_pylist())
                keys, counts = _distinct(keys, starts)
                counts = (counts * (not held_out.as_py())).astype(np.int32)
                cuts = np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(KEY_BITS - bits)), len(keys))
                parts = np.flatnonzero(np.diff(cuts))
                sent = [(_planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b])) for a, b in zip(cuts[parts], cuts[parts + 1], strict=True)]
                columns = {"part": parts, "slice": np.full(len(parts), number.as_py()), "keys": pa.array([k for k, _ in sent], pa.binary()), "counts": pa.array([c for _, c in sent], pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_from_planes(x.as_py(), np.uint64), dtype=np.uint64) for x in asked.column("keys")]
        ends = np.cumsum([len(k) for k in keys])
        keys, counts = np.concatenate(keys), np.concatenate([_from_planes(x.as_py(), np.int32) for x in asked.column("counts")])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.append(True, keys[1:] != keys[:-1])
        total = np.add.reduceat(counts[order], np.flatnonzero(first), dtype=np.int64)
        answers = np.empty(len(keys), np.int64)
        answers[order] = total[np.cumsum(first) - 1]
        words = total[(keys[first] & np.uint64(1)) == 1]
        once = np.arange(len(ends)) == 0
        back = pa.array([_planes(x) for x in np.split(answers, ends[:-1])], pa.binary())
        return pa.table({"slice": asked.column("slice"), "part": asked.column("part"), "counts": back, "words": once * np.count_nonzero(words), "tokens": once * words.sum()})

    asked = packed.mapInArrow(ask, "part long, slice long, keys binary, counts binary")
    return saved(asked.groupBy("part").applyInArrow(add_up, "slice long, part long, counts binary, words long, tokens long"))


def language_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``docs`` needs ``doc_id`` and ``text``; documents for which ``learn`` is true are learned from,
    the others are ``held_out``. Words are runs of anything but white space, A-Z in lower case, and
    every text has one end token. ``base_score`` sums the log10 of each token's share with one added
    to every count; ``score`` is the model's log10 probability of the text. A null text is an empty
    one; repeated rows are scored each; with nothing to learn from, all counts are zero.
    """
    learned = F.coalesce(learn, F.lit(False))
    packed = _packed(docs.select("doc_id", (~learned).alias("held_out"), F.col("text").cast("binary").alias("text")))
    answers = gram_counts(packed)
    found = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    tokens, whole = found["tokens"], float(found["tokens"] + found["words"] + 1)

    def score(packs: pa.Table, answered: pa.Table) -> pa.Table:
        rows = _unpacked(packs.column("rows")[0])
        keys, starts, lengths = gram_keys(rows.column("text").to_pylist())
        known, _ = _distinct(keys, starts)
        counts = np.concatenate([_from_planes(x.as_py(), np.int64) for x in answered.sort_by("part").column("counts")])
        word, pair, triple = (counts[np.minimum(np.searchsorted(known, k), len(known) - 1)] for k in keys)
        base = (word + 1) / whole
        chance = (pair[1:] + PAIR_PRIOR * base[1:]) / (word[:-1] + PAIR_PRIOR)
        longer = (triple[1:] + TRIPLE_PRIOR * chance) / (pair[:-1] + TRIPLE_PRIOR)
        longer[starts] = chance[starts]
        logs = np.append(0, np.log10(longer))
        base, seen = np.log10(base), (word > 0).astype(np.int64)
        for x in (logs, base, seen):
            x[starts] = 0
        columns = {
            "doc_id": rows.column("doc_id"),
            "held_out": rows.column("held_out"),
            "n_tokens": lengths + 1,
            "n_known": np.add.reduceat(seen, starts),
            "train_tokens": np.full(len(starts), tokens),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(logs, starts),
        }
        return pa.table(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return packed.select("slice", "rows").groupBy("slice").cogroup(answers.select("slice", "part", "counts").groupBy("slice")).applyInArrow(score, schema)
