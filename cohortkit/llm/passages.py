"""Substring deduplication: remove words and bytes that repeat earlier text, keep the first copy."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from cohortkit.llm.repeats import Copies, without_copies


def word_units(text: bytes) -> np.ndarray:
    """A 64-bit hash for every word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def byte_units(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _kept_words(text: bytes, copied: np.ndarray | None) -> tuple:
    words = text.split()
    kept = words if copied is None else [w for w, c in zip(words, copied.tolist(), strict=True) if not c]
    return len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest()


def _kept_bytes(text: bytes, copied: np.ndarray | None) -> tuple:
    if copied is None:
        return len(text), 0, 0, sha256(text).hexdigest()
    kept = byte_units(text)[~copied].tobytes()
    spans = int(copied[:1].sum() + (copied[1:] & ~copied[:-1]).sum())
    return len(text), len(text) - len(kept), spans, sha256(kept).hexdigest()


def without_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """What is left of each text without words of earlier passages: ``doc_id, n_words, n_removed, kept_sha256``.

    A null or empty text has no words. Documents without a doc_id stay whole. Rows that repeat a document in
    full count as one and get equal results; different texts under one doc_id are compared like any others.
    """
    search = Copies(word_units, window, max(1, window // 4))
    return without_copies(docs, search, _kept_words, "n_words long, n_removed long, kept_sha256 string")


def without_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """What is left of each text without bytes of earlier strings: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    A null or empty text has no bytes. Documents without a doc_id stay whole. Rows that repeat a document in
    full count as one and get equal results; different texts under one doc_id are compared like any others.
    """
    search = Copies(byte_units, window, max(1, window // 4))
    return without_copies(docs, search, _kept_bytes, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
