"""Finding benchmark items that leaked into documents, also with small edits.

An item that occurs with at most k edits, cut into k + 1 pieces, leaves one piece unharmed. All
pieces are searched at once as exact strings; where one is found, Myers' bit-parallel algorithm
measures the edit distance between the item and the text around the piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items are matched in blocks of about so many bytes, each a pass over the documents.
BLOCK_BYTES = 4 << 20

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain(text: bytes | None) -> str:
    """Lower case, one space for every run of ASCII punctuation and white space, a character per byte."""
    return b" ".join((text or b"").translate(_PLAIN).split()).decode("latin-1")


def least_edits(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers, bits of one number)."""
    high, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    plus, minus, now = full, 0, len(item)
    best = now
    for c in text:
        eq = where.get(c, 0)
        vertical = eq | minus
        across = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (full & ~(across | plus)), plus & across
        now += bool(up & high) - bool(down & high)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(vertical | up)) & full, up & vertical & full
        best = min(best, now)
    return best


class LeakFinder:
    """Searches texts for one block of items ``(item_id, plain text)``.

    An item between two spaces must stand in the text as it is, as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items, self.pieces = items, ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int, int]]] = {}
        for n, (_, item) in enumerate(items):
            edits = 0 if item[0] == " " else int(len(item) * edit_share)
            cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places.setdefault(item[a:b], []).append((n, b, edits))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def leaks(self, text: bytes | None) -> list[tuple[int, int]]:
        """``(item_id, edits)`` of every item in the text, by item."""
        if not self.items:
            return []
        plain_text, best, tried = f" {plain(text)} ", {}, set()
        for last, found in self.pieces.iter(plain_text):
            for n, piece_end, edits in found:
                start = last + 1 - piece_end
                if (n, start) not in tried:
                    tried.add((n, start))
                    item = self.items[n][1]
                    around = plain_text[max(0, start - edits) : start + len(item) + edits]
                    distance = 0 if plain_text.startswith(item, max(0, start)) else least_edits(item, around)
                    if distance <= edits:
                        best[n] = min(distance, best.get(n, distance))
        return sorted((self.items[n][0], d) for n, d in best.items())


def item_blocks(benchmark: DataFrame, exact_below: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in plain form, in blocks of bounded size; equal rows once.

    Items of fewer than ``exact_below`` characters stand between spaces, so that they match whole words only.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for b in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        items = [(r["item_id"], plain(bytes(r["text"]))) for r in block]
        yield sorted((i, x if len(x) >= exact_below else f" {x} ") for i, x in items if x)


def leaked_items(text: Column, items: list[tuple[int, str]], edit_share: float) -> Column:
    """Array of ``(item_id, edits)``: the items of one block that a text contains."""

    @F.pandas_udf("array<struct<item_id: long, edits: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(items, edit_share)
        for batch in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in finder.leaks(x)] for x in batch], dtype="object")

    return find(text.cast("binary"))


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, exact_below: int = 24) -> DataFrame:
    """One row ``doc_id, item_id, edits`` per document and benchmark item that it contains.

    Case, punctuation and white space are ignored. An item counts as contained if some part of the
    text is within ``edit_share`` edits per character of it; ``edits`` is the number found. Items
    shorter than ``exact_below`` plain characters must occur unchanged, as whole words. Null or empty texts
    contain nothing and null or empty items are contained nowhere; repeated documents each give their rows; repeated items count once.
    """
    found = None
    for items in item_blocks(benchmark, exact_below):
        hits = docs.select("doc_id", F.explode(leaked_items(F.col("text"), items, edit_share)).alias("hit")).select("doc_id", "hit.item_id", "hit.edits")
        found = hits if found is None else found.union(hits)
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, exact_below: int = 24) -> DataFrame:
    """``docs`` without those that contain a benchmark item (see :func:`contaminated`)."""
    for items in item_blocks(benchmark, exact_below):
        docs = docs.where(F.size(leaked_items(F.col("text"), items, edit_share)) == 0)
    return docs
