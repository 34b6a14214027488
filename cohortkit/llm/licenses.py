"""Finding license texts and notices by templates that say which wording may be absent or replaced.

A template is license wording with markup: text between ``<<beginOptional>>`` and ``<<endOptional>>`` may be
absent, and ``<<var;name="...";original="...";match="...">>`` stands for one to twelve words of which each
fits the pattern ``match``. All templates are compiled into one automaton over words. It accepts a passage
only if all other words stand there exactly, whatever their case and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import row_slices

#: Bytes of words as they are, capital letters as small ones, all others as blanks.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)

#: Most words that a replaceable region stands for.
MOST_REPLACED = 12

TEMPLATES = Path(__file__).with_name("license_templates.txt")


def words_of(text: bytes) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, letters A-Z in lower case."""
    return text.translate(_WORDS).split()


def read_templates(text: str) -> list[tuple[str, str]]:
    """``(label, template)`` for every template of ``text``, which follows a line ``= label``."""
    parts = re.split(r"^= (.+)$", text, flags=re.MULTILINE)
    return list(zip(parts[1::2], parts[2::2], strict=True))


class Automaton:
    """Accepts the passages that one of several labelled templates describes."""

    def __init__(self) -> None:
        self.exact: list[dict[bytes, int]] = []
        self.fitting: list[tuple[re.Pattern, int] | None] = []
        self.skips: list[list[int]] = []
        self.accepts: dict[int, str] = {}
        self.starts: set[int] = set()

    def _state(self) -> int:
        self.exact.append({})
        self.fitting.append(None)
        self.skips.append([])
        return len(self.exact) - 1

    def add(self, label: str, template: str) -> None:
        """Compile ``template``; its passages get ``label``."""
        first = at = self._state()
        open_regions = []
        for i, part in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                for word in words_of(part.encode()):
                    after = self._state()
                    self.exact[at][word] = after
                    at = after
            elif part == "beginOptional":
                open_regions.append(at)
            elif part == "endOptional":
                after = self._state()
                self.skips[at].append(after)
                self.skips[open_regions.pop()].append(after)
                at = after
            elif part.startswith("var;"):
                pattern = re.compile(re.search(r'match="(.*?)"', part)[1].encode())
                end = self._state()
                for _ in range(MOST_REPLACED):
                    begin, at = self._through(at)
                    self.fitting[begin] = (pattern, at)
                    self.skips[at].append(end)
                at = end
            else:
                raise ValueError(f"unknown markup <<{part}>>")
        if open_regions:
            raise ValueError(f"an optional region of {label} has no end")
        if at in self._reached({first}):
            raise ValueError(f"a template of {label} has no mandatory wording")
        self.accepts[at] = label
        self.starts |= self._reached({first})

    def _through(self, at: int) -> tuple[int, int]:
        """A fresh state that ``at`` leads to without a word, and the one after its word."""
        begin, after = self._state(), self._state()
        self.skips[at].append(begin)
        return begin, after

    def _reached(self, states: set[int]) -> set[int]:
        """``states`` and all that follow without a word."""
        found, rest = set(states), list(states)
        while rest:
            for s in self.skips[rest.pop()]:
                if s not in found:
                    found.add(s)
                    rest.append(s)
        return found

    def step(self, states: set[int], word: bytes) -> set[int]:
        """The states after ``word``."""
        after = set()
        for s in states:
            if word in self.exact[s]:
                after.add(self.exact[s][word])
            fitting = self.fitting[s]
            if fitting and fitting[0].fullmatch(word):
                after.add(fitting[1])
        return self._reached(after) if after else after

    def passages(self, words: list[bytes], opening: Callable[[bytes], set[int]]) -> list[tuple[str, int, int]]:
        """``(label, start, end)`` of the longest passage of every label at every place.

        ``opening`` gives the states after a first word, as ``step`` does from ``starts``.
        """
        openers = {w: states for w in set(words) if (states := opening(w))}
        found = []
        for i in [i for i, w in enumerate(words) if w in openers] if openers else []:
            states, ends, j = openers[words[i]], {}, i + 1
            while states:
                ends.update({self.accepts[s]: j for s in states if s in self.accepts})
                states = self.step(states, words[j]) if j < len(words) else set()
                j += 1
            found += [(label, i, end) for label, end in sorted(ends.items())]
        return found


def compiled(templates: Iterable[tuple[str, str]]) -> Automaton:
    """One automaton for all ``(label, template)`` pairs."""
    out = Automaton()
    for label, template in templates:
        out.add(label, template)
    return out


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = "array<struct<label: string, start: long, end: long>>"


def scan_licenses(docs: DataFrame, phrases: Iterable[tuple[str, str]], templates: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Find license names and wording in ``text``: ``doc_id, n_words, named, worded``.

    ``named`` lists all places of the ``(label, phrase)`` pairs and ``worded`` all passages that a template
    accepts, with the first word and the one after the last, numbered from 0. ``templates`` are pairs too;
    without them, those of ``license_templates.txt`` are used. One row per row of ``docs``, repeated rows and
    ids included; other columns are not read. A null or empty text has no words and no passages.
    """
    automata = compiled(phrases), compiled(read_templates(TEMPLATES.read_text()) if templates is None else templates)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings = [lru_cache(1 << 16)(partial(a.step, a.starts)) for a in automata]
        for batch in row_slices(batches, "text"):
            sizes, found = [], ([], [])
            for text in batch.column("text").to_pylist():
                words = words_of(text or b"")
                sizes.append(len(words))
                for automaton, opening, out in zip(automata, openings, found, strict=True):
                    out.append([{"label": x, "start": a, "end": b} for x, a, b in automaton.passages(words, opening)])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(x, _FOUND) for x in found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "named", "worded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(find, f"doc_id {id_type}, n_words long, named {FOUND}, worded {FOUND}")
