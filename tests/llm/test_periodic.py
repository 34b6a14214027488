"""Periodic runs of words against a brute-force search."""

import random

import numpy as np
import pytest

from cohortkit.llm import periodic


def plain_runs(words, least=2, periods=2):
    """Every maximal stretch with a least period, found period by period."""
    out = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(least, periods * q):
                shorter = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, q))
                out += [] if shorter else [(start, length, q)]
            i += 1
    return sorted(out)


def random_words(draw):
    words = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(1, 50))]
    if draw.random() < 0.5:
        a = draw.randrange(len(words))
        p = draw.randint(1, len(words) - a)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return np.unique(words, return_inverse=True)[1]


def test_all_runs_of_random_words():
    draw = random.Random(3)
    for _ in range(1500):
        words = random_words(draw)
        assert [tuple(r) for r in periodic.runs_of(words).tolist()] == plain_runs(words.tolist())


def test_runs_and_what_is_left_of_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(f"w{w}" for w in random_words(draw)) for _ in range(300)]
    texts += [None, "", "  ", "x " * 6, "x " * 5, "a b " * 4, "a b " * 3, "Ä b " * 8, " ".join(f"n{i % 700}" for i in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in periodic.collapse_runs(docs).collect():
        words = (texts[r["doc_id"]] or "").split(" ")
        words = [w for w in words if w]
        want = plain_runs(words, 6, 4)
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert [tuple(x) for x in r["runs"]] == want
        assert (r["n_words"], r["collapsed"]) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError):
        periodic.collapse_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), least=4)
