"""Substring deduplication against a dictionary of all windows."""

import random
from hashlib import sha256

import pytest

from cohortkit.llm import repeats
from cohortkit.llm.passages import without_repeated_bytes, without_repeated_words

SCHEMA = "doc_id long, text string, at int, copies int"


def expected(rows, units, length, joined):
    seen, out = set(), {}
    for i, text in sorted(rows):
        parts = units((text or "").encode())
        gone = [False] * len(parts)
        for p in range(len(parts) - length + 1):
            window = tuple(parts[p : p + length])
            if window in seen:
                gone[p : p + length] = [True] * length
            seen.add(window)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = joined([x for x, g in zip(parts, gone) if not g])
        out[i] = (len(parts), sum(gone), spans, sha256(kept).hexdigest())
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = [f"{'aé'[i % 2]}{i}" for i in range(12)] + ["the"] * 6
    text = lambda n: rng.choices(words, k=n)
    shared = [text(n) for n in (4, 7, 8, 9, 12, 40)]
    rows = []
    for i in range(200):
        body = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(shared) if rng.random() < 0.5 else text(rng.randint(1, 15))
            body += part[rng.randint(0, 2) : len(part) - rng.randint(0, 2)]
        rows.append((i * 3 % 200, rng.choice([" ", "\n", "  "]).join(body)))
    rows += [(300, None), (301, ""), (302, "x " * 60), (303, "x " * 50), (304, rows[5][1]), (305, rows[5][1])]
    return rows


@pytest.mark.parametrize(("step", "most_places"), [(50, 5000), (1 << 19, 5000), (1 << 19, 3), (1 << 19, 0)])
def test_words_and_bytes_against_all_windows(spark, monkeypatch, step, most_places):
    monkeypatch.setattr(repeats, "STEP", step)
    monkeypatch.setattr(repeats, "MOST_PLACES", most_places)
    rows = corpus(step + most_places)
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in without_repeated_words(frame, 8).collect()}
    want = expected(rows, lambda b: b.split(), 8, b" ".join)
    assert got == {i: (a, b, d) for i, (a, b, _, d) in want.items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in without_repeated_bytes(frame, 30).collect()}
    assert got == expected(rows, list, 30, bytes)


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b " * 20, 0, 0), (1, "a b " * 5, 0, 0)], SCHEMA)
    assert without_repeated_words(frame.limit(0)).count() == 0
    got = {r["doc_id"]: r["n_removed"] for r in without_repeated_words(frame).collect()}
    assert got == {None: 0, 1: 0}


def test_different_texts_under_one_id(spark):
    long, other = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(1, long), (1, other), (1, "short"), (1, None), (2, long), (3, f"new {other}"), (3, f"new {other}")]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)
    for once, kept in ((without_repeated_words, [0, 1]), (without_repeated_bytes, [0, 4])):
        got = sorted((r["doc_id"], r[1], r[1] - r["n_removed"]) for r in once(frame).collect())
        sizes = [(i, len((t or "").split()) if kept[1] == 1 else len(t or "")) for i, t in rows]
        assert got == sorted((i, n, {1: n, 2: kept[0], 3: kept[1]}[i]) for i, n in sizes)
