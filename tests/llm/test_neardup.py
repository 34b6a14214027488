"""Near duplicates: fingerprints bit by bit, groups against all pairs."""

import random
import re

import pytest
import xxhash

from cohortkit.llm import neardup
from cohortkit.llm.neardup import close_pairs, near_duplicates, without_near_duplicates
from cohortkit.llm.common import components

SCHEMA = "doc_id long, text string, fingerprint int, value int"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)


def fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    words = [f"Wört{i}" for i in range(300)]
    rows = [(1000 + i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 40, 700])))) for i in range(150)]
    for i in range(150):
        text = rng.choice(rows[100:150])[1].split(" ")
        if len(text) > 30:
            text[rng.randrange(len(text))] = "edit"
        rows.append((i, "\t ".join(text)))
    rows += [(500, None), (501, "")]
    got = {r["doc_id"]: r for r in near_duplicates(rows_of(spark, rows)).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    root = groups(set(prints.values()), 2)
    first = {}
    for i, v in prints.items():
        first[root[v]] = min(i, first.get(root[v], i))
    assert len(got) == len(rows)
    for i, v in prints.items():
        assert got[i]["fingerprint"] == f"{v:016x}" and got[i]["component_id"] == first[root[v]]


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("most", [1, 64])
def test_close_pairs_connect_what_all_pairs_do(spark, monkeypatch, bits, most):
    monkeypatch.setattr(neardup, "MOST_PAIRED", most)
    rng = random.Random(bits)
    values = {rng.getrandbits(63) for _ in range(40)}
    for v in list(values):
        for _ in range(4):
            v ^= sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 3])))
            values.add(v)
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    found = {r["node"]: r["root"] for r in components(close_pairs(frame, bits)).collect()}
    assert {v: found.get(v, v) for v in values} == groups(values, bits)


def test_one_of_each_group_stays(spark):
    docs = rows_of(spark, [(5, "a b c d"), (2, "a b c d"), (2, "a b c d"), (7, "something else entirely here"), (8, None), (9, "")])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8]
    assert near_duplicates(rows_of(spark, [])).count() == 0


def test_different_texts_stay_under_one_id_or_none(spark):
    texts = ["a b c d", "something else entirely here", "the third text of these", "one more that differs"]
    docs = rows_of(spark, [(None, t) for t in texts] + [(None, None), (None, None), (None, texts[0]), (3, texts[1]), (4, "under four at first"), (4, "then quite another text")])
    kept = [(r["doc_id"], r["text"]) for r in without_near_duplicates(docs).collect()]
    want = [(None, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[3]), (None, None), (4, "under four at first"), (4, "then quite another text")]
    assert sorted(kept, key=str) == sorted(want, key=str)
