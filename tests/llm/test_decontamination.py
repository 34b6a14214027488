"""Decontamination: planted items with edits are found, everything else is left alone."""

import random

from cohortkit.llm.decontamination import contaminated, decontaminated, least_edits, plain

SCHEMA = "doc_id long, text string, item_id int"


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def edited(rng, s, n):
    for _ in range(n):
        i = rng.randrange(len(s))
        s = s[:i] + rng.choice(["", "z", "zq"[: rng.randint(1, 2)] + s[i]]) + s[i + 1 :]
    return s


def slow_edits(item, s):
    row = [0] * (len(s) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(s, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_least_edits():
    rng = random.Random(1)
    for _ in range(150):
        item, s = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert least_edits(item, s) == slow_edits(item, s)


def test_planted_items_are_found(spark):
    rng = random.Random(2)
    items = [(i, text(rng, 30)) for i in range(20)] + [(50, "Quite short"), (51, None), (None, text(rng, 30)), (3, None)]
    docs, want = [], set()
    for d in range(60):
        body = text(rng, rng.choice([0, 5, 300]))
        if d % 3 == 0:
            i = rng.randrange(20)
            body += " " + edited(rng, items[i][1].upper(), rng.choice([0, 1, 6])).replace(" ", " ,\n") + " " + text(rng, 5)
            want.add((d, i))
        docs.append((d, body, 1))
    docs += [(100, None, 1), (101, "", 1), (102, "quite SHORT", 1)]
    want.add((102, 50))
    frame = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = contaminated(frame, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)
    texts = {d: plain((t or "").encode()) for d, t, _ in docs}
    assert all(r["edits"] == slow_edits(plain(dict(items[:21])[r["item_id"]].encode()), texts[r["doc_id"]]) for r in got)
    clean = decontaminated(frame, benchmark)
    assert clean.columns == frame.columns and {r["doc_id"] for r in clean.collect()} == set(texts) - {d for d, _ in want}
    assert contaminated(frame, benchmark.limit(0)).count() == 0 and contaminated(frame.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "art"), (3, " ?!")], "item_id long, text string")
    texts = ["He asked: what is 7 times 8? Nobody knew.", "What is 7 times 80?", "what was 7 times 8", "Art, said the party", "the party", "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, contaminated(docs, items).collect())) == [(0, 1, 0), (3, 2, 0)]
