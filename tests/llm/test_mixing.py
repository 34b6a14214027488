"""Mixing: targets against a step-by-step resharing of excess, budgets met to the word."""

import re
from collections import defaultdict

from cohortkit.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, place string, size int"


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else weight[s] * level
        left -= sum(target[s] for s in over)
        free -= over or free
    return target


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], SCHEMA)


def test_targets_and_budgets(spark):
    rows = [(i, "w " * (i * 7 % 23), ["big", "big", "a", "é", None, "tiny"][i % 6] if i % 30 else "tiny") for i in range(600)]
    rows = [(i, t if i % 5 else t.replace(" ", "\n\t"), s) for i, t, s in rows] + [(900, None, "a"), (901, "", None), (902, "only one", "none taken")]
    got = mix_sources(rows_of(spark, rows)).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += words[i]
    want = expected_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        s = source[r["doc_id"]]
        assert r["size"] == words[r["doc_id"]] and r["source_size"] == sizes[s]
        assert abs(r["target"] - want[s]) < 1e-6 and 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(rows_of(spark, rows)).collect()))


def test_mixed_documents_repeat_whole_rows(spark):
    docs = rows_of(spark, [(i, "one two three", "ab"[i % 2]) for i in range(40)] + [(99, None, "a")])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and abs(mixed.count() - 60) <= 2
    assert mixed.where("doc_id = 99").count() == 0
    assert mixed.where("source = 'a'").groupBy("doc_id").count().where("count > 2").isEmpty()


def test_repeated_and_missing_rows(spark):
    assert mix_sources(rows_of(spark, [])).count() == 0 and mixed_documents(rows_of(spark, [])).count() == 0
    got = mix_sources(rows_of(spark, [(1, "a b", "s")] * 4 + [(None, "c", None)])).collect()
    assert len(got) == 5 and sum(r["taken"] for r in got) == round(1.5 * 9)
