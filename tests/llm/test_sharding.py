"""Sharding: exact balance, gapless slots, copies together."""

import zlib
from collections import Counter, defaultdict

from cohortkit.llm.sharding import balanced_shards, sharded_documents

SCHEMA = "doc_id long, text string, shard string, link int"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "old", 0) for i, t in rows], SCHEMA)


def check(got, rows, shards=16):
    text = dict(rows)
    slots = defaultdict(list)
    for r in got:
        t = text[r["doc_id"]]
        assert r["size"] == len((t or "").encode()) + 1 and r["law"] == "rows" and r["grown_shard"] is None
        assert r["text_crc32"] == (None if t is None else zlib.crc32(t.encode()))
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(rows) and set(slots) <= set(range(shards))
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_share_a_shard(spark):
    rows = [(i, f"text {i % 60}" if i < 240 else f"single {i}") for i in range(800)] + [(900, None), (901, None), (902, "")]
    got = balanced_shards(rows_of(spark, rows)).collect()
    check(got, rows)
    shards = defaultdict(set)
    for r in got:
        shards[dict(rows)[r["doc_id"]]].add(r["shard"])
    split = sum(len(shards[f"text {i}"]) > 1 for i in range(60))
    assert split <= 6


def test_a_group_larger_than_a_shard_fills_few(spark):
    rows = [(i, "same" if i % 3 == 0 else f"t{i}") for i in range(1600)]
    got = balanced_shards(rows_of(spark, rows)).collect()
    check(got, rows)
    big = Counter(r["shard"] for r in got if r["doc_id"] % 3 == 0)
    assert sum(n for _, n in big.most_common(7)) >= 0.95 * sum(big.values())


def test_all_equal_few_and_none(spark):
    rows = [(i, "x") for i in range(50)]
    check(balanced_shards(rows_of(spark, rows)).collect(), rows)
    check(balanced_shards(rows_of(spark, rows[:3])).collect(), rows[:3])
    assert balanced_shards(rows_of(spark, [])).count() == 0


def test_repeated_documents_keep_their_rows(spark):
    docs = rows_of(spark, [(i // 2, f"t{i // 2}") for i in range(64)] + [(None, "n")])
    out = sharded_documents(docs)
    assert out.columns == ["doc_id", "text", "link", "shard", "slot"] and out.count() == 65
    assert out.select("shard", "slot").distinct().count() == 65
