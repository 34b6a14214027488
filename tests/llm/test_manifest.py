"""The manifest of a table against one built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_digest(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root of ``leaves`` and, for every leaf, the digests to the left and right of its way up."""
    steps, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(a, min(a + 16, len(level))) for a in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    steps[leaf].append(("".join(level[run[0] : k]), "".join(level[k + 1 : run[-1] + 1])))
        level, below = [digest("".join(level[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return level[0], steps


def plain_proofs(rows):
    """``(key, leaf, subroot, root, steps)`` of ``(key, group, leaf)`` rows."""
    groups = {}
    for key, group, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = [plain_tree([leaf for _, leaf in members]) for members in groups.values()]
    root, further = plain_tree([top for top, _ in trees])
    return [
        (key, leaf, top, root, way + more)
        for members, (top, ways), more in zip(groups.values(), trees, further, strict=True)
        for (key, leaf), way in zip(members, ways, strict=True)
    ]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "": 1}, {"b": 300, "a": 257, "é": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_plain_ones(spark, sizes):
    rows = [(i * 7 % 1009, group, f"text {i} of {group}") for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = manifest.with_proofs(docs, "source", "doc_id", manifest.row_digest(F.col("doc_id"), F.col("text"))).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) for r in found]
    want = plain_proofs([(key, group, row_digest(key, text)) for key, group, text in rows])
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"), F.concat(F.lit("Text "), "id").alias("text"))
    now = F.when(F.col("doc_id") % 100 == 7, F.lower("text")).otherwise(F.col("text"))
    proofs = manifest.with_proofs(docs, "source", "doc_id", manifest.row_digest(F.col("text")), manifest.row_digest(now))
    changed = proofs.where(manifest.folded(F.col("found"), F.col("steps")) != F.col("root"))
    assert sorted(r["doc_id"] for r in changed.collect()) == [7, 107, 207, 307, 407]
    assert proofs.where(manifest.folded(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0


def test_repeated_rows_and_missing_values_have_proofs(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "s", None), (None, "s", ""), (2, "s", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = manifest.with_proofs(docs, "source", "doc_id", manifest.row_digest(F.col("text")))
    assert found.count() == 5 and found.where(manifest.folded(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
    assert manifest.with_proofs(docs.limit(0), "source", "doc_id", manifest.row_digest(F.col("text"))).count() == 0
