"""Every operator and stage over odd rows: nulls anywhere, repeated rows, empty and very long texts, clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import decontamination, licenses, manifest, mixing, neardup, passages, periodic, quality, scoring, sharding, surrogates

#: Names that the operators use for columns of their own.
CLASHING = """
n at hash anchor context edges starts copied first last hot around word gram rare row held_out score place one slice before
start upto link to best members size taken target weight cap full shard slot place_nth shard_key shard_nth shard_place mix_key mix_copies
fingerprint value root node component_id kept_id kind surrogate attempt again real entity_doc entity_pairs entity_new
n_replaced item_id edits hit quality law bounds source_name no_source
tree key digest found part piece of rank low high bucket children steps top leaf subroot runs named worded collapsed person given family
""".split()

LONG = " ".join(f"w{i % 5000} is {i}" for i in range(15_000))
TEXTS = [None, "", " \n\t ", "one", "a b c", LONG, LONG + " more", "Ms Anna Berg, a@x.example.com", "é 漢字   \U0001f600", "the same words again " * 30]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "en" if i % 2 else None, [None, "", "web", "books"][i % 4]) for i, text in enumerate(TEXTS * 3)]
    rows += [rows[5], rows[5], rows[8], (None, "no id", None, None), (None, None, None, "web"), (None, None, None, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    return docs.select("*", *[F.when(F.col("doc_id") % 3 == 0, F.lit("x")).alias(c) for c in CLASHING]).checkpoint()


OPERATORS = {
    "mix": mixing.mix_sources,
    "shards": sharding.balanced_shards,
    "words": passages.without_repeated_words,
    "bytes": passages.without_repeated_bytes,
    "groups": neardup.near_duplicates,
    "language": lambda docs: scoring.language_scores(docs, learn=F.col("doc_id") % 7 != 2),
    "runs": periodic.collapse_runs,
    "manifest": lambda docs: manifest.with_proofs(docs, "source", "doc_id", manifest.row_digest(F.col("text"))),
    "licenses": lambda docs: licenses.scan_licenses(docs, [("mit", "MIT license")]),
    "surrogates": lambda docs: surrogates.with_surrogates(docs, b"test"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_a_row_for_every_row(spark, odd_docs, name):
    ids = sorted(str(r[0]) for r in odd_docs.select("doc_id").collect())
    assert sorted(str(r["doc_id"]) for r in OPERATORS[name](odd_docs).collect()) == ids
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0


def test_benchmark_search(spark, odd_docs):
    items = spark.createDataFrame([(1, LONG[:200]), (1, LONG[:200]), (None, "x"), (2, None), (3, ""), (4, "b c")], "item_id long, text string")
    found = decontamination.contaminated(odd_docs, items).collect()
    assert {(r["item_id"], r["edits"]) for r in found} == {(1, 0), (4, 0)} and len(found) == 11
    assert decontamination.contaminated(odd_docs, items.limit(0)).count() == 0


def test_quality_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0), (3, 0), (4, 7)], "doc_id long, quality int")
    net = quality.train_quality(odd_docs, labels)
    scores = [r[0] for r in odd_docs.select(quality.quality_score(F.col("text"), net)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_keep_all_columns(spark, odd_docs, name):
    stage, folder = dict(corpus_pipeline.STAGES)[name], os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = stage(spark, odd_docs, folder)
    kept = out.checkpoint()
    assert set(odd_docs.columns) == set(out.columns) and kept.count() > 0
    if name == "sharding":
        assert kept.count() == odd_docs.count() == kept.select("shard", "slot").distinct().count()
    assert stage(spark, odd_docs.limit(0), folder).count() == 0
