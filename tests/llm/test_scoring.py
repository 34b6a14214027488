"""Language model: all counts and scores against a plain count, better scores than by words alone."""

import math
import os
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from cohortkit.llm import scoring
from cohortkit.llm.queries import language_scores as over_folder
from cohortkit.llm.scoring import language_scores


def test_counts_and_base(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SLICE_BYTES", 500)
    rng = random.Random(3)
    rows = [(i, " \n".join(rng.choices(["The", "the", "É", *map(str, range(200))], k=rng.randint(0, 60))), 0) for i in range(150)] + [(500, None, 0), (501, "new words only", 0), (501, "new words only", 0)]
    got = language_scores(spark.createDataFrame(rows, "doc_id long, text string, score int"), F.col("doc_id") < 100).collect()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t, _ in rows}
    count = Counter(w for i, ws in words.items() if i < 100 for w in ws)
    n, v = sum(count.values()), len(count)
    grams = Counter(tuple(["\n", *ws][max(0, j - m + 1) : j + 1]) for i, ws in words.items() if i < 100 for m in (2, 3) for j in range(m - 1, len(ws) + 1))

    def chance(gram):
        if len(gram) == 1:
            return (count[gram[0]] + 1) / (n + v + 1)
        context, prior = (count[gram[0]], scoring.PAIR_PRIOR) if len(gram) == 2 else (grams[gram[:2]], scoring.TRIPLE_PRIOR)
        return (grams[gram] + prior * chance(gram[1:])) / (context + prior)

    assert len(got) == len(rows)
    for r in got:
        ws = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (r["doc_id"] >= 100, len(ws), sum(w in count for w in ws), n)
        assert abs(r["base_score"] - sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws)) < 1e-6 * len(ws) and r["score"] < 0
        assert abs(r["score"] - sum(math.log10(chance(tuple(["\n", *ws][max(0, j - 2) : j + 1]))) for j in range(1, len(ws) + 1))) < 1e-6 * len(ws)


def test_rare_word_order_counts_in_a_large_corpus(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=2000))) for i in range(200)]
    rows += [(1000, "seldom seen words"), (1001, "seldom seen words"), (2000, "seldom seen words"), (2001, "words seen seldom")]
    got = {r["doc_id"]: r["score"] for r in language_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 2000).collect()}
    assert got[2000] > got[2001] + 1


def test_held_out_texts_are_likelier_than_by_words_alone(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = over_folder(spark, folder).toPandas()
    assert (rows.held_out == [zlib.crc32(str(i).encode()) % 7 == 2 for i in rows.doc_id]).all()
    new = rows[rows.held_out]
    assert new.score.sum() > new.base_score.sum() and (new.score > new.base_score).mean() > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_scores(docs.limit(0), F.lit(True)).count() == 0
    assert all(r["train_tokens"] == 0 and r["n_known"] == 0 and math.isfinite(r["score"]) for r in language_scores(docs, F.lit(False)).collect())
