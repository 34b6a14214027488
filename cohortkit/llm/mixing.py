"""Mixing sources to target weights: how many words of each document a training mix takes.

Only DataFrame functions run here. Documents get hash-random keys, a running sum of words orders
each source, and the source's budget cuts that order: whole passes first, then the part of one
more pass that the budget still covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import running_sum, saved, unused_name, word_count

SOURCE = ["no_source", "source_name"]


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_passes: int) -> DataFrame:
    """Target words per source, from one row ``(no_source, source_name, source_size)`` per source.

    The mix as a whole takes ``share`` times all words. Sources in code-point order, null last,
    weigh ``weights`` in turn. A target stops at ``most_passes`` times its source's size; what is
    over goes to the others by weight. That is one common level (words per weight) at which every
    source either reaches its cap or not, found by sorting the sources by cap per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(*SOURCE)) - 1
    pick = F.element_at(F.array(*[F.lit(int(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", pick).withColumn("cap", F.col("source_size") * most_passes)
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), *SOURCE)
    upto = by_cap.rowsBetween(Window.unboundedPreceding, 0)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.sum("cap").over(upto) + F.col("cap")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    full = weighed.withColumn("full", F.col("cap") * weight_left <= left * F.col("weight"))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    rest = total - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything)
    rest_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap").cast("double")).otherwise(rest * F.col("weight") / rest_weight)
    return full.select(*SOURCE, "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most_passes: int = 2, seed: int = 17) -> DataFrame:
    """Words that a mix takes of every document: ``doc_id, size, source_size, target, taken``.

    ``docs`` needs ``doc_id, text, source``. ``size`` counts the words of the text (null: 0),
    ``taken`` counts repeats, and the ``taken`` of a source add up to its rounded target. One
    document a source may be taken in part. The order is a hash of the doc_id and ``seed``, so
    reruns agree. A null source is a source of its own; repeated rows are documents of their own
    and share a doc_id's place in the order; an empty table gives an empty result.
    """
    rows = saved(
        docs.select(
            "doc_id",
            F.col("source").isNull().alias("no_source"),
            F.coalesce("source", F.lit("")).alias("source_name"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        )
    )
    targets = source_targets(rows.groupBy(*SOURCE).agg(F.sum("size").alias("source_size")), weights, share, most_passes)
    placed = running_sum(rows, SOURCE, "size", "place", ["doc_id", "size"]).join(targets, SOURCE)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - F.col("before")))
    return placed.select("doc_id", "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as :func:`mix_sources` takes it.

    Documents stay whole: the one that a source's budget cuts is kept if at least half of it is
    taken. Columns are those of ``docs``. Documents without words have nothing to take and go.
    """
    key, copies = unused_name(docs, "mix_key"), unused_name(docs, "mix_copies")
    taken = mix_sources(docs, **settings).where("size > 0")
    times = taken.groupBy(F.col("doc_id").alias(key)).agg(F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias(copies))
    kept = docs.join(times.where(F.col(copies) > 0), docs["doc_id"].eqNullSafe(F.col(key)))
    return kept.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[docs[c] for c in docs.columns])
