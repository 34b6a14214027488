"""The corpus operators over the tables of a folder, with production settings.

Each function takes the Spark session and the folder that holds ``documents.parquet`` and its
companions, and returns its result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import decontamination, licenses, manifest, mixing, neardup, passages, periodic, quality, scoring, sharding, surrogates, topk

#: Names of licenses in running text, with their labels.
LICENSE_NAMES = (("mit", "MIT license"), ("apache", "Apache license"), ("gpl", "General Public License"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, with the number of edits."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never learns from a third of the ids."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    net = quality.train_quality(docs, _table(spark, folder, "labels"), learn=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, documents of equal text together."""
    return sharding.balanced_shards(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def passages_once(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 20-word passages that occur earlier."""
    return passages.without_repeated_words(_table(spark, folder, "documents"))


def byte_strings_once(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that occur earlier."""
    return passages.without_repeated_bytes(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that never learns from a seventh of the ids."""
    return scoring.language_scores(_table(spark, folder, "documents"), learn=_id_remainder(7) != 2)


def documents_with_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The secret ``key`` comes from the setting ``cohortkit.surrogates.key`` unless given.
    """
    key = key or spark.conf.get("cohortkit.surrogates.key", "")
    return surrogates.with_surrogates(_table(spark, folder, "documents"), key.encode())


def runs_collapsed(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document, and digests of the runs and of the text without them.

    Of the longest run (the first, if several are) its place, length, period and thousandths of periods
    are returned too.
    """
    found = periodic.collapse_runs(docs)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("top", longest).select(
        "doc_id",
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def documents_checked(docs: DataFrame, text_now: Column) -> DataFrame:
    """Check every document, whose text now reads ``text_now``, against a manifest of ``docs``.

    ``proof_sha256`` is a digest of the digests that prove the document, ``folded_root`` the root
    that follows from its present text; it is ``verified`` if that is the manifest's root.
    """
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    proofs = manifest.with_proofs(docs, "source", "doc_id", manifest.row_digest(*values, F.col("text")), manifest.row_digest(*values, text_now))
    proofs = proofs.withColumn("folded_root", manifest.folded(F.col("found"), F.col("steps")))
    proof = manifest.digest(manifest.siblings(F.col("steps"))).alias("proof_sha256")
    return proofs.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and license wording in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where names of licenses stand; ``labels``
    adds the licenses whose wording a template accepts. ``score`` is 1 if there is such wording, 0.5 if there
    are only names and 0 without any.
    """
    found = licenses.scan_licenses(_table(spark, folder, "documents"), LICENSE_NAMES)

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    worded, named = F.size("worded") > 0, F.size("named") > 0
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.concat("named", "worded")).alias("labels"),
        F.when(worded, 1.0).when(named, 0.5).otherwise(0.0).alias("score"),
    )
