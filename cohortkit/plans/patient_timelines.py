"""What is known of patients over time: histories, look-ups as of a moment, survival and trajectories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import utc_date
from cohortkit.operators import timelines
from cohortkit.plans.tables import feed, stored_documents
from cohortkit.schema import ARRIVAL_ORDER, KEY, PLACEHOLDER_PATIENT_ID, flag_columns
from cohortkit.workspace import new_run_folder

MICROS_PER_DAY = 86_400_000_000


def identified(df: DataFrame) -> DataFrame:
    """The rows that name a patient."""
    return df.where(F.col(KEY) != PLACEHOLDER_PATIENT_ID)


def store_records_as_of_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document with the patient's newest record that had been delivered when it was stored.

    An audit can so tell what the store could have known. Documents without a patient have no record.
    """
    docs, records = stored_documents(spark, folder).select("doc_id", KEY, "loaded_at"), feed(spark, folder)
    named = F.when(F.col(KEY) != PLACEHOLDER_PATIENT_ID, F.col(KEY)).alias("named")
    found = timelines.newest_as_of(
        docs.select("*", named), identified(records).withColumnRenamed(KEY, "named"), "named", "loaded_at", "received_at", ["recorded_at", *ARRIVAL_ORDER]
    )
    return found.select("doc_id", KEY, "loaded_at", "source_file", "line_no", "recorded_at", "age", "sex", *flag_columns(records))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every patient's age, sex and diagnosis flags, written as a history table."""
    rows = feed(spark, folder)
    path = new_run_folder(spark, "patient_history")
    history = timelines.History(path, KEY, "recorded_at", ARRIVAL_ORDER, ["age", "sex", *flag_columns(rows)])
    history.add(identified(rows), 0)
    return history.read(spark)


def episodes_of_care(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's records grouped into episodes, which end when 30 days pass without a record."""
    return timelines.episodes(identified(feed(spark, folder)), KEY, "recorded_at", 30)


def missing_value_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """For each column of the feed, the delivery day from which values were missing more often than before.

    ``evidence`` above about 10 means that chance hardly explains the rise. The feed is summed up by day first.
    """
    rows = feed(spark, folder)
    columns = [KEY, "age", "sex", *flag_columns(rows)]
    missing = {c: F.col(c).isNull() | (F.isnan(c) if c == "age" else F.lit(False)) for c in columns}
    days = rows.groupBy(utc_date("received_at").alias("day")).agg(F.count("*").alias("n"), *[F.count_if(m).alias(c) for c, m in missing.items()])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in columns])
    return timelines.rate_shifts(days.select("day", "n", F.inline(cells)), "column_name", "day", "n", "n_missing")


def _follow_up(flag: str) -> Column:
    """Aggregate: a patient's first record with a known ``flag``, the last one, and the first with the diagnosis."""
    known = F.col(flag).isNotNull()
    return F.struct(
        F.lit(flag).alias("diagnosis"),
        F.min(F.when(known, F.struct("recorded_at", *ARRIVAL_ORDER, F.col(flag).alias("flag")))).alias("first"),
        F.max(F.when(known, F.col("recorded_at"))).alias("last"),
        F.min(F.when(F.col(flag) == 1, F.col("recorded_at"))).alias("onset"),
    )


def diagnosis_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """For each diagnosis, the share of patients still without it on every day since their first record.

    Patients count who were first recorded without the diagnosis and seen again later.
    """
    df = identified(feed(spark, folder))
    patients = df.groupBy(KEY).agg(F.array(*[_follow_up(f) for f in flag_columns(df)]).alias("all")).select(F.inline("all"))
    start = F.col("first.recorded_at")
    followed = patients.where((F.col("first.flag") == 0) & (F.col("last") > start))
    micros = F.unix_micros(F.coalesce("onset", "last")) - F.unix_micros(start)
    days = followed.select("diagnosis", F.floor(micros / MICROS_PER_DAY).cast("int").alias("day"), F.col("onset").isNotNull().alias("new"))
    return timelines.survival(days, "diagnosis", "day", "new")


def diagnosis_trajectories(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Orders in which diagnoses appear in at least ``least_share`` of the patients seen at two or more times.

    ``n_reversed`` counts those who show the same diagnoses in the opposite order. Patients whose diagnoses
    appear in the same order are counted together, so the reversed orders are sought in few rows.
    """
    df = identified(feed(spark, folder))
    flags = flag_columns(df)
    onsets = F.array(*[F.min(F.when(F.col(f) == 1, F.col("recorded_at"))) for f in flags])
    patients = df.groupBy(KEY).agg(onsets.alias("onsets"), F.min("recorded_at").alias("a"), F.max("recorded_at").alias("b")).where("a < b")
    times = F.array_sort(F.array_distinct(F.array_compact("onsets")))
    at = F.transform("onsets", lambda t: F.when(t.isNotNull(), F.array_position("times", t)))
    placed = timelines.stored(patients.select("onsets", times.alias("times")).select(at.alias("at")), "diagnosis_onsets")
    orders = timelines.stored(placed.groupBy("at").agg(F.count("*").alias("n_patients")), "diagnosis_orders")
    names = F.array(*[F.lit(f) for f in flags])
    steps = F.transform(F.sequence(F.lit(1), F.array_max("at")), lambda k: F.array_compact(F.transform(names, lambda f, i: F.when(F.get("at", i) == k, f))))
    ordered = F.array_max("at") > 1
    counts = orders.agg(F.coalesce(F.sum("n_patients"), F.lit(0)).alias("all"), F.coalesce(F.sum(F.when(ordered, F.col("n_patients"))), F.lit(1)).alias("ordered")).first()
    n_followed = counts["all"]
    # The miner's share is of the patients with an order; set a little lower, as rounding could raise it by one patient.
    support = min(1.0, least_share * 0.999 * n_followed / counts["ordered"])
    miner = PrefixSpan(minSupport=support, maxPatternLength=max(1, len(flags)), maxLocalProjDBSize=32_000_000)
    found = miner.findFrequentSequentialPatterns(placed.where(ordered).select(steps.alias("sequence"))).where(F.col("freq") >= F.lit(least_share * n_followed - 1e-6))
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    found = timelines.stored(found.where(single & (F.size("sequence") > 1)).select(F.flatten("sequence").alias("items"), "freq"), "diagnosis_sequences")

    # A patient shows the opposite order if every diagnosis appears later than the one after it.
    place = F.transform("items", lambda f: F.array_position(names, f).cast("int") - 1)
    pairs = F.filter(F.flatten(F.transform(names, lambda _, i: F.transform(names, lambda _, j: F.struct(i.alias("i"), j.alias("j"))))), lambda p: F.get("at", p["i"]) > F.get("at", p["j"]))
    opposite = orders.select("at", "n_patients", F.explode(pairs).alias("pair"))
    sought = found.select("items", place.alias("place"))
    sought = sought.select("*", F.struct(F.get("place", F.lit(0)).alias("i"), F.get("place", F.lit(1)).alias("j")).alias("pair"))
    later = F.transform(F.slice("place", F.lit(1), F.size("place") - 1), lambda p, k: F.coalesce(F.get("at", p) > F.get("at", F.get("place", k + 1)), F.lit(False)))
    reversed_n = opposite.join(sought, "pair").where(F.forall(later, lambda x: x)).groupBy("items").agg(F.sum("n_patients").alias("n_reversed"))
    return found.join(reversed_n, "items", "left").select(
        F.array_join("items", ">").alias("sequence"),
        F.size("items").alias("length"),
        F.col("freq").alias("n"),
        (F.col("freq") / F.lit(n_followed)).alias("share"),
        F.coalesce("n_reversed", F.lit(0)).alias("n_reversed"),
    )
