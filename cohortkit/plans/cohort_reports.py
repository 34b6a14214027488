"""Epidemiological reports over the feed, and tables released to dashboards and researchers."""

from __future__ import annotations

import secrets
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, count_label, readable_label, utc_month
from cohortkit.operators import aggregate as agg
from cohortkit.operators import reshape
from cohortkit.operators.small import broadcast_bounded
from cohortkit.plans.tables import clean_feed, feed, file_manifest
from cohortkit.schema import ARRIVAL_ORDER, KEY, PLACEHOLDER_PATIENT_ID, flag_columns
from cohortkit.workspace import new_run_folder

MICROS_PER_YEAR = 365.25 * 86400 * 1e6

# A released group must cover at least this many patients.
SMALLEST_GROUP = 11


def chart_count_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the sex chart and the top-ten disease chart, each with its whole-number label."""
    df = feed(spark, folder)
    sex = agg.count_by(df, ["sex"], "n").select(F.lit("sex").alias("chart"), F.col("sex").alias("bar"), "n")
    top = reshape.top_k(reshape.flag_totals_long(df, name_col="flag"), "n", 10, ["flag"])
    disease = top.select(F.lit("disease").alias("chart"), readable_label("flag").alias("bar"), F.col("n").cast("bigint").alias("n"))
    return sex.unionByName(disease).withColumn("label", count_label("n"))


def dashboard_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows and flag totals for every choice of month, sex and age band; null means all values.

    The rows are summed per finest combination first, so only those few sums are multiplied by
    the cube. The table is written to the shared folder and returned from there.
    """
    df = clean_feed(spark, folder)
    flags = flag_columns(df)
    keys = ["month", "sex", "age_group"]
    finest = df.groupBy(utc_month("recorded_at").alias("month"), "sex", age_band("age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("n"), *[agg.total(f).alias(f) for f in flags]
    )
    path = new_run_folder(spark, "dashboard_summary_cube")
    finest.cube(*keys).agg(*[F.sum(c).alias(c) for c in ["n", *flags]]).write.parquet(path)
    return spark.read.parquet(path)


def feed_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file of the feed or of the sender's manifest, with the lines that are missing or surplus.

    ``status`` is ``unlisted``, ``lost``, ``uncounted``, ``short``, ``surplus`` or ``complete``.
    """
    manifest = file_manifest(spark, folder).select("file_name", "line_count")
    lines = feed(spark, folder).select(F.col("source_file").alias("file_name"), "line_no").distinct()
    arrived = lines.join(manifest, "file_name", "left").groupBy("file_name").agg(
        F.count("line_no").alias("arrived"),
        F.count(F.when(F.col("line_no").between(1, F.col("line_count")), 1)).alias("inside"),
    )
    both = manifest.withColumn("listed", F.lit(True)).join(arrived, "file_name", "full")
    count, n = F.col("line_count"), F.coalesce("arrived", F.lit(0))
    inside = F.coalesce("inside", F.lit(0))
    checked = both.select(
        "file_name",
        "line_count",
        n.alias("n_arrived"),
        F.when(count.isNotNull(), F.greatest(count, F.lit(0)) - inside).cast("bigint").alias("n_missing"),
        F.when(count.isNotNull(), n - inside).alias("n_surplus"),
        "listed",
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when((F.col("n_arrived") == 0) & ~count.eqNullSafe(0), "lost")
        .when(count.isNull(), "uncounted")
        .when(F.col("n_missing") > 0, "short")
        .when(F.col("n_surplus") > 0, "surplus")
        .otherwise("complete")
    )
    return checked.withColumn("status", status).drop("listed")


def diagnosis_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """New cases of each diagnosis per 1,000 person-years, among patients first recorded without it.

    A patient's follow-up starts at the first record and ends at the first one with the diagnosis,
    or at the last. One aggregate per patient finds these times for all diagnoses.
    """
    df = feed(spark, folder).where(F.col(KEY) != PLACEHOLDER_PATIENT_ID)
    flags = flag_columns(df)
    order = ["recorded_at", *ARRIVAL_ORDER]

    def times(flag: str) -> Column:
        known = F.col(flag).isNotNull()
        first = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(flag).alias("flag"))
        return F.struct(
            F.min(F.when(known, first)).alias("first"),
            F.max(F.when(known, F.col("recorded_at"))).alias("last"),
            F.min(F.when(F.col(flag) == 1, F.col("recorded_at"))).alias("onset"),
        ).alias(flag)

    def rate(flag: str) -> Column:
        first, last, onset = F.col(f"{flag}.first"), F.col(f"{flag}.last"), F.col(f"{flag}.onset")
        at_risk = (first["flag"] == 0) & (last > first["o0"])
        followed = (F.unix_micros(F.coalesce(onset, last)) - F.unix_micros(first["o0"])) / F.lit(MICROS_PER_YEAR)
        return F.struct(
            F.lit(flag).alias("diagnosis"),
            F.count(F.when(at_risk, 1)).alias("n_at_risk"),
            F.count(F.when(at_risk & onset.isNotNull(), 1)).alias("n_new"),
            F.coalesce(F.sum(F.when(at_risk, followed)), F.lit(0.0)).alias("person_years"),
        )

    patients = df.groupBy(KEY).agg(*[times(f) for f in flags])
    rates = patients.agg(F.array(*[rate(f) for f in flags]).alias("rates")).select(F.inline("rates"))
    return rates.withColumn("rate_per_1000", F.try_divide(F.col("n_new") * 1000.0, "person_years"))


def age_adjusted_diagnosis_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Crude and age-adjusted (Mantel-Haenszel) odds ratio of every pair of diagnoses over clean rows.

    The rows are counted once per age; both ratios follow from those counts.
    """
    df = clean_feed(spark, folder)
    flags = flag_columns(df)
    pairs = list(combinations(flags, 2))
    has = {f: F.col(f) == 1 for f in flags}
    by_age = df.groupBy("age").agg(
        F.count(F.lit(1)).alias("t"),
        F.array(*[F.count_if(has[f]) for f in flags]).alias("single"),
        F.array(*[F.count_if(has[a] & has[b]) for a, b in pairs]).alias("both"),
    )
    names = spark.createDataFrame(
        [(i, a, b, flags.index(a), flags.index(b)) for i, (a, b) in enumerate(pairs)], "pos int, col_a string, col_b string, i int, j int"
    )
    strata = by_age.select("t", "single", F.posexplode("both").alias("pos", "a")).join(F.broadcast(names), "pos")
    strata = strata.select(
        "pos", "t", "a", (F.get("single", "i") - F.col("a")).alias("b"), (F.get("single", "j") - F.col("a")).alias("c")
    ).withColumn("d", F.expr("t - a - b - c"))
    sums = strata.groupBy("pos").agg(
        *[F.sum(x).alias(x) for x in "abcd"],
        F.sum(F.expr("double(a) * d / t")).alias("together"),
        F.sum(F.expr("double(b) * c / t")).alias("apart"),
    )
    return names.join(sums, "pos", "left").select(
        "col_a",
        "col_b",
        F.coalesce("a", F.lit(0)).alias("n_both"),
        F.expr("try_divide(double(a) * d, double(b) * c)").alias("crude_odds_ratio"),
        F.try_divide("together", "apart").alias("adjusted_odds_ratio"),
    )


def frequent_diagnosis_combinations(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more diagnoses that at least ``least_share`` of the clean rows have together.

    ``lift`` tells how many times more often a set occurs than if its diagnoses were independent.
    """
    clean = clean_feed(spark, folder)
    flags = flag_columns(clean)
    path = new_run_folder(spark, "frequent_diagnosis_combinations")
    clean.select(F.array_compact(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in flags])).alias("items")).write.parquet(path)
    rows = spark.read.parquet(path)
    n_rows = rows.count()
    # Mined a little below the bound, which rounding could otherwise raise by one row.
    model = FPGrowth(itemsCol="items", minSupport=least_share * 0.999).fit(rows)
    found = model.freqItemsets.where(F.col("freq") >= F.lit(least_share * n_rows - 1e-6))
    singles = rows.select(F.explode("items").alias("item")).groupBy("item").count()
    shares = singles.agg(F.map_from_entries(F.collect_list(F.struct("item", F.col("count") / n_rows))).alias("shares")).scalar()
    share = F.col("freq") / F.lit(n_rows)
    chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.col("shares")[item])
    return found.where(F.size("items") > 1).withColumn("shares", shares).select(
        F.array_join(F.array_sort("items"), ",").alias("diagnoses"),
        F.size("items").alias("size"),
        F.col("freq").alias("n"),
        share.alias("share"),
        (share / chance).alias("lift"),
    )


def deidentified_research_extract(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Clean rows without patient ids and exact ages, and without groups that could reveal a person.

    Rows whose sex and age band cover fewer than 11 patients are withheld. ``research_id`` is a
    keyed hash of the patient id. Its ``secret`` is drawn anew for each release unless given, and is
    never written. The folder of the release holds the rows in ``rows`` and, in ``report``, how
    many were released and withheld.
    """
    df = clean_feed(spark, folder).withColumn("age_group", age_band("age"))
    flags = flag_columns(df)
    group = ["sex", "age_group"]
    key = F.lit(secret or secrets.token_hex(32))
    inner = F.sha2(F.concat(key, F.col(KEY).cast("string")), 256)
    path = new_run_folder(spark, "deidentified_research_extract")
    released = df.withColumn("research_id", F.sha2(F.concat(key, inner), 256)).select("research_id", *group, *flags)
    patients = df.groupBy(*group, KEY).agg(F.count(F.lit(1)).alias("n"))
    work = new_run_folder(spark, "research_groups")
    patients.groupBy(*group).agg(F.count(F.lit(1)).alias("patients"), F.sum("n").alias("n")).write.parquet(work)
    groups = spark.read.parquet(work).withColumn("large", F.col("patients") >= SMALLEST_GROUP)
    large, _ = broadcast_bounded(groups.where("large").select(*group), 100_000)
    released.join(large, group, "left_semi").select(released.columns).write.parquet(f"{path}/rows")
    counts = groups.agg(*[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(name) for name, c in (("n_released", F.col("large")), ("n_withheld", ~F.col("large")))])
    counts.write.json(f"{path}/report")
    rows = spark.read.parquet(f"{path}/rows")
    return rows
