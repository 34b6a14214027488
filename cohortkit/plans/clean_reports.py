"""Reports over the cleaned feed.

Clean rows are the feed with exact copies dropped, incomplete rows (any null, or a NaN age)
dropped, and ages truncated toward zero to int. No range, sex or key rule applies: out-of-range
ages, the placeholder key and sex variants stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import AGE_INTERVAL_EDGES, age_band, interval_label, right_closed_interval, utc_month
from cohortkit.operators import aggregate as agg
from cohortkit.operators import stats
from cohortkit.operators.clean import filter_above
from cohortkit.plans.sql_views import sql_query
from cohortkit.operators.clean import clean_records as cl_clean
from cohortkit.plans.tables import clean_feed, feed
from cohortkit.schema import KEY, MAIN_FLAG_RATE_NAMES, MAIN_FLAGS, flag_columns
from cohortkit.workspace import new_run_folder

# The SQL text that counts patients per hypertension value over the registered view.
HYPERTENSION_COUNT_SQL = "SELECT dx_hypertension, COUNT(*) AS count FROM patients GROUP BY dx_hypertension"


def patients_over_50(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with age strictly above 50 (no upper range check)."""
    # trunc(age) > 50 holds exactly when the raw age is at least 51, and filtering raw rows by
    # age commutes with dropping copies (age is part of every row's identity), so the same
    # condition on the raw column goes first, where Parquet can use it to skip row groups.
    raw = feed(spark, folder).where(F.col("age") >= F.lit(51.0))
    return filter_above(cl_clean(raw), "age", 50)


def hypertension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per hypertension flag value."""
    return agg.count_by(clean_feed(spark, folder), ["dx_hypertension"], "n")


def diabetes_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per type 2 diabetes flag value."""
    return agg.count_by(clean_feed(spark, folder), ["dx_type2_diabetes"], "n")


def hypertension_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each hypertension value among clean rows, most frequent first."""
    return agg.value_counts(clean_feed(spark, folder), "dx_hypertension", "value", "n")


def sql_hypertension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per hypertension value by SQL over the clean rows registered as view ``patients``."""
    return sql_query(spark, HYPERTENSION_COUNT_SQL, patients=clean_feed(spark, folder))


def disease_totals_named(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-row totals of hypertension, type 2 diabetes and obesity under short names."""
    return agg.named_totals(
        clean_feed(spark, folder),
        {"hypertension": "dx_hypertension", "type2_diabetes": "dx_type2_diabetes", "obesity": "dx_obesity"},
    )


def disease_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Three diagnosis totals and each one's share of their sum, as a pie chart divides them."""
    return agg.share_of_total(clean_feed(spark, folder), ["dx_hypertension", "dx_type2_diabetes", "dx_obesity"])


def heart_failure_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-failure rate for each clean age."""
    return agg.rate_by(clean_feed(spark, folder), ["age"], "dx_heart_failure", "rate")


def hypertension_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Hypertension rate for each clean age, ordered by age."""
    return agg.rate_by(clean_feed(spark, folder), ["age"], "dx_hypertension", "rate").orderBy("age")


def diseases_by_age_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Hypertension and obesity totals in the five right-closed age intervals, empty ones as 0.

    Ages at or below 0 or above 101 belong to no interval and are left out.
    """
    df = clean_feed(spark, folder).withColumn("age_group", right_closed_interval("age", AGE_INTERVAL_EDGES))
    sums = df.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        agg.total("dx_hypertension").alias("dx_hypertension"), agg.total("dx_obesity").alias("dx_obesity")
    )
    labels = [interval_label(lo, hi) for lo, hi in zip(AGE_INTERVAL_EDGES[:-1], AGE_INTERVAL_EDGES[1:])]
    # The interval list is the five labels of the report; joining it keeps empty intervals.
    intervals = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "__pos int, age_group string")
    return (
        F.broadcast(intervals)
        .join(sums, "age_group", "left")
        .orderBy("__pos")
        .select(
            "age_group",
            F.coalesce("dx_hypertension", F.lit(0)).cast("bigint").alias("dx_hypertension"),
            F.coalesce("dx_obesity", F.lit(0)).cast("bigint").alias("dx_obesity"),
        )
    )


def prevalence_by_sex_and_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows and the four main diagnosis rates per (exact sex value, age band)."""
    df = clean_feed(spark, folder).withColumn("age_group", age_band("age"))
    return agg.rates_by(df, ["sex", "age_group"], MAIN_FLAG_RATE_NAMES)


def comorbidity_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows by how many diagnosis flags equal 1, with each count's share of all clean rows."""
    df = clean_feed(spark, folder)
    flags = flag_columns(df)
    n_flags = sum((F.when(F.col(c) == 1, 1).otherwise(0) for c in flags), F.lit(0)).cast("int")
    counts = df.groupBy(n_flags.alias("n_flags")).agg(F.count(F.lit(1)).alias("n_rows"))
    everyone = counts.agg(F.sum("n_rows").alias("all")).select("all").scalar()
    return counts.select("n_flags", "n_rows", (F.col("n_rows") / everyone).alias("share"))


def monthly_prevalence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows and the four main diagnosis rates per month the record was taken (UTC)."""
    df = clean_feed(spark, folder).withColumn("month", utc_month("recorded_at"))
    return agg.rates_by(df, ["month"], MAIN_FLAG_RATE_NAMES)


def age_histogram_20_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-row ages in 20 equal-width bins from the smallest to the largest age."""
    return stats.histogram(clean_feed(spark, folder), "age", 20)


def age_box_by_hypertension(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of clean-row age per hypertension value."""
    return stats.box_summary(clean_feed(spark, folder), "dx_hypertension", "age")


def age_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows whose age lies beyond the whiskers of their hypertension group.

    The clean rows are written once; whiskers and outliers are both read from there.
    """
    path = new_run_folder(spark, "age_box_outliers")
    clean_feed(spark, folder).write.parquet(path)
    return stats.box_outliers(spark.read.parquet(path), "dx_hypertension", "age")


def age_flag_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """5 x 5 Pearson matrix of age and the four main flags over clean rows, pairwise complete."""
    cols = ["age", *MAIN_FLAGS]
    return stats.correlation_pairs(clean_feed(spark, folder), cols, null_as_zero=False, diagonal="computed", ordered=True)


def approx_age_quartiles_by_hypertension(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age quartiles and exact row counts per hypertension value over clean rows."""
    q = stats.approx_quantiles(clean_feed(spark, folder), ["dx_hypertension"], "age", [0.25, 0.5, 0.75])
    return q.select(
        "dx_hypertension",
        F.col("quantiles")[0].cast("int").alias("q1"),
        F.col("quantiles")[1].cast("int").alias("median"),
        F.col("quantiles")[2].cast("int").alias("q3"),
        F.col("n").cast("bigint").alias("n"),
    )


def cleaned_store_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Patient keys that occur in more than one clean row, which would block a unique index."""
    return agg.key_violations(clean_feed(spark, folder), KEY, "n")
