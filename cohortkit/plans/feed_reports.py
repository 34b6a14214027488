"""Reports and cleaning steps over the raw record feed.

Every function takes a session and the folder that holds the tables and returns a DataFrame; it
reads the whole feed, copies and dirty values included, unless its name says it cleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import age_band, fixed_decimals, normalised_sex, percent_label, readable_label, utc_month
from cohortkit.operators import aggregate as agg
from cohortkit.operators import clean as cl
from cohortkit.operators import reshape, stats
from cohortkit.plans.tables import feed
from cohortkit.schema import ARRIVAL_ORDER, FLAG_PREFIX, KEY, LINE_KEY, MAIN_FLAGS, PLACEHOLDER_PATIENT_ID, flag_columns


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the feed, copies and unidentified rows included."""
    return agg.row_count(feed(spark, folder), "n")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and column names (comma-joined, table order) of the feed."""
    return agg.table_shape(feed(spark, folder))


def mean_age_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age over feed rows whose age is neither null nor NaN."""
    return agg.column_mean(feed(spark, folder), "age", "mean_age")


def patients_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact sex value; null and the empty string are groups of their own."""
    return agg.count_by(feed(spark, folder), ["sex"], "n")


def sex_normalisation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each exact sex value of the feed, the normalised value it maps to, and its row count.

    Makes the typed variants (``' f'``, ``female``, ``U``) visible before any analysis groups by
    sex; null and the empty string map to ``missing``.
    """
    counts = agg.count_by(feed(spark, folder), ["sex"], "n")
    return counts.select("sex", normalised_sex("sex").alias("normalised"), "n")


def count_by_sex_and_hypertension(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (sex, hypertension flag) pair, nulls forming their own groups."""
    return agg.count_by(feed(spark, folder), ["sex", "dx_hypertension"], "n")


def diagnosis_flag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the total of every diagnosis flag, each under its own name."""
    return agg.prefix_totals(feed(spark, folder))


def disease_totals_long(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis totals as one row per flag: ``disease`` and ``n``."""
    return reshape.flag_totals_long(feed(spark, folder), name_col="disease", value_col="n")


def top_diseases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common diagnoses under readable names, ranked from 1."""
    return reshape.top_flags(feed(spark, folder), k=10)


def diagnosis_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Readable labels for the feed's diagnosis flag columns, found from its schema."""
    flags = flag_columns(feed(spark, folder))
    names = spark.createDataFrame([(c,) for c in flags], "column_name string")
    return names.select("column_name", readable_label(F.col("column_name")).alias("label"))


def flag_rate_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, non-null rows and prevalence of every flag for each exact sex value."""
    return agg.flag_rates_long(feed(spark, folder), ["sex"])


def prevalence_by_age_band_all_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, non-null rows and prevalence of every flag in each of the four age bands."""
    banded = feed(spark, folder).withColumn("age_group", age_band("age"))
    return agg.flag_rates_long(banded, ["age_group"])


def hypertension_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Hypertension rate in the four age bands; missing and NaN ages count as ``70+``."""
    banded = feed(spark, folder).withColumn("age_group", age_band("age"))
    return agg.rate_by(banded, ["age_group"], "dx_hypertension", "hypertension_rate")


def age_band_rate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hypertension rate per age band with a one-decimal percent label."""
    rates = hypertension_by_age_band(spark, folder)
    return rates.withColumn("label", percent_label("hypertension_rate", 1))


def duplicate_patient_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Patient keys held by more than one feed row (null is one key), with their row counts."""
    return agg.key_violations(feed(spark, folder), KEY, "n")


def diagnosis_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for each pair of diagnosis flags (table order), a missing flag read as 0."""
    df = feed(spark, folder)
    return stats.correlation_pairs(df, flag_columns(df), null_as_zero=True)


def correlation_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The pairwise diagnosis correlations with two-decimal text labels, as on a heatmap."""
    pairs = diagnosis_pair_correlation(spark, folder)
    return pairs.withColumn("r_label", fixed_decimals("r", 2))


def diagnosis_cooccurrence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Full k x k labelled correlation matrix of the flags, mirrored, diagonal set to 1."""
    df = feed(spark, folder)
    pairs = stats.correlation_pairs(df, flag_columns(df), null_as_zero=True, diagonal="one", ordered=True)
    return pairs.select(
        readable_label(F.col("col_a")).alias("label_a"),
        readable_label(F.col("col_b")).alias("label_b"),
        "r",
    )


def approx_age_deciles_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age deciles per exact sex value (rank error at most 0.001)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = stats.approx_quantiles(feed(spark, folder).withColumn("age", F.col("age").cast("double")), ["sex"], "age", probs)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("quantiles").alias("v"))
    return q.select("sex", F.inline(pairs)).select("sex", F.col("p").cast("double"), F.col("v").cast("double"))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null patient keys (1% relative sd)."""
    return stats.approx_distinct(feed(spark, folder), KEY, 0.01, "n_patients_est")


def _incomplete(df: DataFrame) -> Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cond = cond | F.isnan(F.col(f.name))
    return cond


def age_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery month (UTC): rows and how many ages are missing, not positive, above 101 or fractional.

    Tracks typing errors in the age column over time; NaN counts as missing, and ages such as
    1040 (typed ten times too large) fall in ``n_above_101``.
    """
    df = feed(spark, folder)
    age = F.col("age")
    usable_age = age.isNotNull() & ~F.isnan(age)
    return df.groupBy(utc_month("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~usable_age, 1)).alias("n_missing"),
        F.count(F.when(usable_age & (age <= 0), 1)).alias("n_not_positive"),
        F.count(F.when(usable_age & (age > 101), 1)).alias("n_above_101"),
        F.count(F.when(usable_age & (age != F.floor(age)), 1)).alias("n_fractional"),
    )


def delivery_delay_deciles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the delivery delay (received_at minus recorded_at, in hours) per delivery month.

    The input for choosing a streaming watermark: how long after a record is taken its line
    usually arrives, month by month. Rank error at most 0.001; every value is a delay that occurs.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(3_600_000_000.0)
    df = feed(spark, folder).select(utc_month("received_at").alias("month"), delay.alias("delay_hours"))
    q = stats.approx_quantiles(df, ["month"], "delay_hours", probs)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("quantiles").alias("delay_hours"))
    return q.select("month", "n", F.inline(pairs)).select("month", F.col("n").cast("bigint"), F.col("p").cast("double"), "delay_hours")


def delivery_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery month (UTC): rows, redeliveries, placeholder and null keys, late and incomplete rows.

    Lines are first counted per (month, file, line) and the counts are then summed per month, so
    redeliveries come from the same two-level aggregate as the other counters.
    """
    df = feed(spark, folder)
    day_micros = 86_400_000_000
    late = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) > F.lit(day_micros)
    per_line = df.groupBy(utc_month("received_at").alias("month"), *LINE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(KEY) == F.lit(PLACEHOLDER_PATIENT_ID), 1)).alias("placeholder"),
        F.count(F.when(F.col(KEY).isNull(), 1)).alias("null_key"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(_incomplete(df), 1)).alias("incomplete"),
    )
    return per_line.groupBy("month").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("n_redelivered"),
        F.sum("placeholder").cast("bigint").alias("n_placeholder"),
        F.sum("null_key").cast("bigint").alias("n_null_key"),
        F.sum("late").cast("bigint").alias("n_late"),
        F.sum("incomplete").cast("bigint").alias("n_incomplete"),
    )


def delivery_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, distinct lines, redelivered copies, line range, gaps and arrival span.

    ``n_gap_lines`` counts line numbers missing between the file's first and last line, the lines
    a delivery lost in the middle; a file cut short at its end needs the expected line count,
    which the feed does not carry. Lines are counted per (file, line) first and summed per file,
    so a file holding a large share of the feed is spread over many tasks in the first step and
    reduced map-side in the second.
    """
    per_line = feed(spark, folder).groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    summary = per_line.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min("first_received").alias("first_received_at"),
        F.max("last_received").alias("last_received_at"),
    )
    return summary.select(
        "source_file",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_copies"),
        "first_line",
        "last_line",
        (F.col("last_line").cast("bigint") - F.col("first_line") + 1 - F.col("n_lines")).alias("n_gap_lines"),
        "first_received_at",
        "last_received_at",
    )


def patient_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The feed analysis as one long (section, item, value) report.

    Row count, mean age, rows per sex, the ten most common diagnoses, hypertension rate per age
    band and the pairwise diagnosis correlations. Row count, mean age and the most common
    diagnoses come from one aggregate, so the feed is scanned four times, each scan reading only
    the columns its section needs.
    """
    df = feed(spark, folder)

    def rows(section: str, item: Column, value: Column, source: DataFrame) -> DataFrame:
        return source.select(F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("double").alias("value"))

    flags = flag_columns(df)
    # Row count, mean age and every flag total come from one global aggregate.
    overall = df.agg(
        F.count(F.lit(1)).alias("__n"),
        F.avg(agg.usable("age")).alias("__mean"),
        *[agg.total(f).alias(f) for f in flags],
    )

    def entry(section: str, item: Column, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), item.alias("item"), value.cast("double").alias("value"))

    # Sorted by descending total, missing totals last, then by name.
    ranked = F.array_sort(F.array(*[F.struct(F.isnull(f).alias("missing"), (-F.col(f)).alias("down"), F.lit(f).alias("flag")) for f in flags]))
    top = F.transform(F.slice(ranked, 1, 10), lambda x: entry("top_diseases", x["flag"], -x["down"]))
    first = F.array(entry("total", F.lit(""), F.col("__n")), entry("mean_age", F.lit(""), F.col("__mean")))
    totals = overall.select(F.inline(F.concat(first, top)))
    totals = totals.withColumn("item", F.when(F.col("section") == "top_diseases", readable_label("item")).otherwise(F.col("item")))
    sex = rows("sex", F.col("sex"), F.col("n"), agg.count_by(df, ["sex"], "n"))
    banded = agg.rate_by(df.withColumn("age_group", age_band("age")), ["age_group"], "dx_hypertension", "rate")
    band = rows("age_band", F.col("age_group"), F.col("rate"), banded)
    pairs = stats.correlation_pairs(df, flag_columns(df), null_as_zero=True)
    corr = rows("corr", F.concat_ws("|", "col_a", "col_b"), F.col("r"), pairs)
    return totals.unionByName(sex).unionByName(band).unionByName(corr)


def preview_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five feed rows in arrival order (received_at, source_file, line_no)."""
    return reshape.preview(feed(spark, folder), 5, list(ARRIVAL_ORDER))


def select_core_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Patient key, age, sex and the four main flags of every feed row, in that order."""
    return cl.select_columns(feed(spark, folder), [KEY, "age", "sex", *MAIN_FLAGS])


def select_diagnosis_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Only the diagnosis flag columns, found by their name prefix, in table order."""
    return cl.select_prefix(feed(spark, folder), FLAG_PREFIX)


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each set of feed rows equal in every column."""
    return cl.drop_duplicate_rows(feed(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with no null column and no NaN age; copies stay."""
    return cl.drop_incomplete_rows(feed(spark, folder))


def truncate_age_to_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with age truncated toward zero to int; null and NaN ages become null."""
    return cl.truncate_to_int(feed(spark, folder), ["age"])


def fill_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with null numbers (and NaN ages) set to zero; text keeps its nulls."""
    return cl.fill_numeric(feed(spark, folder), 0)


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned feed: copies dropped, incomplete rows dropped, ages truncated, nulls filled."""
    return cl.clean_records(feed(spark, folder))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each cleaning step keeps, and how many patient keys still repeat.

    The feed is grouped by every column (counting copies), the groups by patient key, and the keys
    are summed up: rows with all their columns are read and shuffled once.
    """
    df = feed(spark, folder)
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    complete = ~_incomplete(df)
    keys = grouped.groupBy(KEY).agg(
        F.sum("copies").alias("n_raw"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(complete, F.col("copies"))).alias("n_complete"),
        F.count(F.when(complete, 1)).alias("n_clean"),
    )
    return keys.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_raw", "n_distinct", "n_complete", "n_clean")],
        F.count(F.when(F.col("n_clean") > 0, 1)).alias("n_clean_keys"),
        F.count(F.when(F.col("n_clean") > 1, 1)).alias("n_repeat_keys"),
    )
