"""Distributions and correlations: histograms, box statistics, Pearson matrices, sketches.

Distribution operators first reduce a column to (group, value, frequency) with a map-side partial
aggregate. For integer ages that table has a few hundred rows per group however large the input
is, so quartiles, whiskers and bin counts are computed on it instead of on the rows, and a group
holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from cohortkit.operators.aggregate import usable
from cohortkit.operators.small import broadcast_bounded
from cohortkit.workspace import new_run_folder

FREQ = "__freq"


def value_frequencies(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Rows per (keys, value) over values that are neither null nor NaN, as column ``__freq``."""
    return (
        df.where(usable(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count(F.lit(1)).alias(FREQ))
    )


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest value.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)`` with ``w = (hi - lo) / bins``; the last bin also
    holds ``hi``. A constant column is widened by 0.5 each way. Every bin is returned, empty ones
    with ``n = 0``; the counts sum to the number of usable values. The rows per value are counted
    once and written to the shared folder; bounds and counts are both read from there.
    """
    path = new_run_folder(df.sparkSession, "value_frequencies")
    value_frequencies(df, [], column).select(F.col(column).cast("double").alias("__v"), FREQ).write.parquet(path)
    freq = df.sparkSession.read.parquet(path)
    bounds = freq.agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"))
    bounds = bounds.select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        ).alias("b")
    )
    # The bounds are one scalar subquery, attached once as a column and read from it, so the
    # subquery is planned and run a single time.
    packed = bounds.select("b").scalar()
    lo, hi = F.col("__b.lo"), F.col("__b.hi")
    width = (hi - lo) / F.lit(float(bins))
    v = F.col("__v")

    def edge(b: Column) -> Column:
        return lo + b.cast("double") * width

    guess = F.least(F.greatest(((v - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(0)), F.lit(bins - 1))
    down = F.when(v < edge(guess), guess - 1).otherwise(guess)
    final = F.when((v >= edge(down + 1)) & (down != bins - 1), down + 1).otherwise(down)
    counts = freq.withColumn("__b", packed).groupBy(final.alias("bin")).agg(F.sum(FREQ).alias("n"))
    edges = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"), packed.alias("__b"))
    edges = edges.select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        F.when(F.col("bin") == bins - 1, hi).otherwise(edge(F.col("bin") + 1)).alias("hi"),
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def _fences(freq: DataFrame, key: str, column: str) -> DataFrame:
    q = freq.groupBy(key).agg(
        F.percentile(F.col(column).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col(FREQ)).alias("__q")
    )
    q = q.select(
        key,
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"__lo_fence": F.col("q1") - 1.5 * iqr, "__hi_fence": F.col("q3") + 1.5 * iqr})


def box_summary(df: DataFrame, key: str, column: str) -> DataFrame:
    """Box-plot statistics of ``column`` per ``key`` value.

    Quartiles interpolate linearly between order statistics (position p*(n-1)). A whisker is the
    furthest value within 1.5 IQR of the box and never lies inside the box; ``n_outliers`` counts
    rows beyond the whiskers. Computed on (key, value, frequency), never on the rows themselves.
    """
    freq = value_frequencies(df, [key], column)
    fences = _fences(freq, key, column)
    v = F.col(column).cast("double")
    joined = freq.join(fences, freq[key].eqNullSafe(fences[key])).drop(fences[key])
    return joined.groupBy(key).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.min(F.when(v >= F.col("__lo_fence"), v)), F.first("q1")).alias("whisker_lo"),
        F.greatest(F.max(F.when(v <= F.col("__hi_fence"), v)), F.first("q3")).alias("whisker_hi"),
        F.coalesce(
            F.sum(F.when((v < F.col("__lo_fence")) | (v > F.col("__hi_fence")), F.col(FREQ))), F.lit(0)
        ).cast("bigint").alias("n_outliers"),
    )


def box_outliers(df: DataFrame, key: str, column: str, max_groups: int = 100_000) -> DataFrame:
    """The rows whose ``column`` lies beyond the box-plot whiskers of their ``key`` group.

    A value is beyond the lower whisker exactly when it is below q1 - 1.5 IQR (the whisker is the
    smallest value at or above that fence), and likewise above. The per-group fences are
    broadcast when there are at most ``max_groups`` groups; otherwise the join is a shuffle join
    that adaptive execution splits when a group is skewed.
    """
    fences = _fences(value_frequencies(df, [key], column), key, column).select(
        F.col(key).alias("__key"), "__lo_fence", "__hi_fence"
    )
    fences, _ = broadcast_bounded(fences, max_groups)
    v = F.col(column).cast("double")
    joined = df.join(fences, df[key].eqNullSafe(F.col("__key")))
    return joined.where((v < F.col("__lo_fence")) | (v > F.col("__hi_fence"))).select(*df.columns)


def _is_integral(df: DataFrame, columns: Sequence[str]) -> bool:
    return all(
        isinstance(df.schema[c].dataType, IntegralType)
        or (isinstance(df.schema[c].dataType, DecimalType) and df.schema[c].dataType.scale == 0)
        for c in columns
    )


def _pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column, exact: bool) -> Column:
    """Pearson r from raw sums; null for a constant column or fewer than two rows.

    With integer inputs the sums are exact and the numerator and variances are formed in
    decimal(38, 0) before one conversion to double, so no cancellation error creeps in.
    """
    if exact:
        n, sx, sy, sxx, syy, sxy = (c.cast(DecimalType(38, 0)) for c in (n, sx, sy, sxx, syy, sxy))
    else:
        n, sx, sy, sxx, syy, sxy = (c.cast("double") for c in (n, sx, sy, sxx, syy, sxy))
    num = (n * sxy - sx * sy).cast("double")
    vx = (n * sxx - sx * sx).cast("double")
    vy = (n * syy - sy * sy).cast("double")
    r = F.try_divide(num, F.sqrt(vx * vy))
    # Guard the last bit of rounding so that |r| never exceeds 1 (greatest and least skip nulls,
    # so the clamp goes inside the condition).
    return F.when((vx > 0) & (vy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_pairs(
    df: DataFrame,
    columns: Sequence[str],
    null_as_zero: bool,
    diagonal: str = "none",
    ordered: bool = False,
) -> DataFrame:
    """Pearson correlation of column pairs, one row ``col_a, col_b, r`` per pair.

    ``null_as_zero=True`` reads a missing value as 0 and uses every row; otherwise each pair uses
    the rows where both values are present (pairwise-complete). ``diagonal`` is ``"none"``,
    ``"computed"`` (1, or null for a constant column) or ``"one"`` (always 1). With
    ``ordered=True`` both orders of each pair are returned, else ``col_a`` precedes ``col_b`` in
    the given order. All sums come from a single aggregate, so the input is read once.
    """
    cols = list(columns)
    exact = _is_integral(df, cols)
    kind = "bigint" if exact else "double"

    def val(c: str) -> Column:
        x = F.col(c).cast(kind) if exact else usable(c).cast(kind)
        return F.coalesce(x, F.lit(0).cast(kind)) if null_as_zero else x

    k = len(cols)
    aggs: list[Column] = []
    index: dict[str, int] = {}

    def add(name: str, expr: Column) -> None:
        index[name] = len(aggs)
        aggs.append(expr.cast(kind))

    names: dict[tuple[int, int], dict[str, str]] = {}
    if null_as_zero:
        # Every pair uses every row: one row count, per-column sums and sums of squares, and
        # one sum of products per pair (1 + 2k + k(k-1)/2 aggregates in a single pass).
        add("n", F.count(F.lit(1)))
        for i in range(k):
            x = val(cols[i])
            add(f"s_{i}", F.sum(x))
            add(f"ss_{i}", F.sum(x * x))
        for i in range(k):
            for j in range(i + 1, k):
                add(f"p_{i}_{j}", F.sum(val(cols[i]) * val(cols[j])))
        for i in range(k):
            for j in range(i, k):
                names[(i, j)] = {
                    "n": "n", "sx": f"s_{i}", "sy": f"s_{j}", "sxx": f"ss_{i}", "syy": f"ss_{j}",
                    "sxy": f"ss_{i}" if i == j else f"p_{i}_{j}",
                }
    else:
        # Pairwise-complete: each pair sums over the rows where both values are present.
        for i in range(k):
            for j in range(i, k):
                tag = f"{i}_{j}"
                x, y = val(cols[i]), val(cols[j])
                both = x.isNotNull() & y.isNotNull()
                xm, ym = F.when(both, x), F.when(both, y)
                add(f"n_{tag}", F.count(F.when(both, F.lit(1))))
                add(f"sx_{tag}", F.sum(xm))
                add(f"sy_{tag}", F.sum(ym))
                add(f"sxx_{tag}", F.sum(xm * xm))
                add(f"syy_{tag}", F.sum(ym * ym))
                add(f"sxy_{tag}", F.sum(xm * ym))
                names[(i, j)] = {m: f"{m}_{tag}" for m in ("n", "sx", "sy", "sxx", "syy", "sxy")}

    # All sums come back as one array from a single aggregate, used as a scalar subquery. The
    # output pairs are a small table built from the column names, holding for each pair the
    # positions of its six sums; one Pearson expression over array lookups then serves every
    # pair, which keeps the generated code small however many columns there are.
    packed = df.agg(F.array(*aggs).alias("sums")).select("sums").scalar()
    moments = ("n", "sx", "sy", "sxx", "syy", "sxy")
    swap = {"sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
    pairs = []
    for i in range(k):
        for j in range(k):
            if (i == j and diagonal == "none") or (i > j and not ordered):
                continue
            a, b = (i, j) if i <= j else (j, i)
            nm = names[(a, b)]
            positions = [index[nm[swap.get(m, m) if i > j else m]] for m in moments]
            pairs.append((cols[i], cols[j], i == j, *positions))
    schema = "col_a string, col_b string, diag boolean, " + ", ".join(f"i_{m} int" for m in moments)
    table = df.sparkSession.createDataFrame(pairs, schema).withColumn("__sums", packed)
    r = _pearson(*(F.coalesce(F.get(F.col("__sums"), F.col(f"i_{m}")), F.lit(0).cast(kind)) for m in moments), exact=exact)
    if diagonal == "one":
        r = F.when(F.col("diag"), F.lit(1.0)).otherwise(r)
    elif diagonal == "computed":
        r = F.when(F.col("diag"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    return table.select("col_a", "col_b", r.cast("double").alias("r"))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles per key combination, as an array column ``quantiles``.

    ``percentile_approx`` keeps a mergeable sketch per group, so hot groups are combined map-side;
    the rank error is at most 1/``accuracy``. Every returned value is a value of the group.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return df.groupBy(*keys).agg(
        F.percentile_approx(usable(column), probs, accuracy).alias("quantiles"),
        F.count(usable(column)).alias("n"),
    ).where(F.col("n") > 0)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01, name: str = "n_est") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-null values (relative sd ``rsd``)."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(name))
