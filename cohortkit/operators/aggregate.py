"""Counts, totals, means and rates.

All of these are hash aggregates with a partial (map-side) and a final step. A group that holds a
large share of the rows, such as the placeholder patient key or a single sex value, is reduced to
one buffer per task before the shuffle, so no task receives the hot group's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.schema import FLAG_PREFIX, flag_columns


def usable(c: Column | str) -> Column:
    """The value when it is neither null nor NaN, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_cols`` and ``column_names`` joined by commas in table order."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )


def column_mean(df: DataFrame, column: str, name: str = "mean") -> DataFrame:
    """One row with the mean of ``column`` over values that are neither null nor NaN."""
    return df.agg(F.avg(usable(column)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per distinct key combination; null is a key value of its own."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, column: str, value_name: str = "value", name: str = "n") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value ascending."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(value_name))
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(value_name))
    )


def total(c: str) -> Column:
    """Sum of the non-null values as bigint; null when there are none."""
    return F.sum(F.col(c).cast("bigint"))


def named_totals(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row with the total of each column under the name it is mapped to."""
    return df.agg(*[total(c).alias(alias) for alias, c in columns.items()])


def prefix_totals(df: DataFrame, prefix: str = FLAG_PREFIX) -> DataFrame:
    """One row with the total of every column starting with ``prefix``, each under its own name."""
    return df.agg(*[total(c).alias(c) for c in flag_columns(df, prefix)])


def rate_by(df: DataFrame, keys: Sequence[str] | str, flag: str, name: str = "rate") -> DataFrame:
    """Mean of ``flag`` per key combination; null flags leave the denominator."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.avg(F.col(flag)).alias(name))


def rates_by(df: DataFrame, keys: Sequence[str], flags: Mapping[str, str], count_name: str = "n") -> DataFrame:
    """Per key combination: the row count and the mean of each flag under its mapped name."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.avg(F.col(flag)).alias(alias) for flag, alias in flags.items()],
    )


def flag_rates_long(df: DataFrame, keys: Sequence[str], flags: Sequence[str] | None = None) -> DataFrame:
    """Prevalence of every flag per key combination, one row per (keys, flag).

    Columns: the keys, ``flag``, ``cases`` (sum of non-null values), ``n`` (rows where the flag is
    not null) and ``rate`` (cases / n, null when n is 0). One aggregate computes every flag's sum
    and count in a single pass; the long form is produced from its output rows.
    """
    flags = list(flags) if flags is not None else flag_columns(df)
    aggs = []
    for i, flag in enumerate(flags):
        aggs.append(total(flag).alias(f"__cases{i}"))
        aggs.append(F.count(F.col(flag)).alias(f"__n{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(flag).alias("flag"),
                F.col(f"__cases{i}").alias("cases"),
                F.col(f"__n{i}").alias("n"),
                F.try_divide(F.col(f"__cases{i}").cast("double"), F.col(f"__n{i}")).alias("rate"),
            )
            for i, flag in enumerate(flags)
        ]
    )
    return wide.select(*keys, F.inline(entries))


def key_violations(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Key values held by more than one row, with their row counts; null is one value."""
    return count_by(df, key, name).where(F.col(name) > 1)


def unpivot_row(df: DataFrame, columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn each named column of every row into a (name, value) row."""
    return df.unpivot([], list(columns), name_col, value_col)


def share_of_total(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's total and its share of the sum of the totals (not of rows).

    Rows ``name, n, share``; the share is null when the totals sum to 0.
    """
    totals = df.agg(*[total(c).alias(f"__t{i}") for i, c in enumerate(columns)])
    grand = sum((F.coalesce(F.col(f"__t{i}"), F.lit(0)) for i in range(len(columns))), F.lit(0))
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("name"),
                F.col(f"__t{i}").alias("n"),
                F.try_divide(F.col(f"__t{i}").cast("double"), F.nullif(grand, F.lit(0))).alias("share"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select(F.inline(entries))


def reconcile_counts(left: DataFrame, right: DataFrame, key: str, left_name: str = "n_left", right_name: str = "n_right") -> DataFrame:
    """Compare two grouped counts of the same key: ``key``, both counts (0 when absent), ``matches``.

    ``left`` and ``right`` hold ``key`` and a count column named ``left_name`` / ``right_name``.
    Keys meet null-safely, so a null group on one side matches the null group on the other.
    """
    r = right.withColumnRenamed(key, "__right_key")
    joined = left.join(r, left[key].eqNullSafe(r["__right_key"]), "full")
    n_left = F.coalesce(F.col(left_name), F.lit(0)).cast("bigint")
    n_right = F.coalesce(F.col(right_name), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(left[key], F.col("__right_key")).alias(key),
        n_left.alias(left_name),
        n_right.alias(right_name),
        (n_left == n_right).alias("matches"),
    )
