"""Ordered cuts and reshaping: previews, top-k rankings, labelled totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.functions.columns import readable_label
from cohortkit.operators.aggregate import prefix_totals, unpivot_row
from cohortkit.schema import FLAG_PREFIX, flag_columns


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n sort, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, missing values last, ties by ``tie_break``."""
    return df.orderBy(F.desc_nulls_last(by), *[F.asc(c) for c in tie_break]).limit(k)


def flag_totals_long(df: DataFrame, prefix: str = FLAG_PREFIX, name_col: str = "disease", value_col: str = "n") -> DataFrame:
    """Total of every flag column as one row per flag (``name_col``, ``value_col``)."""
    flags = flag_columns(df, prefix)
    return unpivot_row(prefix_totals(df, prefix), flags, name_col, value_col)


def top_flags(df: DataFrame, k: int = 10, prefix: str = FLAG_PREFIX) -> DataFrame:
    """The ``k`` flags with the largest totals under readable names.

    Columns ``rank`` (from 1), ``disease`` and ``n``; ties go by column name ascending and a null
    total ranks last.
    """
    long = flag_totals_long(df, prefix, "__flag", "n")
    ranked = top_k(long, "n", k, ["__flag"])
    # The ranked input has at most k rows, so this unpartitioned window sorts k rows.
    w = Window.orderBy(F.desc_nulls_last("n"), F.asc("__flag"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        readable_label(F.col("__flag"), prefix).alias("disease"),
        F.col("n").cast("bigint").alias("n"),
    )
