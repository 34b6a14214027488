"""Cleaning steps for raw record tables.

The standard cleaning keeps one row of each set of rows equal in every column, drops rows that
miss any value, truncates ages to integers and fills numeric nulls with zero, in that order. The
order matters: copies are removed before truncation, so two cleaned rows can still be equal
(ages 45.2 and 45.9 on otherwise equal rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortkit.operators.partitions import dealt_out


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns in the given order."""
    return df.select(*columns)


def select_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """The columns whose names start with ``prefix`` (case-sensitive), in table order."""
    return df.select(*[c for c in df.columns if c.startswith(prefix)])


def filter_above(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Rows with ``column`` strictly above ``bound``; missing values are dropped."""
    return df.where(F.col(column) > F.lit(bound))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row for each set of rows equal in every column (null equals null, NaN equals NaN).

    Rows are dealt out by their hash before they are compared. Nearly all rows of a record table
    differ, so comparing them as they are read would only hold a whole input split in memory.
    """
    return dealt_out(df, df.columns).dropDuplicates()


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in any column (or in ``subset``) and no NaN in a floating column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def truncate_to_int(df: DataFrame, columns: Sequence[str] = ("age",)) -> DataFrame:
    """Cast ``columns`` to int, truncating toward zero (45.9 gives 45, -1.9 gives -1).

    Null and NaN give null; the other columns and the column order are unchanged.
    """
    out = {}
    for c in columns:
        field = df.schema[c]
        col = F.col(c)
        if field.dataType.typeName() in ("double", "float"):
            col = F.when(~F.isnan(col), col)
        out[c] = col.cast("int")
    return df.withColumns(out)


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null (and NaN) in every numeric column with ``value``; text columns keep nulls."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.na.fill(value, subset=numeric) if numeric else df


def clean_records(df: DataFrame, int_columns: Sequence[str] = ("age",)) -> DataFrame:
    """The standard cleaning: drop copies, drop incomplete rows, truncate, fill numeric nulls.

    Dropping incomplete rows commutes with dropping copies (equal rows are equally complete), and
    Catalyst pushes that filter below the distinct aggregate, so incomplete rows are removed before
    the one shuffle this cleaning needs.
    """
    return (
        df.transform(drop_duplicate_rows)
        .transform(drop_incomplete_rows)
        .transform(truncate_to_int, int_columns)
        .transform(fill_numeric)
    )
