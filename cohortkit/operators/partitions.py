"""How rows are dealt out over tasks before a step that holds them in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dealt_out(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` over ``spark.sql.shuffle.partitions`` tasks by a hash of ``columns``.

    The number is given outright, so that adaptive execution does not merge the parts again: it
    goes by their compressed size, and rows take many times more memory than that.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
