"""Broadcasting small tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The rows are fetched once (at most ``max_rows + 1``) and the table is rebuilt from them, so
    its size is known rather than estimated and it is not computed a second time. Beyond the
    bound the table is returned unchanged and the join stays a shuffle join, which adaptive
    execution can still turn into a broadcast or split when skewed. The flag says which happened.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df, False
    small = df.sparkSession.createDataFrame(rows, df.schema)
    return F.broadcast(small), True
