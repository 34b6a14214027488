"""One-to-one matching of cases with controls that are alike by a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.timelines import stored

#: Rows that meet in one group on average, at most.
GROUP_ROWS = 100_000


def matched_pairs(people: DataFrame, key: str, case: str, score: str, widths: Sequence[float]) -> DataFrame:
    """Give cases a control of their own with a close ``score``: ``case_id, control_id``, null if none is left.

    In each round cases and controls are dealt to buckets of scores, one width wide, and paired within
    them at random; who is left goes on to the next, wider round. Very full buckets are split further, anew in each
    round. A pair's scores so differ by less than the last of ``widths``. ``people`` must have one row
    per ``key``; the same input gives the same pairs.
    """
    rest = stored(people.select(F.col(key).alias("id"), F.col(case).cast("boolean").alias("case"), F.col(score).alias("score")), "matching_people")
    n = rest.count()
    pairs = []
    for i, width in enumerate(widths):
        bucket = F.floor(F.col("score") / width)
        draw = F.xxhash64("id", F.lit(i))
        dealt = rest.withColumns({"bucket": bucket, "part": F.pmod(draw, F.lit(1 + n // GROUP_ROWS)), "draw": draw})
        group = ["bucket", "part"]
        placed = dealt.withColumn("place", F.row_number().over(Window.partitionBy(*group, "case").orderBy("draw", "id")))
        controls = placed.where("not case").select(*group, "place", F.col("id").alias("control_id"))
        pairs.append(stored(placed.where("case").join(controls, [*group, "place"]).select(F.col("id").alias("case_id"), "control_id"), "matching_pairs"))
        used = pairs[-1].select(F.explode(F.array("case_id", "control_id")).alias("id"))
        rest = stored(rest.join(used, "id", "left_anti"), "matching_rest")
    found = rest.where("case").select(F.col("id").alias("case_id"), F.lit(None).cast(people.schema[key].dataType).alias("control_id"))
    for p in pairs:
        found = found.unionByName(p)
    return found


def group_differences(people: DataFrame, pairs: DataFrame, key: str, case: str, traits: Sequence[str]) -> DataFrame:
    """How far cases and controls differ in each trait, before and after matching, in standard deviations.

    One row per trait; deviations are over all ``people``. Null where a group is empty or all are equal.
    """
    roles = pairs.where("control_id is not null").select(F.explode(F.array("case_id", "control_id")).alias("paired"))
    both = people.join(roles, F.col(key) == F.col("paired"), "left")

    def difference(trait: str, among: Column) -> Column:
        value, is_case = F.col(trait).cast("double"), F.col(case).cast("boolean")
        return F.try_divide(F.avg(F.when(among & is_case, value)) - F.avg(F.when(among & ~is_case, value)), F.stddev_pop(value))

    rows = [F.struct(F.lit(t).alias("trait"), difference(t, F.lit(True)).alias("before"), difference(t, F.col("paired").isNotNull()).alias("after")) for t in traits]
    return both.agg(F.array(*rows).alias("all")).select(F.inline("all"))
