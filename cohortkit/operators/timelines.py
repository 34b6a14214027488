"""Records of one key ordered in time: the newest as of a moment, versions, and survival curves.

A key's own records meet in one task where their order matters, so callers leave out placeholder keys
that stand for many. Where an aggregate can find the answer, it does, combining before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.workspace import new_run_folder


def newest_as_of(asked: DataFrame, records: DataFrame, key: str, moment: str, known_at: str, newest_by: Sequence[str]) -> DataFrame:
    """Each row of ``asked`` with the newest record of its ``key`` that was known at its ``moment``.

    A record is known from ``known_at`` on; the newest is the last by ``newest_by``, which must tell all
    but exact copies apart. The columns of ``records`` other than the key are null where no record was
    known, as for a null key. Rows of ``asked`` must differ.
    """
    others = [c for c in records.columns if c != key]
    record = F.struct(*newest_by, F.struct(*others).alias("all"))
    known = records.select(F.col(key).alias("of"), F.col(known_at).alias("from"), record.alias("record"))
    met = asked.join(known, (F.col(key) == F.col("of")) & (F.col("from") <= F.col(moment)), "left")
    newest = met.groupBy(*asked.columns).agg(F.max_by("record.all", F.struct(*[f"record.{c}" for c in newest_by])).alias("newest"))
    return newest.select(*asked.columns, *[F.col(f"newest.{c}").alias(c) for c in others])


def versions(records: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """Dated versions of each key's ``values``: ``valid_from`` and ``valid_to``, null for the newest.

    ``records`` must hold one row per key and time. Neighbours with equal values are one version.
    """
    by_time = Window.partitionBy(key).orderBy(time)
    state = F.struct(*values)
    changed = records.withColumn("before", F.lag(state).over(by_time)).where(~F.col("before").eqNullSafe(state))
    return changed.select(key, *values, F.col(time).alias("valid_from"), F.lead(time).over(by_time).alias("valid_to"))


def episodes(records: DataFrame, key: str, time: str, most_days: int) -> DataFrame:
    """Group each key's records where no more than ``most_days`` pass between one and the next.

    Returns ``key, episode`` (from 1), ``started_at, ended_at, n_records``. Records with equal times count once.
    """
    by_time = Window.partitionBy(key).orderBy(time)
    gap = F.unix_micros(time) - F.unix_micros(F.lag(time).over(by_time))
    starts = records.select(key, time).distinct().withColumn("new", F.coalesce(gap > most_days * 86_400_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("episode", F.sum("new").over(by_time).cast("int"))
    return numbered.groupBy(key, "episode").agg(F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.count("*").alias("n_records"))


def rate_shifts(daily: DataFrame, group: str, day: str, n: str, hits: str) -> DataFrame:
    """For each ``group``, the day from which its rate of ``hits`` among ``n`` was higher, by greatest likelihood.

    ``daily`` has one row per group and day. Returns ``group, shift_day, rate_before, rate_after, evidence``:
    twice the gain in log likelihood over one rate for all days. Groups whose rate never rose are left out.
    """
    by_day = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    sums = daily.select(
        group, day, F.sum(n).over(by_day).alias("n1"), F.sum(hits).over(by_day).alias("k1"), F.sum(n).over(whole).alias("n0"), F.sum(hits).over(whole).alias("k0")
    ).withColumns({"n2": F.col("n0") - F.col("n1"), "k2": F.col("k0") - F.col("k1")})

    def fit(i: int) -> Column:
        total, k = F.col(f"n{i}"), F.col(f"k{i}")
        return sum((F.when(x > 0, x * F.log(x / total)).otherwise(0.0) for x in (k, total - k)), F.lit(0.0))

    rates = sums.where("n1 > 0 and n2 > 0").withColumns({"before": F.expr("k1 / n1"), "after": F.expr("k2 / n2"), "evidence": 2 * (fit(1) + fit(2) - fit(0))})
    best = F.max_by(F.struct(day, "before", "after", "evidence"), F.struct("evidence", -F.unix_date(day))).alias("best")
    found = rates.where("after > before").groupBy(group).agg(best)
    return found.select(group, F.col(f"best.{day}").alias("shift_day"), F.col("best.before").alias("rate_before"), F.col("best.after").alias("rate_after"), "best.evidence")


class History:
    """A folder with the dated versions of every key, to which later deliveries can be added.

    Each delivery adds a folder of its own records and one with the new versions of the keys it
    touches. What was written before stays as it is; of a key's versions only those of the last delivery
    that touched it count. So an interrupted delivery can be written again.
    """

    def __init__(self, path: str, key: str, time: str, arrival: Sequence[str], values: Sequence[str]):
        self.path, self.key, self.time, self.arrival, self.values = path, key, time, list(arrival), list(values)

    def add(self, rows: DataFrame, delivery: int) -> None:
        """Add the ``rows`` of the delivery numbered ``delivery``; numbers must ascend.

        Of a key's records with equal time the last to arrive counts, whichever delivery brings it.
        """
        spark = rows.sparkSession
        rows.select(self.key, self.time, *self.arrival, *self.values).write.mode("overwrite").parquet(f"{self.path}/records/delivery={delivery}")
        records = spark.read.parquet(f"{self.path}/records").where(F.col("delivery") <= delivery)
        touched = records.where(F.col("delivery") == delivery).select(self.key).distinct()
        last = F.max_by(F.struct(*self.values), F.struct(*self.arrival)).alias("last")
        by_time = records.join(touched, self.key, "left_semi").groupBy(self.key, self.time).agg(last)
        found = versions(by_time.select(self.key, self.time, "last.*"), self.key, self.time, self.values)
        found.write.mode("overwrite").parquet(f"{self.path}/versions/delivery={delivery}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current versions of all keys."""
        found = spark.read.parquet(f"{self.path}/versions")
        last = found.groupBy(F.col(self.key).alias("of")).agg(F.max("delivery").alias("last"))
        current = found.join(last, (F.col(self.key) == F.col("of")) & (F.col("delivery") == F.col("last")))
        return current.select(self.key, *self.values, "valid_from", "valid_to")


def survival(followed: DataFrame, group: str, day: str, event: str) -> DataFrame:
    """Kaplan-Meier curve per ``group`` from one row per subject: follow-up in days, and whether it ended in an event.

    Subjects are counted per day first, so that only one row per group and day is ordered. Returns
    ``group, day, n_at_risk, n_new, survival`` for the days with events.
    """
    days = followed.groupBy(group, day).agg(F.count("*").alias("n"), F.count_if(event).alias("n_new"))
    by_day = Window.partitionBy(group).orderBy(day)
    at_risk = F.sum("n").over(Window.partitionBy(group).orderBy(F.desc(day)))
    steps = days.withColumn("n_at_risk", at_risk).where("n_new > 0")
    return steps.select(group, day, "n_at_risk", "n_new", F.product(1 - F.col("n_new") / F.col("n_at_risk")).over(by_day).alias("survival"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
