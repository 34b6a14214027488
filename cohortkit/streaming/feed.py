"""Structured Streaming jobs over a landing folder where feed or extract files arrive.

Every job keeps its progress in a checkpoint folder, so it can be stopped at any point and
restarted: files already committed are not read again. Jobs that write more than one output, or
merge into a store, use ``foreachBatch`` and write each micro-batch to a folder named after its
batch id with overwrite, so a batch that is replayed after a failure replaces its own output
instead of adding to it. The ``read_*`` helpers give the final tables from those folders.

The landing folder must receive files in arrival order (the file source takes the oldest files
first); each file is one delivery and may hold copies of earlier lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from cohortkit.functions.columns import age_band, utc_date
from cohortkit.operators.keyed import first_per_key, unstored_few
from cohortkit.schema import LINE_KEY, MAIN_FLAG_SHORT_NAMES, MAIN_FLAGS
from cohortkit.sources.extracts import parse_extracts, quarantined, typed_rows
from cohortkit.sources.store import LOAD_COL

BATCH_COL = "batch_id"
DAY_MICROS = 86_400_000_000


# Delivery files per micro-batch. Each micro-batch pays fixed planning and commit costs, so one
# file per batch wastes a cluster; results do not depend on it (copies are removed exactly within
# a batch, and a watermark only advances between batches, so larger batches never drop more).
FILES_PER_TRIGGER = 64

# Extracts are small files that come in great numbers, so their micro-batches are sized by content.
EXTRACT_BYTES_PER_TRIGGER = 4 * 1024**3


def feed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The feed files of a landing folder as a stream, oldest files first; ``None`` takes all that are there at once."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def extract_stream(spark: SparkSession, landing: str, bytes_per_trigger: int = EXTRACT_BYTES_PER_TRIGGER) -> DataFrame:
    """Whole CSV extract files of a landing folder as a stream of (file_name, content)."""
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .load(landing)
    )
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COL}={batch_id}"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything written by a ``foreachBatch`` job to ``path``, with each row's ``batch_id``."""
    full = StructType([*schema.fields]).add(BATCH_COL, "long")
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def is_late(max_delay_hours: float = 24.0):
    """Predicate: the row arrived more than ``max_delay_hours`` after it was recorded."""
    limit = int(max_delay_hours * 3_600_000_000)
    return (F.unix_micros("received_at") - F.unix_micros("recorded_at")) > F.lit(limit)


def _write_new_lines(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the lines of a micro-batch that no earlier one has written to ``path``; returns them.

    Copies of a line share their ``received_at``, so only rows written for the delivery times of this
    batch can hold one. No watermark is needed, and no line is lost however late its file comes.
    """
    times = batch.agg(F.min("received_at"), F.max("received_at")).first()
    written = read_batches(batch.sparkSession, path, batch.schema)
    earlier = written.where((F.col(BATCH_COL) < batch_id) & F.col("received_at").between(*[F.lit(t) for t in times])).select(*LINE_KEY)
    _write_batch(batch.dropDuplicates([*LINE_KEY]).join(earlier, [*LINE_KEY], "left_anti").select(*batch.columns), path, batch_id)
    return batch.sparkSession.read.schema(batch.schema).parquet(_batch_folder(path, batch_id))


def dedup_redeliveries(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Drop lines whose (source_file, line_no) has already passed; write the rest once each.

    Read the result with :func:`read_batches`.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_new_lines(batch, output, batch_id)

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def split_late(stream: DataFrame, on_time: str, quarantine: str, checkpoint: str, max_delay_hours: float = 24.0) -> StreamingQuery:
    """Send on-time rows to ``on_time`` and late rows, with ``delay_hours``, to ``quarantine``."""
    late = is_late(max_delay_hours)
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / F.lit(3_600_000_000.0)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.where(~late), on_time, batch_id)
        _write_batch(batch.where(late).withColumn("delay_hours", delay), quarantine, batch_id)
        batch.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_case_counts(stream: DataFrame, output: str, checkpoint: str, max_delay_hours: float = 24.0) -> StreamingQuery:
    """Per day recorded: records and new cases of the four main diagnoses, late rows excluded.

    Late rows are filtered out and copies dropped by comparison with the lines counted before, which
    are kept in ``<output>_lines``. A record dated in the future therefore affects its own day only.
    A day is final once deliveries are ``max_delay_hours`` past its end. Each micro-batch writes its
    per-day partial counts; :func:`read_daily_case_counts` adds them up.
    """
    on_time = stream.where(~is_late(max_delay_hours)).select(*LINE_KEY, "received_at", "recorded_at", *MAIN_FLAGS)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = _write_new_lines(batch, f"{output}_lines", batch_id)
        partial = lines.groupBy(utc_date("recorded_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n_records"),
            *[F.sum(F.col(f).cast("bigint")).alias(MAIN_FLAG_SHORT_NAMES[f]) for f in MAIN_FLAGS],
        )
        _write_batch(partial, output, batch_id)

    return on_time.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()


DAILY_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("n_records", LongType())]
    + [StructField(MAIN_FLAG_SHORT_NAMES[f], LongType()) for f in MAIN_FLAGS]
)


def read_daily_case_counts(spark: SparkSession, output: str) -> DataFrame:
    """The daily counts so far: the micro-batches' partial counts added up per day."""
    partials = read_batches(spark, output, DAILY_SCHEMA)
    return partials.groupBy("day").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("hypertension", "diabetes", "obesity", "heart_failure")],
    )


def running_band_prevalence(stream: DataFrame, output: str, checkpoint: str, flag: str = "dx_hypertension") -> StreamingQuery:
    """Rate of ``flag`` per age band over everything seen so far, replaced after each batch."""
    rates = stream.groupBy(age_band("age").alias("age_group")).agg(
        F.avg(F.col(flag)).alias("hypertension_rate"), F.count(F.col(flag)).alias("n")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return rates.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode("complete").trigger(availableNow=True).start()


def keyed_ingest(
    spark: SparkSession,
    stream: DataFrame,
    store: str,
    checkpoint: str,
    key: str,
    order_by: Sequence[str],
    to_document: Callable[[DataFrame], DataFrame],
    max_broadcast_keys: int = 1_000_000,
) -> StreamingQuery:
    """Insert streamed rows into a store under a unique key; stored documents never change.

    Within a micro-batch the first arrival per key is taken; it is inserted when no stored
    document holds its key. Each batch writes its inserts to the store folder
    ``load_id=stream-<batch id>``, replacing that folder when a batch is replayed, and the lookup
    of taken keys leaves that folder out, so a replay inserts exactly what the first attempt did.

    A micro-batch holds few keys next to the store: when it has at most ``max_broadcast_keys``
    distinct keys they are broadcast and the store is only scanned, not shuffled, per batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:012d}"
        current = spark.read.parquet(store).where(F.col(LOAD_COL) != F.lit(tag)).drop(LOAD_COL)
        candidates = first_per_key(batch, key, order_by).persist()
        inserts = to_document(unstored_few(candidates, current, key, max_broadcast_keys))
        inserts.write.mode("overwrite").parquet(f"{store}/{LOAD_COL}={tag}")
        candidates.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def extract_ingest(
    stream: DataFrame,
    schema: StructType,
    rows_out: str,
    quarantine_out: str,
    checkpoint: str,
) -> StreamingQuery:
    """Parse streamed CSV extracts under ``schema``; typed rows and quarantined records per batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_extracts(batch, schema).persist()
        _write_batch(typed_rows(parsed, schema), rows_out, batch_id)
        _write_batch(quarantined(parsed), quarantine_out, batch_id)
        parsed.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def diagnosis_alerts(
    stream: DataFrame, documents: DataFrame, output: str, checkpoint: str, key: str, flags: Sequence[str], max_broadcast_keys: int = 1_000_000
) -> StreamingQuery:
    """Write an alert when a patient known to be without a diagnosis is first reported with it.

    What is known of a patient comes from the stored ``documents`` and from all rows that arrived
    before. It is kept in ``<output>_known``: per patient and micro-batch one number with a bit for every
    diagnosis reported absent, and one for those present. A micro-batch looks up its own patients there
    and adds what it brings. Rows without a key must be left out of ``stream``, and placeholder keys too.
    Read the alerts with :func:`read_batches` and ``ALERT_SCHEMA`` after the key.
    """
    arrival = ["received_at", "source_file", "line_no"]
    known_path = f"{output}_known"

    def bits(is_set: Callable[[str], Column]) -> Column:
        return reduce(Column.bitwiseOR, [F.when(is_set(f), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(flags)])

    stored = documents.where(F.col(key).isNotNull()).select(key, bits(lambda f: F.col(f) == 0).alias("absent"), bits(lambda f: F.col(f) == 1).alias("present"))
    known_schema = stored.schema
    _write_batch(stored, known_path, -1)

    def process(batch: DataFrame, batch_id: int) -> None:
        first = [F.min(F.when(F.col(f) == value, F.struct(*arrival, "recorded_at"))).alias(f"{f}_{value}") for f in flags for value in (0, 1)]
        brought = batch.groupBy(key).agg(*first).persist()
        patients = brought.select(key)
        if patients.count() <= max_broadcast_keys:
            patients = F.broadcast(patients)
        earlier = read_batches(batch.sparkSession, known_path, known_schema).where(F.col(BATCH_COL) < batch_id)
        known = earlier.join(patients, key, "left_semi").groupBy(key).agg(F.bit_or("absent").alias("absent"), F.bit_or("present").alias("present"))
        both = brought.join(known, key, "left").na.fill(0, ["absent", "present"])
        alerts = []
        for i, f in enumerate(flags):
            was_absent = F.getbit("absent", F.lit(i)) == 1
            new = (F.getbit("present", F.lit(i)) == 0) & F.col(f"{f}_1").isNotNull() & (was_absent | F.coalesce(F.col(f"{f}_0") < F.col(f"{f}_1"), F.lit(False)))
            alerts.append(F.when(new, F.struct(F.lit(f).alias("diagnosis"), f"{f}_1.source_file", f"{f}_1.line_no", f"{f}_1.recorded_at", f"{f}_1.received_at")))
        _write_batch(both.select(key, F.inline(F.array_compact(F.array(*alerts)))), output, batch_id)
        news = brought.select(key, *[bits(lambda f, v=v: F.col(f"{f}_{v}").isNotNull()).alias(name) for v, name in ((0, "absent"), (1, "present"))])
        _write_batch(news, known_path, batch_id)
        brought.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


ALERT_SCHEMA = StructType(
    [
        StructField("diagnosis", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("recorded_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)


def closed_episodes(stream: DataFrame, output: str, checkpoint: str, key: str, quiet_days: int = 30, late_days: int = 90) -> StreamingQuery:
    """Group each key's streamed records into episodes and write an episode once it can no longer grow.

    An episode ends when more than ``quiet_days`` pass without a record. It is written when the newest
    record seen is ``late_days`` past that end, so a record that arrives no later than that after it was
    recorded always finds its episode; later ones may be dropped. Only the records and episodes of
    that span are kept as state. Records with equal times count once. Records dated after their delivery are left out,
    since one of them would close the episodes of everyone else. Rows without a key, and placeholder keys, must
    be left out of ``stream``. Read the episodes with :func:`read_batches` and ``EPISODE_SCHEMA`` after the key.
    """
    dated = stream.where(F.col("recorded_at") <= F.col("received_at")).select(key, "recorded_at")
    once = dated.withWatermark("recorded_at", f"{late_days} days").dropDuplicates([key, "recorded_at"])
    grouped = once.groupBy(key, F.session_window("recorded_at", f"{quiet_days} days")).agg(
        F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"), F.count("*").alias("n_records")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.drop("session_window"), output, batch_id)

    return grouped.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()


EPISODE_SCHEMA = StructType([StructField("started_at", TimestampType()), StructField("ended_at", TimestampType()), StructField("n_records", LongType())])
