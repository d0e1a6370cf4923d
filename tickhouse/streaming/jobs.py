"""Structured Streaming jobs over the price topic and the landed feed.

Every job reads an unbounded source, processes each micro-batch with
built-in DataFrame operators inside ``foreachBatch``, and writes through an
idempotent sink (see :mod:`tickhouse.streaming.sinks`), so that a retried
batch, a restart on the same checkpoint, or a record landed twice never adds
a row twice. Ingest has no watermark: late ticks are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tickhouse.functions import parsing as P
from tickhouse.operators import feed as FD
from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.operators import quotes as Q
from tickhouse.sources import topic as TP
from tickhouse.storage import rebalanced
from tickhouse.streaming import sinks
from tickhouse.streaming.state import BatchState

ONE_SECOND = {"processingTime": "1 second"}
ONE_MINUTE = {"processingTime": "1 minute"}
TICK_LOG_COLUMNS = ("seq", "id", "currency", "price", "ts", "event_time", "dt")


def start_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query that gives each micro-batch and its number to ``handler``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or ONE_SECOND)).start()


def split_batch(batch: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Ticks (tick-log layout) and rejects (with arrival day) of one batch of records."""
    parsed = I.parse_narrow(batch, keep=("record_ts",)) if parsed is None else parsed
    ticks = I.with_row_key(I.ticks_of(parsed, keep=("record_ts",))).select(
        "seq", "id", "currency", "price", "ts", "event_time", "record_ts", F.to_date("event_time").alias("dt"))
    rejects = I.rejects_of(parsed, keep=("record_ts", F.to_date("record_ts").alias("day")))
    return ticks, rejects


def ingest(records: DataFrame, tick_log: str, reject_log: str, checkpoint: str,
           trigger: dict | None = None) -> StreamingQuery:
    """Append every record's tick to a log partitioned by dt, and its reject to a quarantine log.

    No de-duplication by key happens here; a seq is written once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = I.parse_narrow(batch.select("seq", "value", "record_ts"), keep=("record_ts",)).persist()
        ticks, rejects = split_batch(batch, parsed)
        sinks.append_new(spark, ticks, tick_log, key="seq", part="dt", prune="record_ts")
        sinks.append_new(spark, rejects, reject_log, key="seq", part="day", prune="record_ts")
        parsed.unpersist()
    return start_batches(records, handle, checkpoint, trigger)


HOUR_COLUMN = "h"


def _with_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn(HOUR_COLUMN, F.floor(F.unix_seconds("event_time") / F.lit(3600)))


def _resolve_hours(rows: DataFrame) -> DataFrame:
    return _with_hour(K.keyed_rows(rows))


def upsert(records: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the keyed tick table current: per (currency, event_time) the highest seq wins.

    The table is partitioned by the hour of event_time (column ``h``, beside
    ``dt``), and only the hours a batch touches are rewritten: usually the
    last one or two, plus the hours of late ticks. Replaying a batch leaves
    the table unchanged. A rewrite still costs whole hours, so this runs on a
    slower trigger (one minute by default) than the one-second tick log,
    which readers needing the newest ticks resolve with last-write-wins.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = _with_hour(K.keyed_rows(I.project_ticks_all_copies(batch)))
        sinks.merge_partitions(batch.sparkSession, keyed, table_path, _resolve_hours, part=HOUR_COLUMN)
    return start_batches(records, handle, checkpoint, trigger or ONE_MINUTE)


def _second_summaries(ticks: DataFrame) -> DataFrame:
    """First and last tick per (currency, second).

    The first is the minimum of (event_time, -seq): the earliest key, written
    last. The last is the maximum of (event_time, seq). Both merge across
    batches with the same orderings, so resolving repeated keys by highest
    seq needs no other state.
    """
    return ticks.groupBy("currency", F.unix_seconds("event_time").alias("sec")).agg(
        F.min(F.struct("event_time", (-F.col("seq")).alias("neg_seq"), "price")).alias("first"),
        F.max(F.struct("event_time", "seq", "price")).alias("last"))


def quote(records: DataFrame, minutes: int, quote_path: str, state_path: str, checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Keep every symbol's quote over the last N minutes current; late ticks count.

    State is the per-second first and last tick within N minutes of the
    anchor (the newest tick seen). The anchor never moves back, so older
    seconds can never re-enter a window and are dropped: the state holds at
    most 60 N + 1 rows per symbol. Each batch writes a new state version
    (replacing it on retry) and overwrites the quote table.
    """
    versions = BatchState(state_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _second_summaries(I.project_ticks_all_copies(batch))
        known = fresh.unionByName(versions.before(batch.sparkSession, batch_id, fresh.schema))
        merged = known.groupBy("currency", "sec").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        anchor_s = F.unix_seconds(merged.agg(F.max("last.event_time")).scalar())
        state = versions.save(merged.where(F.col("sec") >= anchor_s - F.lit(60 * minutes)), batch_id)
        quotes = state.groupBy("currency").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
            "currency", F.col("first.price").alias("first_price"), F.col("last.price").alias("current_price"),
            P.render_time("last.event_time").alias("ts"))
        Q.with_change(quotes).write.mode("overwrite").parquet(quote_path)
    return start_batches(records, handle, checkpoint, trigger)


def publish_feed(messages: DataFrame, channels: DataFrame, topic: str, checkpoint: str,
                 trigger: dict | None = None, **kafka: str) -> StreamingQuery:
    """Streaming producer: stamp and encode kept messages and append them to the topic.

    Stamps come from each message's own receipt time, so messages of one
    micro-batch keep distinct stamps. ``topic`` is a topic folder, where a seq is
    published once. With options of the Kafka sink in ``kafka`` it is the name of a
    Kafka topic, which gets the lines of a retried batch again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = FD.to_wire_lines(batch, channels)
        if kafka:
            TP.publish(lines, None, fmt="kafka", topic=topic, **kafka)
        else:
            TP.append_new(batch.sparkSession, lines, topic)
    return start_batches(messages, handle, checkpoint, trigger)


def _hour_of(column: str):
    return F.floor(F.unix_seconds(column) / F.lit(3600))


def _recount(spark: SparkSession, log_path: str, log_schema, counts_path: str, counts_schema, day: str,
             time_column: str, days: list, ranges: list, keys: tuple[str, ...]) -> None:
    """Replace the counts of the batch's hours with a recount of those hours from the log.

    The log is read only for the batch's days and hours (partition filter and
    pushed time ranges), and the counts of other hours of those days carry
    over, so a batch reads about its own size and the counts always equal the
    log, also after a retried batch.
    """
    window = sinks.existing_rows(spark, log_path, day, days, log_schema, time_column, ranges)
    if window is None:
        return
    fresh = window.groupBy(day, HOUR_COLUMN, *keys).agg(F.count(F.lit(1)).alias("n"))
    kept = sinks.existing_rows(spark, counts_path, day, days, counts_schema)
    if kept is not None:
        fresh = kept.where(~sinks.in_hours(HOUR_COLUMN, ranges)).unionByName(fresh)
    counts = fresh.select(*counts_schema.fieldNames())
    counts.persist()
    counts.count()
    rebalanced(counts, day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(counts_path)
    counts.unpersist()


def count_rejects(records: DataFrame, reject_log: str, counts_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Running count of rejected lines per (arrival day, reason).

    Rejects are appended once per seq to a log partitioned by arrival day.
    The counts of the hours a batch touches are recounted from the log (only
    those hours are read) and replaced; counts are kept per (day, hour,
    reason) and readers sum them per (day, reason). They always equal the
    log, also after a retried batch.
    """
    counts_schema = StructType([StructField("reason", StringType()), StructField(HOUR_COLUMN, LongType()),
                                StructField("n", LongType()), StructField("day", DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, rejects = split_batch(batch.select("seq", "value", "record_ts"))
        rejects = rejects.withColumn(HOUR_COLUMN, _hour_of("record_ts")).persist()
        days, ranges = sinks.days_and_hours(rejects, "day", "record_ts")
        sinks.append_new(spark, rejects, reject_log, key="seq", part="day", prune="record_ts")
        if days:
            _recount(spark, reject_log, rejects.schema, counts_path, counts_schema, "day", "record_ts",
                     days, ranges, ("reason",))
        rejects.unpersist()
    return start_batches(records, handle, checkpoint, trigger or ONE_MINUTE)


def count_keys(records: DataFrame, keys_path: str, counts_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Keep the number of distinct (currency, event_time) keys current.

    New keys are appended to a key set partitioned by dt. The counts of the
    hours a batch touches are recounted from it (only those hours are read)
    and replaced; the table count is the sum of all counts, which always
    equals the key set, also after a retried batch.
    """
    counts_schema = StructType([StructField(HOUR_COLUMN, LongType()), StructField("n", LongType()),
                                StructField("dt", DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = I.project_ticks_all_copies(batch).select(
            "currency", "event_time", _hour_of("event_time").alias(HOUR_COLUMN), F.to_date("event_time").alias("dt"))
        keys = keys.distinct().persist()
        days, ranges = sinks.days_and_hours(keys, "dt", "event_time")
        sinks.append_new(spark, keys, keys_path, key=("currency", "event_time"), part="dt", prune="event_time")
        if days:
            _recount(spark, keys_path, keys.schema, counts_path, counts_schema, "dt", "event_time",
                     days, ranges, ())
        keys.unpersist()
    return start_batches(records, handle, checkpoint, trigger or ONE_MINUTE)


def subscribe(records: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy the topic's records (seq, value, record_ts) to a sink as they arrive, each seq once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "value", "record_ts", F.to_date("record_ts").alias("day"))
        sinks.append_new(batch.sparkSession, rows, sink_path, key="seq", part="day", prune="record_ts")
    return start_batches(records, handle, checkpoint, trigger)
