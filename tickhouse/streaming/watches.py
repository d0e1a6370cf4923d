"""Streaming jobs that publish a finding once, when it is certain.

Records arrive in the order of their arrival times. The newest arrival time is
the jobs' clock, so what they publish depends on the records alone and not on
how these were cut into micro-batches. Each job keeps only what later records
can still change. A retried batch and a record landed twice add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickhouse.operators import ingest as I
from tickhouse.streaming import sinks
from tickhouse.streaming.jobs import start_batches
from tickhouse.streaming.state import BatchState

SECOND_US = 1_000_000
PENDING_TICKS = "currency string, event_time timestamp, price double, seq bigint"
LAST_SEEN = "currency string, last bigint"
DELIVERIES = "seq bigint, msg_id string, channel string, data string, received_at timestamp"


def minute_of(time: str) -> Column:
    """The start of the UTC minute of a time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 60) * 60)


def candles(records: DataFrame, candle_path: str, late_path: str, state_path: str, checkpoint: str,
            wait_seconds: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Publish each symbol's minute candle once, when no tick can change it any more.

    A candle closes ``wait_seconds`` after its minute. Ticks that arrive before
    count; of those with one event_time, the one with the highest seq. Later ones go to
    a table of their own. The job keeps the ticks of open candles only. A tick
    whose time lies in the future waits until its minute has passed.
    """
    state = BatchState(state_path)
    closes = F.unix_micros(minute_of("event_time")) + (60 + wait_seconds) * SECOND_US

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = I.parse_narrow(batch, keep=("record_ts",)).persist()
        now = parsed.agg(F.max(F.unix_micros("record_ts"))).first()[0]
        ticks = I.ticks_of(parsed, keep=("record_ts",)).drop("ts")
        in_time = F.unix_micros("record_ts") < closes
        late = ticks.where(~in_time).withColumns({"start": minute_of("event_time"), "day": F.to_date("record_ts")})
        sinks.append_new(spark, late, late_path, key="seq", part="day", prune="record_ts")

        waiting = state.before(spark, batch_id, PENDING_TICKS).unionByName(ticks.where(in_time).drop("record_ts"))
        waiting = waiting.groupBy("currency", "event_time").agg(F.max_by("price", "seq").alias("price"), F.max("seq").alias("seq")).persist()
        closed = waiting.where(closes <= now).groupBy("currency", minute_of("event_time").alias("start")).agg(
            F.min_by("price", "event_time").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.max_by("price", "event_time").alias("close"), F.count("*").alias("ticks"))
        sinks.append_new(spark, closed.withColumn("day", F.to_date("start")), candle_path, key=("currency", "start"), part="day", prune="start")
        state.save(waiting.where(closes > now), batch_id)
        waiting.unpersist()
        parsed.unpersist()
    return start_batches(records, handle, checkpoint, trigger)


def silences(records: DataFrame, raised_path: str, ended_path: str, state_path: str, checkpoint: str,
             seconds: int = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Raise an alert when a symbol has had no tick for more than ``seconds``, and end it when one arrives.

    Alerts are rows (currency, silent_since) of one table, and the ends of alerts
    are rows (currency, silent_since, back_at) of another, so nothing written is
    changed. The job keeps one arrival time for each symbol.
    """
    state = BatchState(state_path)
    longest = seconds * SECOND_US

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = I.parse_narrow(batch, keep=("record_ts",)).persist()
        now = parsed.agg(F.max(F.unix_micros("record_ts"))).first()[0]
        known = state.before(spark, batch_id, LAST_SEEN)
        seen = I.ticks_of(parsed, keep=("record_ts",)).select("currency", F.unix_micros("record_ts").alias("last")).unionByName(known)

        # No silence fits into a stretch of its own length, so only the ends of stretches are compared.
        stretches = seen.groupBy("currency", (F.col("last") - F.pmod("last", F.lit(longest))).alias("stretch")).agg(
            F.min("last").alias("first"), F.max("last").alias("last"))
        following = F.lead("first").over(Window.partitionBy("currency").orderBy("stretch"))
        gaps = stretches.select("currency", F.col("last").alias("since"), following.alias("back")).where(
            F.coalesce("back", F.lit(now)) - F.col("since") > longest)
        # What lies before a symbol's last known tick was judged before; only records landed again reach back there.
        gaps = gaps.join(known, "currency", "left").where("last IS NULL OR since >= last")
        silent = gaps.select("currency", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("back").alias("back_at"))
        silent = silent.withColumn("day", F.to_date("silent_since")).persist()
        key = ("currency", "silent_since")
        sinks.append_new(spark, silent.drop("back_at"), raised_path, key=key, part="day", prune="silent_since")
        sinks.append_new(spark, silent.where("back_at IS NOT NULL"), ended_path, key=key, part="day", prune="silent_since")
        state.save(stretches.groupBy("currency").agg(F.max("last").alias("last")), batch_id)
        silent.unpersist()
        parsed.unpersist()
    return start_batches(records, handle, checkpoint, trigger)


def repeated_deliveries(messages: DataFrame, seconds: int) -> DataFrame:
    """Pairs of a message and the delivery of the same ``msg_id`` just before it, at most ``seconds`` earlier.

    A message is compared with those of its own stretch of ``seconds`` and of the
    one before, so a message id that is used all the time is spread over many tasks.
    """
    own = F.floor(F.unix_seconds("received_at") / seconds)
    placed = messages.where("msg_id IS NOT NULL").withColumn("_own", own).withColumn("_stretch", F.explode(F.array("_own", F.col("_own") + 1)))
    order = Window.partitionBy("msg_id", "_stretch").orderBy("received_at", "seq")
    pairs = placed.withColumn("_previous", F.lag(F.struct("seq", "received_at", "channel", "data")).over(order)).where("_stretch = _own")
    gap = F.unix_micros("received_at") - F.unix_micros("_previous.received_at")
    return pairs.where(gap <= seconds * SECOND_US).select(
        "seq", "msg_id", F.col("_previous.seq").alias("previous_seq"),
        (F.unix_millis("received_at") - F.unix_millis("_previous.received_at")).alias("delay_ms"),
        (F.col("channel").eqNullSafe(F.col("_previous.channel")) & F.col("data").eqNullSafe(F.col("_previous.data"))).alias("same"),
        "received_at")


def redeliveries(messages: DataFrame, pair_path: str, state_path: str, checkpoint: str,
                 seconds: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Pair each vendor message with its redelivery, if that comes within ``seconds``.

    The job keeps the messages of the last ``seconds``: older ones can't be paired any more.
    """
    state = BatchState(state_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = state.before(spark, batch_id, DELIVERIES)
        newest_known = known.agg(F.max(F.unix_micros("received_at"))).first()[0]
        fresh = batch.select(*known.columns)
        if newest_known is not None:  # older messages have landed before
            fresh = fresh.where(F.unix_micros("received_at") >= newest_known - seconds * SECOND_US)
        recent = known.unionByName(fresh).dropDuplicates(["seq"]).persist()
        pairs = repeated_deliveries(recent, seconds).withColumn("day", F.to_date("received_at"))
        sinks.append_new(spark, pairs, pair_path, key="seq", part="day", prune="received_at")
        newest = recent.agg(F.max(F.unix_micros("received_at"))).first()[0]
        state.save(recent.where(F.unix_micros("received_at") >= (newest or 0) - seconds * SECOND_US), batch_id)
        recent.unpersist()
    return start_batches(messages, handle, checkpoint, trigger)
