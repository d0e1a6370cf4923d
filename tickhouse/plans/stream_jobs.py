"""Streaming jobs run to completion over the landed tables.

Each function reads a landed table as a stream, drains it with an
``availableNow`` trigger into fresh folders under the cluster's checkpoint
directory, and returns what the job's sink holds afterwards. The same jobs
run continuously with their default one-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.plans import sql_parts as S
from tickhouse.plans.feed_reports import FEED_TO_TOPIC_SQL
from tickhouse.operators import quotes as Q
from tickhouse.session import work_path
from tickhouse.sources import topic as TP
from tickhouse.storage import path_exists
from tickhouse.sources.tables import read_table, stream_table
from tickhouse.streaming import jobs as J
from tickhouse.streaming import watches as W

DRAIN = {"availableNow": True}
RECORDS_DDL = "seq bigint, value string, record_ts timestamp, day date"
QUOTES_DDL = ("currency string, first_price double, current_price double, ts string, "
              "change_pct double, direction string")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink's rows, or no rows when the job never wrote to it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _records(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "wire_records")


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Topic records to a tick log partitioned by dt (plus a reject log)."""
    root = work_path(spark, "stream-ingest")
    _run(J.ingest(_records(spark, base), f"{root}/ticks", f"{root}/rejects", f"{root}/checkpoint", DRAIN))
    return _read(spark, f"{root}/ticks", schemas.TICK_LOG).select(*J.TICK_LOG_COLUMNS)


def stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Topic records upserted into the keyed tick table, batch by batch."""
    root = work_path(spark, "stream-upsert")
    _run(J.upsert(_records(spark, base), f"{root}/table", f"{root}/checkpoint", DRAIN))
    stored = _read(spark, f"{root}/table", schemas.KEYED_TICK_HOURS)
    return stored.select(*schemas.KEYED_TICKS.fieldNames())


def stream_quote(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """Every symbol's live quote over the last N minutes after the topic is consumed."""
    root = work_path(spark, "stream-quote")
    _run(J.quote(_records(spark, base), minutes, f"{root}/quotes", f"{root}/state", f"{root}/checkpoint", DRAIN))
    return _read(spark, f"{root}/quotes", QUOTES_DDL).select(
        "currency", "first_price", "current_price", "ts", "change_pct", "direction")


STREAM_INGEST_SQL = f"""
WITH {S.TOPIC_TICKS}
SELECT seq, currency || '_' || ts AS id, currency, price, ts, event_time, event_time::DATE AS dt FROM ticks"""

STREAM_UPSERT_SQL = f"""
WITH {S.RESOLVED}
SELECT currency || '_' || ts AS id, currency, price, ts, event_time, seq, event_time::DATE AS dt FROM resolved"""

STREAM_QUOTE_SQL = f"""
WITH {S.RESOLVED},{S.window_quotes('resolved', '1', 'seq')}
SELECT currency, first_price, current_price, ts, {S.change_cols()} FROM quotes"""

STREAM_REJECT_COUNTS_SQL = f"""
WITH {S.PARSED_LINES}
SELECT record_ts::DATE AS day, reason, count(*) AS n FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2"""

STREAM_TABLE_COUNT_SQL = f"WITH {S.RESOLVED} SELECT count(*) AS n FROM resolved"

STREAM_FEED_PUBLISH_SQL = FEED_TO_TOPIC_SQL


def stream_feed_publish(spark: SparkSession, base: str) -> DataFrame:
    """Landed feed messages streamed through the producer into a topic folder."""
    root = work_path(spark, "stream-publish")
    messages = stream_table(spark, base, "feed_messages")
    channels = read_table(spark, base, "channels")
    _run(J.publish_feed(messages, channels, f"{root}/topic", f"{root}/checkpoint", DRAIN))
    return _read(spark, f"{root}/topic", schemas.TOPIC).select("seq", "key", "value")


def stream_reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running reject counts per (arrival day, reason) after the topic is consumed."""
    root = work_path(spark, "stream-rejects")
    _run(J.count_rejects(_records(spark, base), f"{root}/rejects", f"{root}/counts", f"{root}/checkpoint", DRAIN))
    counts = _read(spark, f"{root}/counts", "reason string, h bigint, n bigint, day date")
    return counts.groupBy("day", "reason").agg(F.sum("n").cast("bigint").alias("n"))


def stream_table_count(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table's row count kept by a stream, after the topic is consumed."""
    root = work_path(spark, "stream-count")
    _run(J.count_keys(_records(spark, base), f"{root}/keys", f"{root}/counts", f"{root}/checkpoint", DRAIN))
    counts = _read(spark, f"{root}/counts", "h bigint, n bigint, dt date")
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def topic_stream(spark: SparkSession, base: str, starting: str = "latest") -> DataFrame:
    """Subscribe to the topic; with 'latest', records present at the start are skipped."""
    root = work_path(spark, "topic-stream")
    records = _records(spark, base)
    if starting == "latest":
        records = TP.skip_present(records, read_table(spark, base, "wire_records"), f"{root}/checkpoint")
    _run(J.subscribe(records, f"{root}/records", f"{root}/checkpoint", DRAIN))
    return _read(spark, f"{root}/records", RECORDS_DDL).select("seq", "value", "record_ts")


TOPIC_STREAM_SQL = "SELECT seq, value, record_ts FROM wire_records WHERE false"


def live_table_quote(spark: SparkSession, base: str, currency: str = "btc", minutes: int = 1) -> DataFrame:
    """One symbol's quote from the keyed table that a stream keeps current from the topic.

    The quote reads only the hours of its window and the symbol's row groups.
    """
    root = work_path(spark, "live-table")
    _run(J.upsert(_records(spark, base), f"{root}/table", f"{root}/checkpoint", DRAIN))
    table = _read(spark, f"{root}/table", schemas.KEYED_TICK_HOURS)
    quotes = Q.with_change(Q.stored_quote(table, minutes, currency, part=J.HOUR_COLUMN))
    return quotes.select("currency", "first_price", "current_price", "ts", "change_pct", "direction")


LIVE_TABLE_QUOTE_SQL = f"SELECT * FROM ({STREAM_QUOTE_SQL}) WHERE currency = 'btc'"


def stream_candles(spark: SparkSession, base: str, wait_seconds: int = 60) -> DataFrame:
    """Closed minute candles of every symbol, each with the number of its ticks that came too late."""
    root = work_path(spark, "stream-candles")
    _run(W.candles(_records(spark, base), f"{root}/candles", f"{root}/late", f"{root}/state", f"{root}/checkpoint", wait_seconds, DRAIN))
    return candles_with_late(spark, f"{root}/candles", f"{root}/late")


def candles_with_late(spark: SparkSession, candle_path: str, late_path: str) -> DataFrame:
    """Published candles beside the counts of their late ticks."""
    candles = _read(spark, candle_path, "currency string, start timestamp, open double, high double, low double, close double, ticks bigint").drop("day")
    late = _read(spark, late_path, "currency string, start timestamp").groupBy("currency", "start").agg(F.count("*").alias("late"))
    return candles.join(late, ["currency", "start"], "left").fillna(0, ["late"])


STREAM_CANDLES_SQL = f"""
WITH {S.TOPIC_TICKS},
placed AS (SELECT *, date_trunc('minute', event_time) AS start, record_ts >= date_trunc('minute', event_time) + INTERVAL 2 MINUTE AS is_late FROM ticks),
late AS (SELECT currency, start, count(*) AS late FROM placed WHERE is_late GROUP BY ALL),
counted AS (SELECT currency, start, event_time, arg_max(price, seq) AS price FROM placed WHERE NOT is_late GROUP BY ALL)
SELECT c.currency, c.start, arg_min(price, event_time) AS open, max(price) AS high, min(price) AS low, arg_max(price, event_time) AS close,
       count(*) AS ticks, coalesce(any_value(late), 0) AS late
FROM counted c LEFT JOIN late l ON c.currency = l.currency AND c.start = l.start
WHERE c.start + INTERVAL 2 MINUTE <= (SELECT max(record_ts) FROM tokenized) GROUP BY c.currency, c.start"""


def silence_alerts(spark: SparkSession, base: str, seconds: int = 3600) -> DataFrame:
    """Every time a symbol stopped ticking for longer than any lookback, with its return if it came back."""
    root = work_path(spark, "silence-alerts")
    _run(W.silences(_records(spark, base), f"{root}/raised", f"{root}/ended", f"{root}/state", f"{root}/checkpoint", seconds, DRAIN))
    return alerts_with_end(spark, f"{root}/raised", f"{root}/ended")


def alerts_with_end(spark: SparkSession, raised_path: str, ended_path: str) -> DataFrame:
    """Raised alerts with the time they ended; null while a symbol is still silent."""
    raised = _read(spark, raised_path, "currency string, silent_since timestamp").drop("day")
    ended = _read(spark, ended_path, "currency string, silent_since timestamp, back_at timestamp").drop("day")
    return raised.join(ended, ["currency", "silent_since"], "left")


SILENCE_ALERTS_SQL = f"""
WITH {S.TOPIC_TICKS},
gaps AS (SELECT currency, record_ts AS silent_since, lead(record_ts) OVER (PARTITION BY currency ORDER BY record_ts) AS back_at FROM ticks)
SELECT * FROM gaps
WHERE epoch_us(coalesce(back_at, (SELECT max(record_ts) FROM tokenized))) - epoch_us(silent_since) > 3600000000"""


def redelivery_pairs(spark: SparkSession, base: str, seconds: int = 60) -> DataFrame:
    """Vendor messages delivered again within a minute, with the delay and whether the copy agrees."""
    root = work_path(spark, "redelivery-pairs")
    _run(W.redeliveries(stream_table(spark, base, "feed_messages"), f"{root}/pairs", f"{root}/state", f"{root}/checkpoint", seconds, DRAIN))
    return _read(spark, f"{root}/pairs", "seq bigint, msg_id string, previous_seq bigint, delay_ms bigint, same boolean").drop("day")


REDELIVERY_PAIRS_SQL = """
WITH messages AS (SELECT DISTINCT ON (seq) * FROM feed_messages),
pairs AS (
  SELECT seq, msg_id, lag(seq) OVER w AS previous_seq, epoch_us(received_at) // 1000 - epoch_us(lag(received_at) OVER w) // 1000 AS delay_ms,
         channel IS NOT DISTINCT FROM lag(channel) OVER w AND data IS NOT DISTINCT FROM lag(data) OVER w AS same,
         epoch_us(received_at) - epoch_us(lag(received_at) OVER w) AS gap
  FROM messages WINDOW w AS (PARTITION BY msg_id ORDER BY received_at, seq))
SELECT seq, msg_id, previous_seq, delay_ms, same FROM pairs WHERE gap <= 60000000"""
