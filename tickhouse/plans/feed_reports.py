"""Report queries and jobs over the landed vendor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.operators import feed as FD
from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.operators import quotes as Q
from tickhouse.operators.joins import lookup_join
from tickhouse.plans import sql_parts as S
from tickhouse.session import work_path
from tickhouse.sources import topic as TP
from tickhouse.sources.tables import read_table
from tickhouse.storage import written


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def _channels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "channels")


def feed_select(spark: SparkSession, base: str) -> DataFrame:
    """Messages of subscribed USD channels, tagged with their symbol."""
    selected = FD.select_feed(_messages(spark, base), _channels(spark, base))
    return selected.select("seq", "msg_id", "channel", "currency", "data", "received_at")


FEED_SQL = """
messages AS (SELECT DISTINCT ON (seq) msg_id, channel, data, timezone('UTC', received_at) AS received_at, seq FROM feed_messages),
kept AS (SELECT channel, symbol AS currency FROM channels WHERE quote_ccy = 'usd' AND subscribed),
selected AS (SELECT m.seq, m.msg_id, m.channel, k.currency, m.data, m.received_at FROM messages m JOIN kept k ON m.channel = k.channel)"""

FEED_SELECT_SQL = f"WITH {FEED_SQL} SELECT * FROM selected"


def ingest_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct message stamped with its receipt time as millisecond ISO text."""
    stamped = FD.stamp(I.distinct_records(_messages(spark, base).select("seq", "msg_id", "channel", "received_at")))
    return stamped.select("seq", "msg_id", "channel", "ts")


STAMP = S.render("date_trunc('millisecond', timezone('UTC', received_at))")

INGEST_STAMP_SQL = f"SELECT DISTINCT ON (seq) seq, msg_id, channel, {STAMP} AS ts FROM feed_messages"


def wire_encode(spark: SparkSession, base: str) -> DataFrame:
    """Each kept message as its wire line."""
    return FD.to_wire_lines(_messages(spark, base), _channels(spark, base)).select("seq", "value")


LINES_SQL = f"""{FEED_SQL},
lines AS (
  SELECT seq, currency AS key,
         {S.render("date_trunc('millisecond', received_at)")} || ' ' || currency || ' ' || coalesce(data, 'null') AS value
  FROM selected)"""

WIRE_ENCODE_SQL = f"WITH {LINES_SQL} SELECT seq, value FROM lines"


def feed_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Producer job: append the kept, stamped lines to a topic folder, keyed by symbol.

    Lines already in the topic (same seq) are not appended again, so a rerun
    adds nothing. The topic is read back.
    """
    target = work_path(spark, "price-topic")
    lines = FD.to_wire_lines(_messages(spark, base), _channels(spark, base))
    TP.append_new(spark, lines, target)
    return TP.read_topic(spark, target).select("seq", "key", "value")


FEED_TO_TOPIC_SQL = f"WITH {LINES_SQL} SELECT seq, key, value FROM lines"


def feed_to_quotes(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """End to end from the landed feed: encode, parse, resolve keys, quote.

    Resolving keys ignores rows landed twice. The resolved ticks are stored, so
    finding the newest one and reading its window parse nothing again.
    """
    lines = FD.wire_lines(FD.select_feed_all_copies(_messages(spark, base), _channels(spark, base)))
    resolved = written(K.last_write_wins(I.project_ticks_all_copies(lines)), "feed-ticks")
    quotes = Q.with_change(Q.current_quote(resolved, minutes, order="seq"))
    return quotes.select("currency", "first_price", "current_price", "ts", "change_pct", "direction")


FEED_TO_QUOTES_SQL = f"""
WITH {LINES_SQL},
parsed AS (
  SELECT seq, tokens[2] AS currency, {S.price_of('tokens[3]')} AS price, {S.time_of('tokens[1]')} AS event_time
  FROM (SELECT seq, string_split(rtrim(value, ' '), ' ') AS tokens FROM lines)),
ticks AS (SELECT * FROM parsed WHERE price IS NOT NULL AND event_time IS NOT NULL),
resolved AS (
  SELECT currency, event_time, arg_max(price, seq) AS price, max(seq) AS seq, {S.render('event_time')} AS ts
  FROM ticks GROUP BY currency, event_time),{S.window_quotes('resolved', '1', 'seq')}
SELECT currency, first_price, current_price, ts, {S.change_cols()} FROM quotes"""


def feed_channel_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per channel text: messages, redeliveries, bad payloads, and whether it is kept."""
    messages = I.distinct_records(_messages(spark, base).select("seq", "msg_id", "channel", "data"))
    # First delivery per msg_id: a combinable aggregate joined back, so a
    # message redelivered very often never lands whole in one task.
    first = messages.groupBy("msg_id").agg(F.min("seq").alias("first_seq"))
    marked = messages.join(first, "msg_id").select(
        "channel",
        (F.col("seq") > F.col("first_seq")).alias("redelivered"),
        P.parse_price("data").isNull().alias("bad"))
    audit = marked.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_payload"))
    kept = FD.kept_channels(_channels(spark, base)).select("channel", F.lit(True).alias("kept"))
    joined = lookup_join(audit, kept, "channel", "left")
    return joined.select("channel", "messages", "redelivered", "bad_payload", F.coalesce("kept", F.lit(False)).alias("kept"))


FEED_CHANNEL_AUDIT_SQL = f"""
WITH messages AS (SELECT DISTINCT ON (seq) * FROM feed_messages),
marked AS (
  SELECT channel, seq > min(seq) OVER (PARTITION BY msg_id) AS redelivered, ({S.price_of('data')}) IS NULL AS bad
  FROM messages),
kept AS (SELECT channel FROM channels WHERE quote_ccy = 'usd' AND subscribed)
SELECT m.channel, count(*) AS messages, count(*) FILTER (WHERE redelivered) AS redelivered,
       count(*) FILTER (WHERE bad) AS bad_payload, bool_or(k.channel IS NOT NULL) AS kept
FROM marked m LEFT JOIN kept k ON m.channel = k.channel GROUP BY m.channel"""
