"""Producer side: landed vendor messages to stamped wire lines.

Messages arrive per channel ``[product:...]<symbol>:<quote currency>``. The
producer keeps the subscribed USD channels, stamps each message with its own
receipt time in milliseconds, and writes ``<ts> <symbol> <payload>`` with the
payload exactly as received. Every step is narrow; the channel list is a
small, checked broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.operators.joins import lookup_join


def kept_channels(channels: DataFrame) -> DataFrame:
    """Channels the producer subscribes to: USD quotes with ``subscribed`` set."""
    kept = channels.where((F.col("quote_ccy") == "usd") & F.col("subscribed"))
    return kept.select("channel", F.col("symbol").alias("currency"))


def select_feed_all_copies(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Like :func:`select_feed` but with rows landed twice kept, which saves a shuffle."""
    return lookup_join(messages, kept_channels(channels), "channel")


def select_feed(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Messages on kept channels (exact channel text), tagged with their symbol.

    Rows landed twice (same seq) count once; redeliveries (same msg_id, new
    seq) stay separate rows.
    """
    return select_feed_all_copies(messages, channels).dropDuplicates(["seq"])


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Merge feeds into one, keeping every row (UNION ALL).

    Inputs are merged pairwise in a balanced tree, so hundreds of inputs do
    not build (and re-analyse) one ever-deeper chain of unions.
    """
    level = list(feeds)
    if not level:
        raise ValueError("union_feeds needs at least one feed")
    while len(level) > 1:
        pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
        level = [reduce(lambda a, b: a.unionByName(b), pair) for pair in pairs]
    return level[0]


def stamp(messages: DataFrame, clock: str = "received_at") -> DataFrame:
    """Add ``ts``: the message's own receipt time as millisecond ISO text.

    A per-record clock is required: a batch clock would give every message of
    a micro-batch the same stamp and so the same key.
    """
    return messages.withColumn("ts", P.render_time(F.timestamp_millis(F.unix_millis(clock))))


def encode(stamped: DataFrame) -> DataFrame:
    """Add the wire line ``value = ts + ' ' + currency + ' ' + data``; NULL data prints 'null'."""
    data = F.coalesce(F.col("data"), F.lit("null"))
    return stamped.withColumn("value", F.concat_ws(" ", F.col("ts"), F.col("currency"), data))


def to_wire_lines(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """The producer job as one narrow plan: select, stamp, encode; key = currency."""
    return wire_lines(select_feed(messages, channels))


def wire_lines(selected: DataFrame) -> DataFrame:
    """Selected messages as keyed wire lines."""
    lines = encode(stamp(selected))
    return lines.select("seq", F.col("currency").alias("key"), "value", F.col("received_at").alias("record_ts"))
