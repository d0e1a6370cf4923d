"""Replay of the dashboard's polling: quotes as they stood at each poll time.

A poll is a request for every symbol that had ticked by then, so each answer
comes from :func:`~tickhouse.operators.as_of.quotes_as_of`, however many polls
there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.operators import quotes as Q
from tickhouse.operators.as_of import quotes_as_of

# A symbol's polls are made in pieces of this many, so that no row holds them all.
PIECE = 10_000


def poll_count(start: dt.datetime, end: dt.datetime, every_minutes: int) -> int:
    """The number of polls between start (excluded) and end (included)."""
    return int((end - start).total_seconds() // (every_minutes * 60))


def replay_quotes(ticks: DataFrame, start: dt.datetime, end: dt.datetime, every_minutes: int = 60, minutes: int = 5) -> DataFrame:
    """Quotes per (poll_time, currency) for polls start + k * every, k = 1.., up to end.

    ``ticks`` holds seq, currency, price, event_time and record_ts (append time).
    """
    last, period = poll_count(start, end, every_minutes), every_minutes * 60
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    first = F.greatest(F.ceil((F.unix_micros(F.min("record_ts")) / 1_000_000 - start_s) / period), F.lit(1)).cast("bigint")
    symbols = ticks.groupBy("currency").agg(first.alias("first")).where(F.col("first") <= last)
    pieces = symbols.withColumn("from", F.explode(F.sequence("first", F.lit(last).cast("bigint"), F.lit(PIECE).cast("bigint"))))
    polls = pieces.repartition("currency", "from").withColumn("k", F.explode(F.sequence("from", F.least(F.col("from") + PIECE - 1, F.lit(last)))))
    requests = polls.select("currency", F.lit(minutes).alias("minutes"), F.timestamp_seconds(F.col("k") * period + start_s).alias("requested_at"))
    quotes = quotes_as_of(requests, ticks, minutes).select(
        F.col("requested_at").alias("poll_time"), "currency", F.col("first.price").alias("first_price"), F.col("last.price").alias("current_price"),
        P.render_time("last.event_time").alias("ts"))
    return Q.with_change(quotes).drop("direction")
