"""The keyed tick table: one row per (currency, event_time), last write wins.

A key-value store keyed by ``<symbol>_<time>`` lets a later write of the same
key overwrite an earlier one. Here that is an aggregation: the tick with
the highest seq (arrival order) wins. ``max_by`` on a long ordering is a
two-phase hash aggregate, so a hot symbol is combined map-side before the
shuffle and exact copies of a record are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P


def last_write_wins(ticks: DataFrame) -> DataFrame:
    """One tick per (currency, event_time): the price and seq of the highest seq."""
    resolved = ticks.groupBy("currency", "event_time").agg(
        F.max_by("price", "seq").alias("price"),
        F.max("seq").alias("seq"),
    )
    return resolved.select("currency", "event_time", "price", P.render_time("event_time").alias("ts"), "seq")


def keyed_rows(ticks: DataFrame) -> DataFrame:
    """Resolved ticks in the keyed table's layout: id, currency, price, ts, event_time, seq, dt."""
    resolved = last_write_wins(ticks)
    return resolved.select(
        P.row_key("currency", "ts").alias("id"),
        "currency", "price", "ts", "event_time", "seq",
        F.to_date("event_time").alias("dt"),
    )


def count_keys(ticks: DataFrame) -> DataFrame:
    """The number of distinct (currency, event_time) keys, as one row ``n``."""
    return ticks.select("currency", "event_time").distinct().agg(F.count(F.lit(1)).alias("n"))


def keys_per_day(ticks: DataFrame) -> DataFrame:
    """Distinct keys per UTC day of event_time."""
    keys = ticks.select("currency", "event_time").distinct()
    return keys.groupBy(F.to_date("event_time").alias("dt")).agg(F.count(F.lit(1)).alias("n"))


def key_collisions(ticks: DataFrame) -> DataFrame:
    """Keys written more than once, with how many prices competed and which won.

    ``ticks`` must hold one row per seq.
    """
    return (ticks.groupBy("currency", "event_time")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("price").alias("prices"),
                 F.max_by("price", "seq").alias("winning_price"),
                 F.max("seq").alias("winning_seq"))
            .where(F.col("messages") >= 2))
