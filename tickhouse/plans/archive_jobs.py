"""Archive of the keyed tick table: old ticks become minute candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.operators import tables as T
from tickhouse.plans import sql_parts as S
from tickhouse.plans.table_jobs import consume_topic, create_keyed_table, create_quarantine
from tickhouse.session import configure, fresh_database
from tickhouse.sources.tables import read_table
from tickhouse.storage import rebalanced, written

HISTORY = ("currency string, start timestamp, first struct<event_time: timestamp, price: double>, "
           "last struct<event_time: timestamp, price: double>, high double, low double, ticks bigint, "
           "first_seq bigint, last_seq bigint, dt date")


def create_history(spark: SparkSession, name: str) -> None:
    """An empty history table, partitioned by day."""
    configure(spark)
    spark.createDataFrame([], HISTORY).write.mode("overwrite").format("parquet").partitionBy("dt").saveAsTable(name)


def archive_ticks(spark: SparkSession, table: str, history: str, before: str) -> None:
    """Job: move the ticks before ``before``, a full UTC minute, from ``table`` to ``history`` as minute candles.

    The history is written first, then the ticks leave the table. A run that stops
    anywhere is finished by repeating it before more ticks are stored: ticks that
    are still in the table replace the part of a candle that was formed from them.
    Ticks that come for an archived minute later add a part to its candle.
    """
    cut = F.to_timestamp(F.lit(before))
    days = configure(spark).table(table).where(F.col("dt") <= F.to_date(cut))
    time = F.struct("event_time", "price")
    parts = written(days.where(F.col("event_time") < cut).groupBy("currency", F.date_trunc("minute", "event_time").alias("start"), "dt").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count("*").alias("ticks"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")), "archived-minutes")
    stored = T.touched_partitions(spark.table(history), parts, "dt")
    again = parts.select("currency", "start", F.col("first_seq").alias("since"))
    kept = stored.join(again, ["currency", "start"], "left").where("since IS NULL OR last_seq < since").drop("since")
    rows = kept.unionByName(parts).select(*stored.columns)
    rebalanced(rows, "dt").write.mode("overwrite").insertInto(history)
    T.keep_only(spark, table, days, days.where(F.col("event_time") >= cut), "dt")


def prices_with_history(spark: SparkSession, table: str, history: str) -> DataFrame:
    """Archived candles (minutes = 1) and the ticks still stored (minutes = 0) as one price history."""
    candles = spark.table(history).groupBy("currency", "start").agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"), F.sum("ticks").alias("ticks"))
    price = F.col("price")
    ticks = spark.table(table).select(
        F.lit(0).alias("minutes"), "currency", F.col("event_time").alias("start"), price.alias("open"), price.alias("high"),
        price.alias("low"), price.alias("close"), F.lit(1).cast("bigint").alias("ticks"))
    return candles.select(F.lit(1).alias("minutes"), "currency", "start", F.col("first.price").alias("open"), "high", "low",
                          F.col("last.price").alias("close"), "ticks").unionByName(ticks)


def tick_archive(spark: SparkSession, base: str, before: str = "2025-03-10T00:00:00") -> DataFrame:
    """Load the keyed tick table from the topic, archive what is older than ``before``, and return both tables."""
    database = fresh_database(spark)
    table, quarantine, history = (f"{database}.{name}" for name in ("ticks", "tick_rejects", "tick_history"))
    create_keyed_table(spark, table)
    create_quarantine(spark, quarantine)
    create_history(spark, history)
    consume_topic(spark, read_table(spark, base, "wire_records"), table, quarantine)
    archive_ticks(spark, table, history, before)
    return prices_with_history(spark, table, history)


TICK_ARCHIVE_SQL = f"""
WITH {S.RESOLVED}
SELECT 1 AS minutes, currency, date_trunc('minute', event_time) AS start, arg_min(price, event_time) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, event_time) AS close, count(*) AS ticks
FROM resolved WHERE event_time < TIMESTAMP '2025-03-10 00:00:00' GROUP BY ALL
UNION ALL
SELECT 0, currency, event_time, price, price, price, price, 1 FROM resolved WHERE event_time >= TIMESTAMP '2025-03-10 00:00:00'"""
