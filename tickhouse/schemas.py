"""Declared schemas of every table and topic the pipeline reads or writes.

Schemas are fixed and never inferred: a feed or topic that drifts fails on
read instead of silently changing the types downstream.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CHANNELS = StructType([
    StructField("channel", StringType()),
    StructField("symbol", StringType()),
    StructField("quote_ccy", StringType()),
    StructField("subscribed", BooleanType()),
    StructField("added_at", TimestampType()),
])

FEED_MESSAGES = StructType([
    StructField("msg_id", StringType()),
    StructField("channel", StringType()),
    StructField("data", StringType()),
    StructField("received_at", TimestampType()),
    StructField("seq", LongType()),
])

WIRE_RECORDS = StructType([
    StructField("seq", LongType()),
    StructField("topic_partition", IntegerType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("record_ts", TimestampType()),
])

TICK_STORE = StructType([
    StructField("id", StringType()),
    StructField("currency", StringType()),
    StructField("price", DoubleType()),
    StructField("ts", StringType()),
])

PRICE_CELLS = StructType([
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("version", LongType()),
    StructField("value", BinaryType()),
])

QUOTE_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("currency", StringType()),
    StructField("minutes", IntegerType()),
])

# A topic folder: the offline stand-in for a message-broker topic,
# partitioned by the UTC day of append time.
TOPIC = StructType([
    StructField("seq", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("record_ts", TimestampType()),
    StructField("day", DateType()),
])

# The keyed tick table written by the consumer jobs.
KEYED_TICKS = StructType([
    StructField("id", StringType()),
    StructField("currency", StringType()),
    StructField("price", DoubleType()),
    StructField("ts", StringType()),
    StructField("event_time", TimestampType()),
    StructField("seq", LongType()),
    StructField("dt", DateType()),
])

# The keyed tick table kept by the streaming upsert: also partitioned by hour.
KEYED_TICK_HOURS = StructType([*KEYED_TICKS.fields, StructField("h", LongType())])

# The append-only tick log written by the streaming ingest job.
TICK_LOG = StructType([
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("currency", StringType()),
    StructField("price", DoubleType()),
    StructField("ts", StringType()),
    StructField("event_time", TimestampType()),
    StructField("record_ts", TimestampType()),
    StructField("dt", DateType()),
])

# Rejected topic lines with their reason, by arrival day.
REJECT_LOG = StructType([
    StructField("seq", LongType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
    StructField("record_ts", TimestampType()),
    StructField("day", DateType()),
])

TABLES = {
    "channels": CHANNELS,
    "feed_messages": FEED_MESSAGES,
    "wire_records": WIRE_RECORDS,
    "tick_store": TICK_STORE,
    "price_cells": PRICE_CELLS,
    "quote_requests": QUOTE_REQUESTS,
}
