"""The price topic: publish, replay and subscribe.

On a cluster with a broker the topic is Kafka (``fmt="kafka"`` plus the
usual ``kafka.bootstrap.servers`` and ``topic``/``subscribe`` options). The
offline stand-in is a folder of Parquet files with the same record shape:
``seq`` (the offset), ``key``, ``value`` and ``record_ts`` (append time).
Every reader returns that shape, whatever the backing store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.session import configure
from tickhouse.storage import path_exists, rebalanced
from tickhouse.streaming import sinks

RECORD_COLUMNS = ("seq", "key", "value", "record_ts")


# A broker numbers up to this many partitions of one topic.
PARTITION_BITS = 16


def _from_kafka(frame: DataFrame) -> DataFrame:
    """Records with a seq that keeps each partition's order and never repeats between partitions."""
    seq = F.shiftleft(F.col("offset").cast("bigint"), PARTITION_BITS) + F.col("partition")
    return frame.select(seq.alias("seq"), F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("record_ts"))


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The whole topic from its first record, as one batch."""
    configure(spark)
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").options(**options)
        return _from_kafka(reader.load())
    return spark.read.schema(schemas.TOPIC).parquet(path).select(*RECORD_COLUMNS)


def stream_topic(spark: SparkSession, path: str, fmt: str = "parquet", starting: str = "earliest",
                 max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """The topic as an unbounded stream of records.

    For Kafka, ``starting`` ('earliest' or 'latest') applies only when the
    query has no stored progress. A folder stream always lists every file;
    :func:`skip_present` applies 'latest' to it.
    """
    configure(spark)
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting).options(**options)
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(schemas.TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*RECORD_COLUMNS)


def skip_present(records: DataFrame, topic: DataFrame, checkpoint: str) -> DataFrame:
    """A folder stream without the files that ``topic`` holds when the consumer first starts.

    The names of those files are kept beside the query's progress in
    ``checkpoint`` before anything is read. A restart uses the same names, even
    if the first batch never finished, so nothing that lands later is skipped,
    whatever its seq.
    """
    spark, start = records.sparkSession, f"{checkpoint.rstrip('/')}/start"
    if not path_exists(spark, f"{start}/_SUCCESS"):
        topic.select(F.col("_metadata.file_path").alias("present")).distinct().write.mode("overwrite").parquet(start)
    present = spark.read.schema("present string").parquet(start)
    marked = records.withColumn("_file", F.col("_metadata.file_path"))
    return marked.join(present, F.col("_file") == F.col("present"), "left_anti").drop("_file")


def publish(records: DataFrame, path: str | None, fmt: str = "parquet", **options) -> None:
    """Append records (seq, key, value, record_ts) to the topic.

    A Kafka partition keeps the order of one key only if its records are sent
    in order from one task, so the Kafka path co-locates keys and sorts by
    seq. A folder topic stores seq with every record, so readers order by it
    and the write needs no shuffle; it is partitioned by the UTC day of
    append time.
    """
    if fmt == "kafka":
        ordered = records.repartition("key").sortWithinPartitions("seq")
        ordered.select("key", "value").write.format("kafka").options(**options).save()
        return
    rows = records.select(*RECORD_COLUMNS, F.to_date("record_ts").alias("day"))
    ordered = rebalanced(rows, "day").sortWithinPartitions("key", "seq")
    ordered.write.mode("append").partitionBy("day").parquet(path)


def append_new(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append only records whose seq the folder topic does not hold yet.

    A rerun of a producer job over the same input therefore adds nothing.
    Only the seq column of the days the records carry is read. In each file, the
    records of a key are in seq order.
    """
    rows = records.select(*RECORD_COLUMNS, F.to_date("record_ts").alias("day"))
    sinks.append_new(spark, rows, path, key="seq", part="day", prune="record_ts", order=("key", "seq"))
