"""Streaming jobs equal their batch counterparts for any split into micro-batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.operators import feed as FD
from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.operators import quotes as Q
from tickhouse.plans import stream_jobs
from tickhouse.session import work_path
from tickhouse.sources import topic as TP
from tickhouse.sources.tables import read_table
from tickhouse.streaming import jobs as J

DRAIN = {"availableNow": True}
SF = "sf0.001"


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], SF)


def _land(frame, parts):
    """Cut ``frame`` into ``parts`` pieces in seq order (a test-sized table, so one ordered window is fine)."""
    bounded = frame.withColumn("_part", F.ntile(parts).over(Window.orderBy("seq")))
    for i in range(1, parts + 1):
        yield bounded.where(F.col("_part") == i).drop("_part")


def _stream_in_parts(spark, parts=3, restart=True):
    """Land wire_records in parts (late copies of early rows in the last part) and yield after each."""
    records = read_table(spark, _base(), "wire_records")
    source = work_path(spark, "topic")
    chunks = list(_land(records, parts))
    chunks[-1] = chunks[-1].unionByName(chunks[0].limit(50))
    for chunk in chunks:
        chunk.write.mode("append").parquet(source)
        yield spark.readStream.schema(schemas.WIRE_RECORDS).option("maxFilesPerTrigger", 1).parquet(source)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_with_restarts_equals_batch(spark):
    root = work_path(spark, "ingest")
    for stream in _stream_in_parts(spark):
        J.ingest(stream, f"{root}/ticks", f"{root}/rejects", f"{root}/cp", DRAIN).awaitTermination()
    records = read_table(spark, _base(), "wire_records")
    want = I.with_row_key(I.project_ticks(records)).withColumn("dt", F.to_date("event_time"))
    cols = J.TICK_LOG_COLUMNS
    assert _rows(spark.read.parquet(f"{root}/ticks"), cols) == _rows(want, cols)
    assert _rows(spark.read.parquet(f"{root}/rejects"), ["seq", "reason"]) == _rows(I.reject_lines(records), ["seq", "reason"])


def test_upsert_quote_and_counts_equal_batch(spark):
    root = work_path(spark, "jobs")
    for stream in _stream_in_parts(spark, parts=4):
        J.upsert(stream, f"{root}/table", f"{root}/cp-upsert", DRAIN).awaitTermination()
        J.quote(stream, 1, f"{root}/quotes", f"{root}/state", f"{root}/cp-quote", DRAIN).awaitTermination()
        J.count_keys(stream, f"{root}/keys", f"{root}/counts", f"{root}/cp-count", DRAIN).awaitTermination()
        J.count_rejects(stream, f"{root}/rej", f"{root}/rej-counts", f"{root}/cp-rej", DRAIN).awaitTermination()
    records = read_table(spark, _base(), "wire_records")
    resolved = K.keyed_rows(I.project_ticks(records))
    cols = ["id", "currency", "price", "ts", "event_time", "seq", "dt"]
    assert _rows(spark.read.parquet(f"{root}/table"), cols) == _rows(resolved, cols)

    batch_quotes = Q.with_change(Q.current_quote(resolved, 1, order="seq"))
    qcols = ["currency", "first_price", "current_price", "ts", "change_pct", "direction"]
    assert _rows(spark.read.parquet(f"{root}/quotes"), qcols) == _rows(batch_quotes, qcols)

    total = spark.read.parquet(f"{root}/counts").agg(F.sum("n")).collect()[0][0]
    assert total == resolved.count()

    rejects = I.reject_lines(records, keep=("record_ts",)).groupBy(F.to_date("record_ts").alias("day"), "reason").count()
    stream_counts = spark.read.parquet(f"{root}/rej-counts").groupBy("day", "reason").agg(F.sum("n").alias("n"))
    assert _rows(stream_counts, ["day", "reason", "n"]) == _rows(rejects, ["day", "reason", "count"])


def test_feed_publish_equals_batch_producer(spark):
    base = _base()
    messages = read_table(spark, base, "feed_messages")
    channels = read_table(spark, base, "channels")
    source, root = work_path(spark, "feed"), work_path(spark, "publish")
    parts = messages.withColumn("_p", F.ntile(3).over(Window.orderBy("seq")))
    for i in (1, 2, 3, 1):
        parts.where(F.col("_p") == i).drop("_p").write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.FEED_MESSAGES).parquet(source)
        J.publish_feed(stream, channels, f"{root}/topic", f"{root}/cp", DRAIN).awaitTermination()
    got = spark.read.schema(schemas.TOPIC).parquet(f"{root}/topic")
    want = FD.to_wire_lines(messages, channels)
    assert _rows(got, ["seq", "key", "value"]) == _rows(want, ["seq", "key", "value"])


def test_latest_skips_what_was_there_first_even_after_a_failed_start(spark):
    source, root = work_path(spark, "topic-latest"), work_path(spark, "sub")
    row = "seq bigint, topic_partition int, key string, value string, record_ts timestamp"
    at = dt.datetime(2025, 3, 4)

    def land(*seqs):
        spark.createDataFrame([(s, 0, "btc", "x", at) for s in seqs], row).write.mode("append").parquet(source)

    def stream():
        records = spark.readStream.schema(schemas.WIRE_RECORDS).parquet(source)
        return TP.skip_present(records, spark.read.schema(schemas.WIRE_RECORDS).parquet(source), f"{root}/cp")

    land(10, 11)
    stream()  # started, but stopped before its first batch
    land(3, 12)  # one of them with a smaller seq than what was there
    J.subscribe(stream(), f"{root}/out", f"{root}/cp", DRAIN).awaitTermination()
    land(4)
    J.subscribe(stream(), f"{root}/out", f"{root}/cp", DRAIN).awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect()) == [3, 4, 12]


def test_a_table_landed_as_a_folder_streams_whole(spark):
    base = work_path(spark, "landed-folder")
    records = read_table(spark, _base(), "wire_records")
    records.repartition(3).write.parquet(f"{base}/wire_records.parquet")
    assert stream_jobs.stream_ingest(spark, base).count() == stream_jobs.stream_ingest(spark, _base()).count() > 0
    assert stream_jobs.topic_stream(spark, base, "earliest").count() == records.select("seq").distinct().count()


def test_upsert_keeps_other_hours_in_a_session_with_static_overwrite(spark):
    source, root = work_path(spark, "three-days"), work_path(spark, "upsert")
    row = "seq bigint, topic_partition int, key string, value string, record_ts timestamp"
    fresh = spark.newSession()
    for day in (4, 5, 6):
        line = f"2025-03-0{day}T10:00:00.000 btc {day}"
        fresh.createDataFrame([(day, 0, "btc", line, dt.datetime(2025, 3, day))], row).coalesce(1).write.mode("append").parquet(source)
        records = fresh.readStream.schema(schemas.WIRE_RECORDS).parquet(source)
        fresh.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        J.upsert(records, f"{root}/table", f"{root}/cp", DRAIN).awaitTermination()
    assert sorted(r.price for r in fresh.read.parquet(f"{root}/table").collect()) == [4.0, 5.0, 6.0]


def test_a_missing_quote_state_stops_the_stream(spark):
    source, root = work_path(spark, "lost-state-topic"), work_path(spark, "lost-state")
    read_table(spark, _base(), "wire_records").limit(50).coalesce(1).write.parquet(source)

    def run(state):
        stream = spark.readStream.schema(schemas.WIRE_RECORDS).parquet(source)
        J.quote(stream, 1, f"{root}/quotes", state, f"{root}/cp", DRAIN).awaitTermination()

    run(f"{root}/state")
    read_table(spark, _base(), "wire_records").limit(60).coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException, match="state of the batch before is missing"):
        run(f"{root}/elsewhere")


def test_quote_state_keeps_only_recent_versions(spark):
    root = work_path(spark, "quote-state")
    records = read_table(spark, _base(), "wire_records")
    source = work_path(spark, "quote-topic")
    for chunk in _land(records, 5):
        chunk.write.mode("append").parquet(source)
    stream = spark.readStream.schema(schemas.WIRE_RECORDS).option("maxFilesPerTrigger", 1).parquet(source)
    J.quote(stream, 1, f"{root}/quotes", f"{root}/state", f"{root}/cp", DRAIN).awaitTermination()
    versions = sorted(int(p.rsplit("=", 1)[1]) for p in os.listdir(f"{root}/state".replace("file:", "")) if p.startswith("version="))
    assert len(versions) <= 2 and versions[-1] >= 1


def test_compaction_keeps_rows_and_reduces_files(spark):
    from tickhouse.streaming import sinks
    root = work_path(spark, "compact")
    for stream in _stream_in_parts(spark, parts=4):
        J.ingest(stream, f"{root}/ticks", f"{root}/rejects", f"{root}/cp", DRAIN).awaitTermination()
    log = spark.read.parquet(f"{root}/ticks")
    before = _rows(log, J.TICK_LOG_COLUMNS)
    days = [r[0] for r in log.select("dt").distinct().collect()]
    files_before = len(spark.read.parquet(f"{root}/ticks").inputFiles())
    sinks.compact(spark, f"{root}/ticks", log.schema, days)
    after = spark.read.parquet(f"{root}/ticks")
    assert _rows(after, J.TICK_LOG_COLUMNS) == before
    assert len(after.inputFiles()) == len(days) < files_before


def test_quote_stream_survives_batches_without_ticks(spark):
    import datetime as dt
    root, source = work_path(spark, "quiet"), work_path(spark, "quiet-topic")
    t = dt.datetime(2025, 3, 4, 10, 0, 5)
    batches = [[(1, 0, None, "zzz btc 1", t)], [(2, 0, None, "2025-03-04T10:00:01 btc 5", t)], [(3, 0, None, None, t)]]
    for rows in batches:
        spark.createDataFrame(rows, schemas.WIRE_RECORDS).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.WIRE_RECORDS).parquet(source)
        J.quote(stream, 1, f"{root}/quotes", f"{root}/state", f"{root}/cp", DRAIN).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{root}/quotes").select("currency", "first_price", "current_price").collect()]
    assert got == [("btc", 5.0, 5.0)]


def test_compaction_into_several_files_per_day(spark):
    from tickhouse.streaming import sinks
    path = work_path(spark, "compact-many")
    rows = read_table(spark, _base(), "wire_records").select("seq", "value", F.to_date("record_ts").alias("day"))
    for part in _land(rows, 6):
        part.write.mode("append").partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    days = [r[0] for r in stored.select("day").distinct().collect()]
    before = _rows(stored, ["seq", "value", "day"])
    sinks.compact(spark, path, stored.schema, days, part="day", files_per_day=3)
    after = spark.read.parquet(path)
    assert _rows(after, ["seq", "value", "day"]) == before
    assert len(after.inputFiles()) <= 3 * len(days)


def test_a_batch_with_ten_thousand_separate_hours(spark):
    source, root = work_path(spark, "scattered-topic"), work_path(spark, "scattered")
    hour = F.lit(dt.datetime(1990, 1, 1)) + F.make_dt_interval(hours=(F.col("id") % 10_000 * 3).cast("int"))
    line = F.concat(F.date_format(hour, "yyyy-MM-dd'T'HH:mm"), F.lit(" btc "), "id")
    rows = spark.range(10_100).select(F.col("id").alias("seq"), F.lit(0).alias("topic_partition"), F.lit(None).cast("string").alias("key"),
                                      line.alias("value"), hour.alias("record_ts"))
    for part in (rows.where("id < 6000"), rows.where("id >= 5000")):
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.WIRE_RECORDS).parquet(source)
        J.subscribe(stream, f"{root}/records", f"{root}/cp", DRAIN).awaitTermination()
        J.count_keys(stream, f"{root}/keys", f"{root}/counts", f"{root}/cp-count", DRAIN).awaitTermination()
    assert spark.read.parquet(f"{root}/records").count() == 10_100
    assert spark.read.parquet(f"{root}/counts").agg(F.sum("n")).first()[0] == 10_000


def test_a_table_landed_as_one_file_streams_only_that_file(spark):
    base = work_path(spark, "landed-file").removeprefix("file:")
    os.makedirs(f"{base}/old")
    records = read_table(spark, _base(), "wire_records").fillna("btc", ["key"]).toPandas()
    for path, rows in ((f"{base}/wire_records.parquet", records[:20]), (f"{base}/old/wire_records.parquet", records[20:50])):
        rows.to_parquet(path, index=False, coerce_timestamps="us")
    assert stream_jobs.topic_stream(spark, base, "earliest").count() == 20


def test_each_file_of_a_topic_keeps_the_order_of_a_key(spark):
    path = work_path(spark, "ordered-topic")
    records = read_table(spark, _base(), "wire_records").select("seq", "key", "value", "record_ts").orderBy(F.xxhash64("seq"))
    TP.append_new(spark, records, path)
    stored = spark.read.parquet(path).select("seq", "key", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    before = F.lag("seq").over(Window.partitionBy("file", "key").orderBy("at"))
    assert stored.withColumn("before", before).where("before > seq").isEmpty() and stored.count() > 1000
