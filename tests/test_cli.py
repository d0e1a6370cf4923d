"""The command-line runner writes a report's rows to the output folder."""

from __future__ import annotations

import sql_check as oracle
from tickhouse import schemas
from tickhouse.__main__ import main
from tickhouse.plans import topic_reports as T
from tickhouse.session import work_path
from tickhouse.storage import path_exists


def test_runner_writes_the_report(spark):
    base = oracle.data_dir("sf0.001")
    out = work_path(spark, "cli")
    main(["store_reports.current_quote", base, out, "--param", "minutes=5"])
    written = spark.read.parquet(out)
    assert written.columns == ["currency", "first_price", "current_price", "ts"]
    assert written.count() > 0

    counted = work_path(spark, "cli-count")
    main(["topic_reports.table_count", base, counted, "--format", "json"])
    assert spark.read.json(counted).collect()[0].n == T.table_count(spark, base).collect()[0].n


def test_streaming_runner_drains_a_topic_folder(spark):
    from tickhouse.sources import topic as TP
    from tickhouse.sources.tables import read_table
    from tickhouse.streaming.__main__ import main as stream_main

    base = oracle.data_dir("sf0.001")
    topic = work_path(spark, "cli-topic")
    TP.append_new(spark, read_table(spark, base, "wire_records").select("seq", "key", "value", "record_ts"), topic)
    root = work_path(spark, "cli-stream")
    args = ["ingest", "--topic", topic, "--ticks", f"{root}/ticks", "--rejects", f"{root}/rejects", "--available-now"]
    stream_main([*args, "--checkpoint", f"{root}/cp-latest"])
    assert not path_exists(spark, f"{root}/ticks") or spark.read.schema(schemas.TICK_LOG).parquet(f"{root}/ticks").isEmpty()
    stream_main([*args, "--checkpoint", f"{root}/cp", "--starting", "earliest"])
    assert spark.read.parquet(f"{root}/ticks").count() == T.tick_project(spark, base).count()


def test_streaming_runner_publishes_the_feed(spark):
    from tickhouse.operators import feed as FD
    from tickhouse.sources import topic as TP
    from tickhouse.sources.tables import read_table, table_path
    from tickhouse.streaming.__main__ import main as stream_main

    base = oracle.data_dir("sf0.001")
    feed = work_path(spark, "cli-feed")
    read_table(spark, base, "feed_messages").write.parquet(feed)
    root = work_path(spark, "cli-publish")
    stream_main(["publish", "--feed", feed, "--channels", table_path(base, "channels"), "--topic", f"{root}/topic",
                 "--checkpoint", f"{root}/cp", "--available-now"])
    want = FD.to_wire_lines(read_table(spark, base, "feed_messages"), read_table(spark, base, "channels"))
    assert TP.read_topic(spark, f"{root}/topic").count() == want.count()


def test_streaming_runner_publishes_to_a_broker(spark, monkeypatch):
    from tickhouse.operators import feed as FD
    from tickhouse.sources import topic as TP
    from tickhouse.sources.tables import read_table, table_path
    from tickhouse.streaming.__main__ import main as stream_main

    base = oracle.data_dir("sf0.001")
    feed, root, sent = work_path(spark, "broker-feed"), work_path(spark, "broker"), []
    read_table(spark, base, "feed_messages").write.parquet(feed)
    monkeypatch.setattr(TP, "publish", lambda lines, path, **options: sent.append((lines.count(), options)))  # no broker in tests
    stream_main(["publish", "--feed", feed, "--channels", table_path(base, "channels"), "--topic", "prices",
                 "--kafka", "kafka.bootstrap.servers=host:9092", "--checkpoint", root, "--available-now"])
    want = FD.to_wire_lines(read_table(spark, base, "feed_messages"), read_table(spark, base, "channels")).count()
    assert sum(n for n, _ in sent) == want and sent[0][1] == {"fmt": "kafka", "topic": "prices", "kafka.bootstrap.servers": "host:9092"}
