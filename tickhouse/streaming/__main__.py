"""Launch a streaming job from the command line and run it until stopped.

    spark-submit tickhouse/streaming/__main__.py ingest --topic /data/topic \\
        --ticks /data/ticks --rejects /data/rejects --checkpoint /data/cp/ingest
    python -m tickhouse.streaming quote --topic prices --kafka kafka.bootstrap.servers=host:9092 \\
        --minutes 5 --quotes /data/quotes --state /data/quote-state --checkpoint /data/cp/quote

``--topic`` is a topic folder, or a Kafka topic name when ``--kafka`` options
are given. A job's first start skips what the topic already holds, unless
``--starting earliest`` asks for it; later starts go on from the checkpoint.
``--available-now`` drains what has landed and stops.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickhouse import schemas
from tickhouse.session import configure
from tickhouse.sources import topic as TP
from tickhouse.streaming import jobs as J
from tickhouse.streaming import watches as W


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickhouse.streaming", description="Run a tickhouse streaming job.")
    jobs = parser.add_subparsers(dest="job", required=True)
    specs = {
        "ingest": ("ticks", "rejects"),
        "upsert": ("table",),
        "quote": ("quotes", "state"),
        "reject-counts": ("rejects", "counts"),
        "key-count": ("keys", "counts"),
        "candles": ("candles", "late", "state"),
        "silences": ("raised", "ended", "state"),
    }
    publish = jobs.add_parser("publish", help="stamp and encode landed feed messages onto the topic")
    publish.add_argument("--feed", required=True, help="folder where feed_messages files land")
    publish.add_argument("--channels", required=True, help="the channels table (Parquet)")
    publish.add_argument("--topic", required=True, help="topic folder to append to, or a Kafka topic")
    publish.add_argument("--kafka", action="append", default=[], help="key=value option of the Kafka sink")
    publish.add_argument("--checkpoint", required=True)
    publish.add_argument("--available-now", action="store_true")
    for name, sinks in specs.items():
        job = jobs.add_parser(name)
        job.add_argument("--topic", required=True)
        job.add_argument("--kafka", action="append", default=[], help="key=value option of the Kafka source")
        job.add_argument("--starting", default="latest", choices=["earliest", "latest"])
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--available-now", action="store_true")
        for sink in sinks:
            job.add_argument(f"--{sink}", required=True)
        if name == "quote":
            job.add_argument("--minutes", type=int, default=1)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, start the named streaming job, and wait for it."""
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"tickhouse {args.job}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    trigger = {"availableNow": True} if args.available_now else None
    options = dict(o.split("=", 1) for o in args.kafka)
    if args.job == "publish":
        messages = spark.readStream.schema(schemas.FEED_MESSAGES).parquet(args.feed)
        channels = spark.read.schema(schemas.CHANNELS).parquet(args.channels)
        J.publish_feed(messages, channels, args.topic, args.checkpoint, trigger, **options).awaitTermination()
        return
    if options:
        records = TP.stream_topic(spark, None, fmt="kafka", starting=args.starting, subscribe=args.topic, **options)
    else:
        records = TP.stream_topic(spark, args.topic)
        if args.starting == "latest":
            records = TP.skip_present(records, TP.read_topic(spark, args.topic), args.checkpoint)
    if args.job == "ingest":
        query = J.ingest(records, args.ticks, args.rejects, args.checkpoint, trigger)
    elif args.job == "upsert":
        query = J.upsert(records, args.table, args.checkpoint, trigger)
    elif args.job == "quote":
        query = J.quote(records, args.minutes, args.quotes, args.state, args.checkpoint, trigger)
    elif args.job == "reject-counts":
        query = J.count_rejects(records, args.rejects, args.counts, args.checkpoint, trigger)
    elif args.job == "candles":
        query = W.candles(records, args.candles, args.late, args.state, args.checkpoint, trigger=trigger)
    elif args.job == "silences":
        query = W.silences(records, args.raised, args.ended, args.state, args.checkpoint, trigger=trigger)
    else:
        query = J.count_keys(records, args.keys, args.counts, args.checkpoint, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
