"""Report queries over the price topic (``wire_records``).

Every distinct topic record (rows landed twice share a seq) is either a tick
or a reject. The reports parse once, keep only narrow columns, and aggregate
with map-side combining so that a hot symbol never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.operators import arrival as A
from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.plans import sql_parts as S
from tickhouse.operators.quantiles import exact_quantiles
from tickhouse.operators.replay import replay_quotes
from tickhouse.session import fresh_database, work_path
from tickhouse.sources import topic as TP
from tickhouse.sources.tables import read_table
from tickhouse.storage import written


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wire_records")


def _ticks(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return I.project_ticks(_records(spark, base), keep)


def _ticks_with_copies(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return I.project_ticks_all_copies(_records(spark, base), keep)


def wire_split(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record with its tokens."""
    records = _records(spark, base).select("seq", "value")
    return I.with_tokens(I.distinct_records(records))


WIRE_SPLIT_SQL = f"WITH {S.PARSED_LINES} SELECT seq, value, tokens FROM parsed"


def arity_filter(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records with at least three tokens."""
    return I.arity_filter(wire_split(spark, base))


ARITY_FILTER_SQL = f"WITH {S.PARSED_LINES} SELECT seq, value, tokens FROM parsed WHERE len(tokens) >= 3"


def tick_project(spark: SparkSession, base: str) -> DataFrame:
    """Valid records as typed ticks: seq, currency, price, ts, event_time."""
    return _ticks(spark, base)


TICK_PROJECT_SQL = f"WITH {S.TOPIC_TICKS} SELECT seq, currency, price, ts, event_time FROM ticks"


def tick_rejects_frame(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records with their reason, one per seq (not yet written)."""
    return I.reject_lines(_records(spark, base))


def tick_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot become ticks, written to a quarantine table and read back."""
    database = fresh_database(spark)
    table = f"{database}.tick_rejects"
    tick_rejects_frame(spark, base).write.saveAsTable(table)
    return spark.table(table)


TICK_REJECTS_SQL = f"WITH {S.PARSED_LINES} SELECT seq, value, reason FROM parsed WHERE reason IS NOT NULL"


def row_key(spark: SparkSession, base: str) -> DataFrame:
    """Every tick's row key ``<currency>_<ts>``."""
    return I.with_row_key(_ticks(spark, base)).select("seq", "id", "currency", "ts")


ROW_KEY_SQL = f"WITH {S.TOPIC_TICKS} SELECT seq, currency || '_' || ts AS id, currency, ts FROM ticks"


def last_write_wins(spark: SparkSession, base: str) -> DataFrame:
    """One tick per (currency, event_time): the one with the highest seq."""
    return K.last_write_wins(_ticks_with_copies(spark, base))


LAST_WRITE_WINS_SQL = f"WITH {S.RESOLVED} SELECT currency, event_time, price, ts, seq FROM resolved"


def table_count(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table's row count: distinct (currency, event_time) keys."""
    return K.count_keys(_ticks_with_copies(spark, base))


TABLE_COUNT_SQL = f"WITH {S.RESOLVED} SELECT count(*) AS n FROM resolved"


def daily_key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys per UTC day of event_time."""
    return K.keys_per_day(_ticks_with_copies(spark, base))


DAILY_KEY_COUNTS_SQL = f"WITH {S.RESOLVED} SELECT event_time::DATE AS dt, count(*) AS n FROM resolved GROUP BY 1"


def key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Keys written more than once, their competing prices and the winning write."""
    return K.key_collisions(_ticks(spark, base))


KEY_COLLISIONS_SQL = f"""
WITH {S.TOPIC_TICKS}
SELECT currency, event_time, count(*) AS messages, count(DISTINCT price) AS prices,
       arg_max(price, seq) AS winning_price, max(seq) AS winning_seq
FROM ticks GROUP BY currency, event_time HAVING count(*) >= 2"""


def symbol_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: ticks, distinct keys, time range, price range and the last price."""
    per_key = (_ticks(spark, base).groupBy("currency", "event_time")
               .agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"),
                    F.max_by("price", "seq").alias("winner")))
    return per_key.groupBy("currency").agg(
        F.sum("n").alias("ticks"), F.count(F.lit(1)).alias("keys"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.min("lo").alias("min_price"), F.max("hi").alias("max_price"),
        F.max_by("winner", "event_time").alias("last_price"))


SYMBOL_ACTIVITY_SQL = f"""
WITH {S.TOPIC_TICKS}
SELECT currency, count(*) AS ticks, count(DISTINCT event_time) AS keys, min(event_time) AS first_time,
       max(event_time) AS last_time, min(price) AS min_price, max(price) AS max_price,
       arg_max(price, (event_time, seq)) AS last_price
FROM ticks GROUP BY currency"""


def tick_rate(spark: SparkSession, base: str) -> DataFrame:
    """Ticks and distinct keys per symbol and minute of broker arrival."""
    ticks = _ticks(spark, base, keep=("record_ts",))
    per_key = ticks.groupBy("currency", F.date_trunc("minute", "record_ts").alias("minute"), "event_time").agg(
        F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("currency", "minute").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys"))


TICK_RATE_SQL = f"""
WITH {S.TOPIC_TICKS}
SELECT currency, date_trunc('minute', record_ts) AS minute, count(*) AS n, count(DISTINCT event_time) AS keys
FROM ticks GROUP BY 1, 2"""


def _delays(spark: SparkSession, base: str) -> DataFrame:
    ticks = _ticks(spark, base, keep=("record_ts",))
    return ticks.withColumn("delay_ms", F.unix_millis("record_ts") - F.unix_millis("event_time"))


def ingest_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Line-to-broker delay per symbol and hour of arrival: count, extremes and mean."""
    return _delays(spark, base).groupBy("currency", F.date_trunc("hour", "record_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("delay_ms").alias("min_ms"), F.max("delay_ms").alias("max_ms"),
        F.avg("delay_ms").alias("avg_ms"))


DELAY_SQL = f"""{S.TOPIC_TICKS},
delays AS (SELECT *, epoch_us(record_ts) // 1000 - epoch_ms(event_time) AS delay_ms FROM ticks)"""

INGEST_DELAY_STATS_SQL = f"""
WITH {DELAY_SQL}
SELECT currency, date_trunc('hour', record_ts) AS hour, count(*) AS n, min(delay_ms) AS min_ms,
       max(delay_ms) AS max_ms, avg(delay_ms) AS avg_ms
FROM delays GROUP BY 1, 2"""


def ingest_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per symbol (rank error 1/accuracy)."""
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    agg = _delays(spark, base).groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("currency", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                      F.col("q")[2].alias("p99_ms"))


def exact_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact median, 90th and 99th percentile delay per symbol, each the delay at that rank."""
    found = exact_quantiles(_delays(spark, base), "currency", "delay_ms", (50, 90, 99))
    return found.groupBy("currency", "n").pivot("percent", [50, 90, 99]).agg(F.first("delay_ms")).toDF("currency", "n", "p50_ms", "p90_ms", "p99_ms")


EXACT_DELAY_QUANTILES_SQL = f"""
WITH {DELAY_SQL},
ranked AS (
  SELECT currency, delay_ms, row_number() OVER (PARTITION BY currency ORDER BY delay_ms) AS place, count(*) OVER (PARTITION BY currency) AS n
  FROM delays)
SELECT currency, n, min(delay_ms) FILTER (place * 100 >= n * 50) AS p50_ms, min(delay_ms) FILTER (place * 100 >= n * 90) AS p90_ms,
       min(delay_ms) FILTER (place * 100 >= n * 99) AS p99_ms
FROM ranked GROUP BY currency, n"""


def distinct_keys_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per symbol and day, with a HyperLogLog++ sketch."""
    ticks = _ticks_with_copies(spark, base)
    return ticks.groupBy("currency", F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("event_time", rsd).alias("approx_keys"))


def table_count_approx(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct keys without an exact distinct."""
    ticks = _ticks_with_copies(spark, base)
    return ticks.agg(F.approx_count_distinct(F.xxhash64("currency", "event_time"), rsd).alias("n"))


def symbol_heavy_hitters(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all ticks, with their tick counts.

    Per-symbol counts combine map-side to at most one row per symbol and
    partition, so they are computed exactly; the threshold is applied to them.
    """
    counts = _ticks(spark, base).groupBy("currency").agg(F.count(F.lit(1)).alias("approx_ticks"))
    total = counts.agg(F.sum("approx_ticks")).scalar()
    return counts.where(F.col("approx_ticks") >= F.lit(share) * total)


def producer_retries(spark: SparkSession, base: str) -> DataFrame:
    """Texts carried by two or more distinct records, with their first and last offsets."""
    records = I.distinct_records(_records(spark, base).select("seq", "value", "record_ts").where(F.col("value").isNotNull()))
    grouped = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("record_ts", "seq").alias("first_ts"), F.max_by("record_ts", "seq").alias("last_ts"))
    return grouped.where(F.col("copies") >= 2).select(
        "value", "copies", "first_seq", "last_seq",
        ((F.unix_micros("last_ts") - F.unix_micros("first_ts")).cast("long") / F.lit(1000)).cast("long").alias("span_ms"))


PRODUCER_RETRIES_SQL = """
WITH records AS (SELECT DISTINCT ON (seq) * FROM wire_records)
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       (epoch_us(arg_max(record_ts, seq)) - epoch_us(arg_min(record_ts, seq))) // 1000 AS span_ms
FROM records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""


def landing_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Offsets landed more than once, and whether every copy is identical."""
    records = _records(spark, base)
    variants = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("n"))
    per_seq = variants.groupBy("seq").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_seq.where(F.col("copies") >= 2).select("seq", "copies", (F.col("variants") == 1).alias("identical"))


LANDING_DUPLICATES_SQL = """
WITH variants AS (
  SELECT seq, count(*) AS n FROM wire_records GROUP BY seq, topic_partition, key, value, record_ts)
SELECT seq, sum(n)::BIGINT AS copies, count(*) = 1 AS identical FROM variants GROUP BY seq HAVING sum(n) >= 2"""


def late_ticks(spark: SparkSession, base: str, late_seconds: int = 60) -> DataFrame:
    """Ticks that arrived more than L seconds after a newer tick of the same symbol."""
    # Copies are removed first (combined map-side), so even a huge group of
    # copies of one record cannot fill one scan task.
    ticks = written(_ticks(spark, base).select("seq", "currency", "event_time"), "arrived-ticks")
    scanned = A.prior_max(ticks, width=A.even_width(ticks))
    lag = F.unix_millis("prior_max") - F.unix_millis("event_time")
    late = scanned.where((F.unix_micros("prior_max") - F.unix_micros("event_time")) > F.lit(late_seconds * 1_000_000))
    return late.select("seq", "currency", "event_time", "prior_max", lag.alias("lag_ms"))


LATE_TICKS_SQL = f"""
WITH {S.TOPIC_TICKS},
scanned AS (
  SELECT seq, currency, event_time,
         max(event_time) OVER (PARTITION BY currency ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ticks)
SELECT seq, currency, event_time, prior_max, epoch_ms(prior_max) - epoch_ms(event_time) AS lag_ms
FROM scanned WHERE epoch_us(prior_max) - epoch_us(event_time) > 60000000"""


def reject_summary_frame(spark: SparkSession, base: str) -> DataFrame:
    """Rejects counted per arrival day and reason, with the first example (not yet written)."""
    rejects = I.reject_lines(_records(spark, base), keep=("record_ts",))
    return rejects.groupBy(F.to_date("record_ts").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("example_seq"), F.min_by("value", "seq").alias("example"))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per arrival day and reason, with the first example; written as a table."""
    database = fresh_database(spark)
    table = f"{database}.reject_summary"
    reject_summary_frame(spark, base).write.saveAsTable(table)
    return spark.table(table)


REJECT_SUMMARY_SQL = f"""
WITH {S.PARSED_LINES}
SELECT record_ts::DATE AS day, reason, count(*) AS n, min(seq) AS example_seq, arg_min_null(value, seq) AS example
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2"""


def topic_replay(spark: SparkSession, base: str) -> DataFrame:
    """The whole topic from its first record, one row per distinct offset, unparsed."""
    return I.distinct_records(_records(spark, base).select("seq", "key", "value", "record_ts"))


TOPIC_REPLAY_SQL = """
SELECT DISTINCT ON (seq) seq, key, value, timezone('UTC', record_ts) AS record_ts FROM wire_records"""


def store_topic_diff(spark: SparkSession, base: str) -> DataFrame:
    """Ids whose stored row and topic-rebuilt row disagree, or that exist on one side only.

    Both sides have unique ids, so one full outer join on id (a plain
    sort-merge join without hot keys) compares them.
    """
    topic = K.last_write_wins(_ticks_with_copies(spark, base)).select(
        F.concat("currency", F.lit("_"), "ts").alias("id"), F.col("price").alias("topic_price"),
        F.lit(True).alias("in_topic"))
    store = read_table(spark, base, "tick_store").select(
        "id", F.col("price").alias("store_price"), F.lit(True).alias("in_store"))
    joined = store.join(topic, "id", "full_outer")
    same = (F.col("store_price") == F.col("topic_price")) & ~F.isnan("store_price")
    status = (F.when(F.col("in_topic").isNull(), F.lit("store_only"))
              .when(F.col("in_store").isNull(), F.lit("topic_only"))
              .when(~F.coalesce(same, F.lit(False)), F.lit("price_differs")))
    return joined.select("id", status.alias("status"), "store_price", "topic_price").where(F.col("status").isNotNull())


STORE_TOPIC_DIFF_SQL = f"""
WITH {S.RESOLVED},
topic AS (SELECT currency || '_' || ts AS id, price AS topic_price FROM resolved),
joined AS (
  SELECT coalesce(s.id, t.id) AS id, s.id IS NOT NULL AS in_store, t.id IS NOT NULL AS in_topic,
         s.price AS store_price, t.topic_price
  FROM tick_store s FULL OUTER JOIN topic t ON s.id = t.id)
SELECT id, CASE WHEN NOT in_topic THEN 'store_only' WHEN NOT in_store THEN 'topic_only' ELSE 'price_differs' END AS status,
       store_price, topic_price
FROM joined
WHERE NOT in_topic OR NOT in_store OR store_price IS NULL OR lower(store_price::VARCHAR) LIKE '%nan' OR store_price <> topic_price"""


REPLAY_START = "2025-03-03T00:00:00"
REPLAY_END = "2025-03-17T00:00:00"


def quote_replay(spark: SparkSession, base: str, every_minutes: int = 60, minutes: int = 5,
                 start: str = REPLAY_START, end: str = REPLAY_END) -> DataFrame:
    """Each symbol's quote as the dashboard saw it at every poll, from records arrived by then."""
    ticks = written(_ticks_with_copies(spark, base, keep=("record_ts",)).drop("ts"), "replayed-ticks")
    return replay_quotes(ticks, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end),
                         every_minutes, minutes)


QUOTE_REPLAY_SQL = f"""
WITH {S.TOPIC_TICKS},
polls AS (SELECT TIMESTAMP '2025-03-03 00:00:00' + to_minutes(k * 60) AS poll_time FROM range(1, 337) t(k)),
visible AS (SELECT p.poll_time, t.* FROM polls p JOIN ticks t ON t.record_ts <= p.poll_time),
res AS (SELECT poll_time, currency, event_time, arg_max(price, seq) AS price FROM visible GROUP BY ALL),
anch AS (SELECT poll_time, epoch_ms(max(event_time)) // 1000 AS a FROM res GROUP BY poll_time),
win AS (SELECT r.* FROM res r JOIN anch USING (poll_time) WHERE epoch_ms(r.event_time) // 1000 >= anch.a - 300),
q AS (SELECT poll_time, currency, arg_min(price, event_time) AS first_price, arg_max(price, event_time) AS current_price,
             max(event_time) AS et FROM win GROUP BY ALL)
SELECT poll_time, currency, first_price, current_price, {S.render('et')} AS ts,
       {S.ROUND4.format(x=S.CHANGE_RAW.format(f='first_price', c='current_price'))} AS change_pct
FROM q"""


def topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every distinct record to a topic folder with key and value; read it back."""
    target = work_path(spark, "published-topic")
    TP.append_new(spark, _records(spark, base).select("seq", "key", "value", "record_ts"), target)
    return TP.read_topic(spark, target).select(F.col("seq").alias("source_seq"), "key", "value")


TOPIC_PUBLISH_SQL = "SELECT DISTINCT ON (seq) seq AS source_seq, key, value FROM wire_records"


SYMBOL_HEAVY_HITTERS_SQL = f"""
WITH {S.TOPIC_TICKS},
counts AS (SELECT currency, count(*) AS approx_ticks FROM ticks GROUP BY currency)
SELECT * FROM counts WHERE approx_ticks >= 0.01 * (SELECT sum(approx_ticks) FROM counts)"""


def price_candles(spark: SparkSession, base: str, lengths: tuple[int, ...] = (1, 60, 1440)) -> DataFrame:
    """Opening, highest, lowest and closing price per symbol and candle, for each length in minutes.

    Candles start at midnight UTC, so each length must divide a day. Late ticks
    count in the candle of their own time.
    """
    if any(n <= 0 or 1440 % n for n in lengths):
        raise ValueError(f"candle lengths must divide a day: {lengths}")
    ticks = K.last_write_wins(_ticks_with_copies(spark, base)).select(
        "currency", "event_time", "price", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("minutes"))
    width = F.col("minutes").cast("bigint") * 60
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / width) * width)
    return ticks.groupBy("minutes", "currency", start.alias("start")).agg(
        F.min_by("price", "event_time").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "event_time").alias("close"), F.count("*").alias("ticks"))


PRICE_CANDLES_SQL = f"""
WITH {S.RESOLVED}
SELECT n::INT AS minutes, currency, time_bucket(to_minutes(n::INT), event_time, TIMESTAMP '2000-01-01') AS start,
       arg_min(price, event_time) AS open, max(price) AS high, min(price) AS low, arg_max(price, event_time) AS close, count(*) AS ticks
FROM resolved, (VALUES (1), (60), (1440)) lengths(n) GROUP BY ALL"""


def price_spikes(spark: SparkSession, base: str, percent: float = 50) -> DataFrame:
    """Misprints: prices above both neighbouring ticks of the symbol, or below both, by more than ``percent`` of each."""
    ticks = A.with_neighbours(K.last_write_wins(_ticks_with_copies(spark, base)).select("currency", "event_time", "price", "seq"))

    def far(neighbour: str):
        return F.abs(F.col("price") - F.col(neighbour)) > F.abs(neighbour) * percent / 100

    above = (F.col("price") > F.col("previous")) & (F.col("price") > F.col("following"))
    below = (F.col("price") < F.col("previous")) & (F.col("price") < F.col("following"))
    return ticks.where((above | below) & far("previous") & far("following")).select(
        "currency", "event_time", "price", F.col("previous").alias("prev_price"), F.col("following").alias("next_price"), "seq")


PRICE_SPIKES_SQL = f"""
WITH {S.RESOLVED},
around AS (
  SELECT currency, event_time, price, lag(price) OVER w AS prev_price, lead(price) OVER w AS next_price, seq
  FROM resolved WINDOW w AS (PARTITION BY currency ORDER BY event_time))
SELECT * FROM around
WHERE (price > greatest(prev_price, next_price) OR price < least(prev_price, next_price)) AND prev_price IS NOT NULL AND next_price IS NOT NULL
  AND abs(price - prev_price) > abs(prev_price) * 0.5 AND abs(price - next_price) > abs(next_price) * 0.5"""
