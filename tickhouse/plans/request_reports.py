"""Quote requests: normalising them, answering them in bulk, and delivering quotes.

A request names a symbol and a lookback in minutes. The dashboard sends one
at a time; here a whole table of requests is answered at once. All requests
share one anchor (the newest store tick), so the store is summarised once
per (symbol, minute back from the anchor) over the widest lookback, and each
distinct (symbol, lookback) pair merges at most 61 summary rows. The work on
the store does not grow with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions import metrics as M
from tickhouse.functions import parsing as P
from tickhouse.operators import ingest as I
from tickhouse.operators import quotes as Q
from tickhouse.operators.as_of import quotes_as_of
from tickhouse.operators.joins import lookup_join
from tickhouse.operators.ranges import price_ranges, price_stretches
from tickhouse.plans import sql_parts as S
from tickhouse.plans.store_reports import AS_OF_SQL, DEFAULT_AS_OF, _age_label_sql
from tickhouse.session import work_path
from tickhouse.sources.tables import read_table
from tickhouse.storage import written

DEFAULT_CURRENCY = "btc"
MAX_LOOKBACK = 60


def clamp_requests(requests: DataFrame) -> DataFrame:
    """Default symbol 'btc' and lookback 1, with the lookback limited to 1-60 minutes."""
    return requests.select("request_id",
                           F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
                           M.clamp_minutes("minutes", 1, 1, MAX_LOOKBACK).alias("minutes"))


def pair_answers(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """One quote per requested (currency, minutes) whose window holds a tick, computed once."""
    pairs = requests.select("currency", "minutes").distinct()
    return written(Q.with_change(Q.quotes_from_summaries(summaries, pairs)), "answers")


def answer(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Quotes for clamped requests from minute summaries; a request without window ticks gets no row.

    Most requests ask for the default symbol and lookback, so the answers go to
    the requests and not both to a task per pair.
    """
    return lookup_join(requests, pair_answers(summaries, requests), ["currency", "minutes"]).select(
        "request_id", "currency", "minutes", "first_price", "current_price", "ts", "change_pct", "direction")


def lookback_clamp(spark: SparkSession, base: str) -> DataFrame:
    """Every request with its default-filled, clamped symbol and lookback."""
    return clamp_requests(read_table(spark, base, "quote_requests"))


CLAMPED_SQL = """
clamped AS (
  SELECT request_id, coalesce(currency, 'btc') AS currency,
         least(greatest(coalesce(minutes, 1), 1), 60)::INTEGER AS minutes
  FROM quote_requests)"""

LOOKBACK_CLAMP_SQL = f"WITH {CLAMPED_SQL} SELECT * FROM clamped"


def answer_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each request's quote against the store, at most one row per request."""
    summaries = Q.store_minute_summaries(read_table(spark, base, "tick_store"), MAX_LOOKBACK)
    return answer(summaries, clamp_requests(read_table(spark, base, "quote_requests")))


ANSWERS_SQL = f"""{S.STORE_TICKS},{CLAMPED_SQL},
anchor AS (SELECT max(event_time) AS a FROM store_ticks),
pairs AS (SELECT DISTINCT currency, minutes FROM clamped),
win AS (
  SELECT p.minutes, t.* FROM store_ticks t JOIN pairs p ON t.currency = p.currency, anchor
  WHERE epoch_ms(t.event_time) // 1000 >= epoch_ms(anchor.a) // 1000 - 60 * p.minutes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY minutes, currency ORDER BY event_time, id) AS r_first,
            row_number() OVER (PARTITION BY minutes, currency ORDER BY event_time DESC, id DESC) AS r_last
  FROM win),
quotes AS (
  SELECT f.minutes, f.currency, f.price AS first_price, l.price AS current_price, l.ts
  FROM ranked f JOIN ranked l ON f.minutes = l.minutes AND f.currency = l.currency AND f.r_first = 1 AND l.r_last = 1),
answers AS (
  SELECT c.request_id, c.currency, c.minutes, q.first_price, q.current_price, q.ts, {S.change_cols('q.first_price', 'q.current_price')}
  FROM clamped c JOIN quotes q ON c.currency = q.currency AND c.minutes = q.minutes)"""

ANSWER_REQUESTS_SQL = f"WITH {ANSWERS_SQL} SELECT * FROM answers"


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per requested symbol text: requests, answered requests and their share."""
    requests = clamp_requests(read_table(spark, base, "quote_requests"))
    summaries = Q.store_minute_summaries(read_table(spark, base, "tick_store"), MAX_LOOKBACK)
    answered = pair_answers(summaries, requests).select("currency", "minutes", F.lit(True).alias("hit"))
    asked = requests.groupBy("currency", "minutes").agg(F.count(F.lit(1)).alias("n"))
    counts = asked.join(answered, ["currency", "minutes"], "left").groupBy("currency").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("answered"))
    return counts.withColumn("share", F.col("answered") / F.col("requests"))


REQUEST_OUTCOMES_SQL = f"""
WITH {ANSWERS_SQL}
SELECT c.currency, count(*) AS requests, count(a.request_id) AS answered, count(a.request_id) / count(*) AS share
FROM clamped c LEFT JOIN answers a ON c.request_id = a.request_id GROUP BY c.currency"""


def requests_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each request's quote as the dashboard saw it: from the topic records that had arrived when it was made."""
    given = read_table(spark, base, "quote_requests")
    requests = clamp_requests(given).join(given.select("request_id", "requested_at"), "request_id")
    ticks = written(I.project_ticks_all_copies(read_table(spark, base, "wire_records"), keep=("record_ts",)).drop("ts"), "ticks-with-arrival")
    quotes = quotes_as_of(requests, ticks).select(
        "request_id", "currency", "minutes", F.col("first.price").alias("first_price"), F.col("last.price").alias("current_price"),
        P.render_time("last.event_time").alias("ts"))
    return Q.with_change(quotes)


REQUESTS_AS_OF_SQL = f"""
WITH {S.TOPIC_TICKS},{CLAMPED_SQL},
asked AS (SELECT c.*, timezone('UTC', q.requested_at) AS requested_at FROM clamped c JOIN quote_requests q USING (request_id)),
anchors AS (
  SELECT a.request_id, epoch_ms(max(t.event_time)) // 1000 AS newest
  FROM (SELECT request_id, requested_at FROM asked) a JOIN ticks t ON t.record_ts <= a.requested_at GROUP BY a.request_id),
known AS (
  SELECT a.request_id, t.event_time, arg_max(t.price, t.seq) AS price
  FROM asked a JOIN anchors USING (request_id) JOIN ticks t ON t.currency = a.currency AND t.record_ts <= a.requested_at
  WHERE epoch_ms(t.event_time) // 1000 >= newest - 60 * a.minutes GROUP BY ALL),
quotes AS (
  SELECT request_id, arg_min(price, event_time) AS first_price, arg_max(price, event_time) AS current_price, max(event_time) AS event_time
  FROM known GROUP BY request_id)
SELECT request_id, currency, minutes, first_price, current_price, {S.render('event_time')} AS ts, {S.change_cols()}
FROM asked JOIN quotes USING (request_id)"""


def price_range_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each request's highest and lowest price over its lookback before it was made; lookbacks have no upper limit."""
    until = F.unix_seconds("requested_at")
    minutes = F.greatest(F.coalesce("minutes", F.lit(1)), F.lit(1))
    requests = read_table(spark, base, "quote_requests").select(
        "request_id", F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"), minutes.alias("minutes"), until.alias("until"),
        # A lookback beyond the year 1 holds every tick.
        F.greatest(until - 60 * minutes.cast("bigint"), F.lit(Q.EARLIEST_S)).alias("since"))
    stretches = price_stretches(Q.store_ticks(read_table(spark, base, "tick_store")))
    return price_ranges(requests, stretches).select("request_id", "currency", "minutes", "high", "low")


PRICE_RANGE_LOOKUP_SQL = f"""
WITH {S.STORE_TICKS},
asked AS (
  SELECT request_id, coalesce(currency, 'btc') AS currency, greatest(coalesce(minutes, 1), 1)::INTEGER AS minutes,
         epoch_ms(timezone('UTC', requested_at)) // 1000 AS until
  FROM quote_requests)
SELECT a.request_id, a.currency, a.minutes, max(t.price) AS high, min(t.price) AS low
FROM asked a JOIN store_ticks t ON t.currency = a.currency
WHERE epoch_ms(t.event_time) // 1000 BETWEEN a.until - 60 * a.minutes::BIGINT AND a.until
GROUP BY a.request_id, a.currency, a.minutes"""


def dashboard_quote(spark: SparkSession, base: str, currency: str = DEFAULT_CURRENCY, minutes: int = 1,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One dashboard request: the symbol's quote with change, direction, age and JSON."""
    window = Q.store_window(read_table(spark, base, "tick_store"), minutes, currency=currency)
    quote = Q.with_age(Q.with_change(Q.quotes_of(window)), as_of)
    return quote.select("currency", "first_price", "current_price", "ts", "change_pct", "direction",
                        "age_ms", "age_label", Q.quote_json(quote).alias("json"))


DASHBOARD_QUOTE_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')},
one AS (SELECT *, epoch_ms({AS_OF_SQL}) - epoch_ms(event_time) AS age_ms FROM quotes WHERE currency = 'btc')
SELECT currency, first_price, current_price, ts, {S.change_cols()}, age_ms, {_age_label_sql('age_ms')} AS age_label,
       json_object('currency', currency, 'first_price', first_price, 'current_price', current_price, 'ts', ts)::VARCHAR AS json
FROM one"""


def write_quote_json(quotes: DataFrame, path: str) -> None:
    """Write quotes as JSON Lines: one object per line, one line per symbol."""
    quotes.select(Q.quote_json(quotes).alias("value")).write.mode("errorifexists").text(path)


def quote_json(spark: SparkSession, base: str) -> DataFrame:
    """One-minute quotes delivered as JSON Lines; returns the objects as written."""
    quotes = Q.quotes_of(Q.store_window(read_table(spark, base, "tick_store"), 1))
    path = work_path(spark, "quote-json")
    write_quote_json(quotes, path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.currency").alias("currency"), F.col("value").alias("json"))


QUOTE_JSON_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')}
SELECT currency, json_object('currency', currency, 'first_price', first_price,
                             'current_price', current_price, 'ts', ts)::VARCHAR AS json
FROM quotes"""
