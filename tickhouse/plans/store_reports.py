"""Report queries over the stored tick table.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in DuckDB
SQL over tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickhouse.functions.parsing import parse_time
from tickhouse.operators import arrival as A
from tickhouse.operators import quotes as Q
from tickhouse.operators.joins import lookup_join
from tickhouse.plans import sql_parts as S
from tickhouse.sources.tables import read_table

DEFAULT_AS_OF = "2025-03-17 00:00:00"


def _store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_store")


def _store_ticks(spark: SparkSession, base: str) -> DataFrame:
    return Q.store_ticks(_store(spark, base))


def current_quote(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """Each symbol's first price, latest price and latest time text over the last N minutes."""
    return Q.quotes_of(Q.store_window(_store(spark, base), minutes)).select("currency", "first_price", "current_price", "ts")


CURRENT_QUOTE_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')}
SELECT currency, first_price, current_price, ts FROM quotes"""


def lookback_filter(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """Store ticks within N minutes before the newest store tick of any symbol."""
    return Q.store_window(_store(spark, base), minutes).select("id", "currency", "price", "ts", "event_time")


LOOKBACK_FILTER_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')}
SELECT id, currency, price, ts, event_time FROM win"""


def anchor_attach(spark: SparkSession, base: str) -> DataFrame:
    """Every store tick with its own and the table's newest time as whole epoch seconds."""
    ticks = _store_ticks(spark, base)
    return ticks.select("id", "currency", "price", "ts",
                        F.unix_seconds("event_time").alias("epoch_s"),
                        F.unix_seconds(Q.anchor(ticks)).alias("anchor_s"))


ANCHOR_ATTACH_SQL = f"""
WITH {S.STORE_TICKS}
SELECT id, currency, price, ts, epoch_ms(event_time) // 1000 AS epoch_s,
       (SELECT epoch_ms(max(event_time)) // 1000 FROM store_ticks) AS anchor_s
FROM store_ticks"""


def latest_ts(spark: SparkSession, base: str) -> DataFrame:
    """The newest valid tick time of the store and the text it was stored as."""
    ticks = _store_ticks(spark, base)
    newest = ticks.agg(F.max(F.struct("event_time", "id", "ts")).alias("n"))
    return newest.select(F.col("n.event_time").alias("latest"), F.col("n.ts").alias("latest_ts"))


LATEST_TS_SQL = f"""
WITH {S.STORE_TICKS}
SELECT event_time AS latest, ts AS latest_ts FROM store_ticks
ORDER BY event_time DESC, id DESC LIMIT 1"""


def epoch_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row's time text as whole epoch seconds (NULL when not a valid time)."""
    return _store(spark, base).select("id", "ts", F.unix_seconds(parse_time("ts")).alias("epoch_s"))


EPOCH_SECONDS_SQL = f"""
SELECT id, ts, epoch_ms({S.time_of('ts')}) // 1000 AS epoch_s FROM tick_store"""


def symbol_filter(spark: SparkSession, base: str, currency: str = "btc") -> DataFrame:
    """Stored rows of one symbol, matched exactly (no trimming or case folding)."""
    return _store(spark, base).where(F.col("currency") == F.lit(currency))


SYMBOL_FILTER_SQL = "SELECT id, currency, price, ts FROM tick_store WHERE currency = 'btc'"


def first_price(spark: SparkSession, base: str) -> DataFrame:
    """Every store tick with the price of its symbol's earliest tick."""
    ticks = _store_ticks(spark, base)
    return lookup_join(ticks, Q.opening_prices(ticks).persist(), "currency").select("id", "currency", "price", "ts", "first_price")


FIRST_PRICE_SQL = f"""
WITH {S.STORE_TICKS}
SELECT id, currency, price, ts,
       first_value(price) OVER (PARTITION BY currency ORDER BY event_time, id DESC) AS first_price
FROM store_ticks"""


def last_price(spark: SparkSession, base: str) -> DataFrame:
    """Every store tick with the price of its symbol's latest tick."""
    ticks = _store_ticks(spark, base)
    ends = Q.symbol_ends(ticks).select("currency", "current_price")
    return lookup_join(ticks, ends.persist(), "currency").select("id", "currency", "price", "ts", "current_price")


LAST_PRICE_SQL = f"""
WITH {S.STORE_TICKS}
SELECT id, currency, price, ts,
       first_value(price) OVER (PARTITION BY currency ORDER BY event_time DESC, id DESC) AS current_price
FROM store_ticks"""


def latest_tick(spark: SparkSession, base: str, currency: str | None = None) -> DataFrame:
    """Each symbol's newest store tick, or only the requested symbol's."""
    ticks = _store_ticks(spark, base).select("id", "currency", "price", "ts", "event_time")
    if currency is not None:
        ticks = ticks.where(F.col("currency") == F.lit(currency))
    return Q.latest_ticks(ticks).select("id", "currency", "price", "ts", "event_time")


LATEST_TICK_SQL = f"""
WITH {S.STORE_TICKS}
SELECT id, currency, price, ts, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY event_time DESC, id DESC) AS r FROM store_ticks)
WHERE r = 1"""


def _quotes_with_raw(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    return Q.with_change(Q.quotes_of(Q.store_window(_store(spark, base), minutes)), keep_raw=True)


def change_pct(spark: SparkSession, base: str) -> DataFrame:
    """Each one-minute quote's unrounded percent change (NULL for a zero first price)."""
    return _quotes_with_raw(spark, base).select("currency", "first_price", "current_price", "change_raw")


CHANGE_PCT_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')}
SELECT currency, first_price, current_price, {S.CHANGE_RAW.format(f='first_price', c='current_price')} AS change_raw
FROM quotes"""


def change_round(spark: SparkSession, base: str) -> DataFrame:
    """Each one-minute quote's change rounded to four places, halves up."""
    return _quotes_with_raw(spark, base).select("currency", "change_raw", "change_pct")


CHANGE_ROUND_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')},
raw AS (SELECT currency, {S.CHANGE_RAW.format(f='first_price', c='current_price')} AS change_raw FROM quotes)
SELECT currency, change_raw, {S.ROUND4.format(x='change_raw')} AS change_pct FROM raw"""


def change_direction(spark: SparkSession, base: str) -> DataFrame:
    """Each one-minute quote's direction, from the unrounded change."""
    return _quotes_with_raw(spark, base).select("currency", "change_raw", "direction")


CHANGE_DIRECTION_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')},
raw AS (SELECT currency, {S.CHANGE_RAW.format(f='first_price', c='current_price')} AS change_raw FROM quotes)
SELECT currency, change_raw, {S.DIRECTION.format(x='change_raw')} AS direction FROM raw"""


def quote_age(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How stale each one-minute quote is at ``as_of``, in ms and as a label."""
    quotes = Q.quotes_of(Q.store_window(_store(spark, base), 1))
    return Q.with_age(quotes, as_of).select("currency", "ts", "age_ms", "age_label")


def _age_label_sql(ms: str) -> str:
    a = f"abs({ms})::DOUBLE"

    def r(unit: str) -> str:
        return f"floor({a} / ({unit}) + 0.5)::BIGINT"
    s, m, h, d = r("1000"), r("60000"), r("3600000"), r("86400000")
    mo, y = r("86400000 * 146097.0 / 4800"), r("86400000 * 146097.0 / 400")
    text = (f"CASE WHEN {s} < 45 THEN 'a few seconds' WHEN {m} <= 1 THEN 'a minute' "
            f"WHEN {m} < 45 THEN {m}::VARCHAR || ' minutes' WHEN {h} <= 1 THEN 'an hour' "
            f"WHEN {h} < 22 THEN {h}::VARCHAR || ' hours' WHEN {d} <= 1 THEN 'a day' "
            f"WHEN {d} < 26 THEN {d}::VARCHAR || ' days' WHEN {mo} <= 1 THEN 'a month' "
            f"WHEN {mo} < 11 THEN {mo}::VARCHAR || ' months' WHEN {y} <= 1 THEN 'a year' "
            f"ELSE {y}::VARCHAR || ' years' END")
    return f"CASE WHEN {ms} >= 0 THEN {text} || ' ago' ELSE 'in ' || {text} END"


AS_OF_SQL = "TIMESTAMP '2025-03-17 00:00:00'"

QUOTE_AGE_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '1')},
aged AS (SELECT currency, ts, epoch_ms({AS_OF_SQL}) - epoch_ms(event_time) AS age_ms FROM quotes)
SELECT currency, ts, age_ms, {_age_label_sql('age_ms')} AS age_label FROM aged"""


def quote_multi_lookback(spark: SparkSession, base: str, lookbacks: tuple[int, ...] = Q.LOOKBACK_BOARD) -> DataFrame:
    """Every symbol's quote for several lookbacks against one anchor.

    One pass over the widest window builds per-minute summaries; each
    lookback merges the summaries it covers.
    """
    summaries = Q.store_minute_summaries(_store(spark, base), max(lookbacks))
    boards = spark.createDataFrame([(int(m),) for m in lookbacks], "minutes int")
    quotes = Q.quotes_from_summaries(summaries, boards)
    return Q.with_change(quotes).select("minutes", "currency", "first_price", "current_price", "ts", "change_pct", "direction")


QUOTE_MULTI_LOOKBACK_SQL = f"""
WITH {S.STORE_TICKS},
anchor AS (SELECT max(event_time) AS a FROM store_ticks),
boards AS (SELECT unnest([1, 5, 15, 30, 60]) AS minutes),
win AS (
  SELECT b.minutes, t.* FROM store_ticks t, anchor, boards b
  WHERE epoch_ms(t.event_time) // 1000 >= epoch_ms(anchor.a) // 1000 - 60 * b.minutes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY minutes, currency ORDER BY event_time, id) AS r_first,
            row_number() OVER (PARTITION BY minutes, currency ORDER BY event_time DESC, id DESC) AS r_last
  FROM win),
quotes AS (
  SELECT f.minutes, f.currency, f.price AS first_price, l.price AS current_price, l.ts
  FROM ranked f JOIN ranked l ON f.minutes = l.minutes AND f.currency = l.currency AND f.r_first = 1 AND l.r_last = 1)
SELECT minutes::INTEGER AS minutes, currency, first_price, current_price, ts, {S.change_cols()} FROM quotes"""


def silent_symbols(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """Symbols with store ticks but none in the window, and how long they were quiet."""
    ticks = _store_ticks(spark, base)
    anchor_time = Q.anchor(ticks)
    last = ticks.groupBy("currency").agg(F.max("event_time").alias("last_time"))
    silent = last.where(F.col("last_time") < Q.window_start(anchor_time, minutes))
    return silent.select("currency", "last_time",
                         (F.unix_seconds(anchor_time) - F.unix_seconds("last_time")).alias("silent_s"))


SILENT_SYMBOLS_SQL = f"""
WITH {S.STORE_TICKS},
anchor AS (SELECT epoch_ms(max(event_time)) // 1000 AS a FROM store_ticks),
last AS (SELECT currency, max(event_time) AS last_time FROM store_ticks GROUP BY currency)
SELECT currency, last_time, anchor.a - epoch_ms(last_time) // 1000 AS silent_s
FROM last, anchor WHERE epoch_ms(last_time) // 1000 < anchor.a - 60"""


def top_movers(spark: SparkSession, base: str, minutes: int = 60, k: int = 10) -> DataFrame:
    """The k symbols with the largest absolute change over the last N minutes."""
    quotes = Q.with_change(Q.quotes_of(Q.store_window(_store(spark, base), minutes)), keep_raw=True)
    ranked = (quotes.where(F.col("change_raw").isNotNull())
              .orderBy(F.abs("change_raw").desc(), F.col("currency").asc())
              .limit(k))
    # At most k rows remain; numbering them needs no partitioning.
    order = Window.orderBy(F.abs("change_raw").desc(), F.col("currency").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "currency", "change_pct", "direction")


TOP_MOVERS_SQL = f"""
WITH {S.STORE_TICKS},{S.window_quotes('store_ticks', '60')},
raw AS (SELECT currency, first_price, current_price,
               {S.CHANGE_RAW.format(f='first_price', c='current_price')} AS change_raw FROM quotes)
SELECT rank::INTEGER AS rank, currency, change_pct, direction FROM (
  SELECT row_number() OVER (ORDER BY abs(change_raw) DESC, currency ASC) AS rank, currency,
         {S.ROUND4.format(x='change_raw')} AS change_pct, {S.DIRECTION.format(x='change_raw')} AS direction
  FROM raw WHERE change_raw IS NOT NULL)
WHERE rank <= 10"""


def table_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first n stored rows in key order (ids compare as UTF-8 bytes)."""
    return _store(spark, base).orderBy("id").limit(n)


TABLE_PREVIEW_SQL = "SELECT id, currency, price, ts FROM tick_store ORDER BY id LIMIT 20"


SPAN_START, SPAN_END = "2025-03-03 00:00:00", "2025-03-17 00:00:00"
_HOUR_MICROS = 3_600_000_000


def quote_gaps(spark: SparkSession, base: str, k: int = 3, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Each symbol's k longest stretches without a tick between ``start`` and ``end`` (UTC, both included).

    The stretches before the first tick and after the last one count. Ticks are
    scanned hour by hour, so a busy symbol is spread over many tasks.
    """
    first, last = (F.lit(t).cast("timestamp") for t in (start, end))
    marks = _store_ticks(spark, base).where(F.col("event_time").between(first, last)).select("currency", "event_time").distinct()
    ends = marks.select("currency").distinct().select("currency", F.explode(F.array(first, last)).alias("event_time"))
    marks = marks.union(ends).distinct().withColumn("at", F.unix_micros("event_time"))
    gaps = A.prior_max(marks, order="at", width=_HOUR_MICROS).where(F.col("prior_max").isNotNull()).select(
        "currency", F.col("prior_max").alias("gap_start"), F.col("event_time").alias("gap_end"),
        (F.unix_seconds("event_time") - F.unix_seconds("prior_max")).alias("gap_s"))
    rank = F.row_number().over(Window.partitionBy("currency").orderBy(F.desc("gap_s"), "gap_start"))
    return gaps.withColumn("rank", rank).where(F.col("rank") <= k).select("currency", "rank", "gap_start", "gap_end", "gap_s")


QUOTE_GAPS_SQL = f"""
WITH {S.STORE_TICKS},
inside AS (SELECT DISTINCT currency, event_time FROM store_ticks
           WHERE event_time BETWEEN TIMESTAMP '{SPAN_START}' AND TIMESTAMP '{SPAN_END}'),
marks AS (SELECT * FROM inside UNION SELECT currency, TIMESTAMP '{SPAN_START}' FROM inside
          UNION SELECT currency, TIMESTAMP '{SPAN_END}' FROM inside),
gaps AS (SELECT currency, lag(event_time) OVER (PARTITION BY currency ORDER BY event_time) AS gap_start, event_time AS gap_end FROM marks),
sized AS (SELECT *, epoch_ms(gap_end) // 1000 - epoch_ms(gap_start) // 1000 AS gap_s FROM gaps WHERE gap_start IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY gap_s DESC, gap_start) AS rank FROM sized)
SELECT currency, rank::INT AS rank, gap_start, gap_end, gap_s FROM ranked WHERE rank <= 3"""


def symbol_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Symbols stored under several texts that differ in the case of A-Z or in white space at the ends."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    symbol = F.translate(F.btrim("currency", F.lit("\t\n\x0b\f\r ")), upper, lower)
    counts = _store_ticks(spark, base).groupBy("currency").agg(F.count("*").alias("ticks")).withColumn("symbol", symbol)
    variants = F.count("*").over(Window.partitionBy("symbol"))
    return counts.withColumn("variants", variants).where("variants > 1").select("symbol", "currency", "ticks")


SYMBOL_CASE_VARIANTS_SQL = f"""
WITH {S.STORE_TICKS},
counts AS (SELECT currency, count(*) AS ticks,
                  translate(trim(currency, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS symbol
           FROM store_ticks GROUP BY currency)
SELECT symbol, currency, ticks FROM counts QUALIFY count(*) OVER (PARTITION BY symbol) > 1"""
