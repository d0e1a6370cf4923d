"""Reports on how prices move and compare, for risk and price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.functions.bind import bind
from tickhouse.operators import arrival as A
from tickhouse.operators import ingest as I
from tickhouse.operators import keyed as K
from tickhouse.operators.as_of import known_max
from tickhouse.operators.joins import lookup_join
from tickhouse.plans import sql_parts as S
from tickhouse.sources.tables import read_table
from tickhouse.storage import written

HOUR_US = 3_600_000_000


def drawdowns(ticks: DataFrame) -> DataFrame:
    """Each symbol's deepest fall from a price to any later one, in percent of the higher price.

    ``ticks`` holds one price above 0 per currency and event_time. Every tick is
    compared with the highest price before it, which stretches of an hour carry on
    from one to the next. A symbol that never falls has no row.
    """
    # Of equal peaks the earliest counts, hence the negative time.
    timed = ticks.select("currency", "price", F.unix_micros("event_time").alias("at")).withColumn("here", F.struct("price", (-F.col("at")).alias("neg_at")))
    peaks = A.prior_max(timed, value="here", order="at", width=HOUR_US)
    fall = (F.col("prior_max.price") - F.col("price")) / F.col("prior_max.price") * 100
    falls = peaks.select("currency", F.struct(fall.alias("pct"), (-F.col("at")).alias("neg_at"), "price", F.col("prior_max").alias("peak")).alias("f"))
    deepest = falls.where("f.pct > 0").groupBy("currency").agg(F.max("f").alias("f"))
    return deepest.select(
        "currency", F.col("f.peak.price").alias("peak_price"), F.timestamp_micros(-F.col("f.peak.neg_at")).alias("peak_time"),
        F.col("f.price").alias("trough_price"), F.timestamp_micros(-F.col("f.neg_at")).alias("trough_time"), F.col("f.pct").alias("fall_pct"))


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's deepest fall over the whole topic; prices of 0 or less are misprints and don't count."""
    ticks = K.last_write_wins(I.project_ticks_all_copies(read_table(spark, base, "wire_records"))).where("price > 0")
    return drawdowns(written(ticks.select("currency", "event_time", "price"), "priced-ticks"))


MAX_DRAWDOWN_SQL = f"""
WITH {S.RESOLVED},
peaks AS (
  SELECT currency, event_time, price,
         max({{'price': price, 'neg_at': -epoch_us(event_time)}}) OVER (PARTITION BY currency ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM resolved WHERE price > 0),
falls AS (SELECT *, (peak.price - price) / peak.price * 100 AS fall_pct FROM peaks WHERE peak.price > price)
SELECT DISTINCT ON (currency) currency, peak.price AS peak_price, make_timestamp(-peak.neg_at) AS peak_time, price AS trough_price,
       event_time AS trough_time, fall_pct
FROM falls ORDER BY currency, fall_pct DESC, event_time"""


def implied_rates(messages: DataFrame, channels: DataFrame, quoted: str = "eur", against: str = "usd") -> DataFrame:
    """Each price in one currency beside the symbol's latest price in another, and the exchange rate that implies.

    Subscribed or not, every channel counts. Messages whose data is no number above
    0 don't. A price received at the same moment counts as known.
    """
    listed = channels.where(F.col("quote_ccy").isin(quoted, against)).select("channel", "quote_ccy", F.col("symbol").alias("currency"))
    numbers = bind(lookup_join(messages, listed, "channel"), price=P.finite_or_null(P.decimal_value("data"))).where("price > 0")
    prices = written(numbers.select("seq", "currency", "quote_ccy", "price", "received_at").dropDuplicates(["seq"]), "quoted-prices")
    asked = prices.where(F.col("quote_ccy") == quoted).select("seq", "currency", "price", F.col("received_at").alias("requested_at"))
    known = prices.where(F.col("quote_ccy") == against).select(
        "currency", F.col("received_at").alias("record_ts"), F.struct("received_at", "seq", "price").alias("quote"))
    matched = known_max(asked, known, F.col("quote"), "match", ("currency",)).where("match IS NOT NULL")
    return matched.select(
        "seq", "currency", F.col("price").alias(f"{quoted}_price"), F.col("match.price").alias(f"{against}_price"),
        F.col("match.seq").alias(f"{against}_seq"), (F.unix_millis("requested_at") - F.unix_millis("match.received_at")).alias("age_ms"),
        (F.col("price") / F.col("match.price")).alias("rate"))


def implied_eur_rate(spark: SparkSession, base: str) -> DataFrame:
    """The EUR/USD rate that each EUR price of the feed implies."""
    return implied_rates(read_table(spark, base, "feed_messages"), read_table(spark, base, "channels"))


IMPLIED_EUR_RATE_SQL = f"""
WITH messages AS (SELECT DISTINCT ON (seq) * FROM feed_messages),
prices AS (
  SELECT seq, symbol AS currency, quote_ccy, received_at, {S.price_of('data')} AS price
  FROM messages JOIN channels USING (channel) WHERE quote_ccy IN ('eur', 'usd')),
eur AS (SELECT * FROM prices WHERE quote_ccy = 'eur' AND price > 0),
usd AS (
  SELECT DISTINCT ON (currency, received_at) * FROM prices WHERE quote_ccy = 'usd' AND price > 0 ORDER BY currency, received_at, seq DESC)
SELECT e.seq, e.currency, e.price AS eur_price, u.price AS usd_price, u.seq AS usd_seq,
       epoch_us(e.received_at) // 1000 - epoch_us(u.received_at) // 1000 AS age_ms, e.price / u.price AS rate
FROM eur e ASOF JOIN usd u ON e.currency = u.currency AND e.received_at >= u.received_at"""


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """``(currency, hour, change)``: the logarithm of each hour's closing price over the hour before's.

    ``ticks`` holds one price above 0 per currency and event_time. An hour without
    a tick has no close, so neither it nor the next hour has a return.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600)
    closes = ticks.groupBy("currency", hour.alias("hour")).agg(F.max_by("price", "event_time").alias("close"))
    # At most one row per hour and symbol is left, so a symbol's history fits one task.
    before = F.lag(F.struct("hour", "close")).over(Window.partitionBy("currency").orderBy("hour"))
    paired = closes.withColumn("before", before).where("before.hour = hour - 1")
    return paired.select("currency", "hour", F.ln(F.col("close") / F.col("before.close")).alias("change"))


def correlations(returns: DataFrame, least_hours: int = 24) -> DataFrame:
    """How closely the returns of every two symbols follow each other.

    Pairs need ``least_hours`` hours in common, and returns that differ on both
    sides. The result has a row for each pair of symbols, so pairs are formed
    hour by hour and summed before they are shuffled. Symbols with too few hours
    are left out first.
    """
    often = returns.groupBy("currency").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_hours).select("currency")
    usable = written(returns.join(often, "currency"), "hourly-returns")
    a = usable.select("hour", F.col("currency").alias("currency_a"), F.col("change").alias("a"))
    b = usable.select("hour", F.col("currency").alias("currency_b"), F.col("change").alias("b"))
    pairs = a.join(b, "hour").where("currency_a < currency_b").groupBy("currency_a", "currency_b").agg(
        F.count(F.lit(1)).alias("hours"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        (F.min("a") < F.max("a")).alias("a_moves"), (F.min("b") < F.max("b")).alias("b_moves"))
    kept = pairs.where((F.col("hours") >= least_hours) & F.col("a_moves") & F.col("b_moves"))
    return kept.select("currency_a", "currency_b", "hours", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")).alias("correlation"))


def symbol_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Which symbols move together: the correlation of hourly returns for every pair."""
    ticks = K.last_write_wins(I.project_ticks_all_copies(read_table(spark, base, "wire_records"))).where("price > 0")
    return correlations(hourly_returns(ticks))


SYMBOL_CORRELATION_SQL = f"""
WITH {S.RESOLVED},
closes AS (
  SELECT currency, floor(epoch_us(event_time) / 3600000000)::BIGINT AS hour, arg_max(price, event_time) AS close
  FROM resolved WHERE price > 0 GROUP BY ALL),
returns AS (
  SELECT c.currency, c.hour, ln(c.close / p.close) AS change FROM closes c JOIN closes p ON p.currency = c.currency AND p.hour = c.hour - 1)
SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS hours, corr(a.change, b.change) AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.currency < b.currency GROUP BY a.currency, b.currency
HAVING count(*) >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)"""
