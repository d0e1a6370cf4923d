"""Quotes over a trailing window anchored at the newest tick of the whole table.

A quote is a symbol's first and latest price (and the latest tick's time
text) among the ticks of the last N minutes. The window ends at the table's
newest tick of any symbol, not at the wall clock, and its bounds are whole
seconds: a tick is inside when ``floor(event_time) >= floor(anchor) - 60 N``.
Since the anchor second is a whole second, that is the bare comparison
``event_time >= timestamp_seconds(floor(anchor) - 60 N)``, which Spark can push
to a Parquet scan when ``event_time`` is a stored column.

The result is one grouped aggregation per symbol (min and max of
(event_time, tie-break) structs) rather than analytic windows over the whole
table plus a sort; it is combined map-side and therefore insensitive to a hot
symbol.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions import metrics as M
from tickhouse.functions import parsing as P
from tickhouse.functions.bind import bind

# The start of year 1. A window that reaches further back holds every tick.
EARLIEST_S = -62_135_596_800

LOOKBACK_BOARD = (1, 5, 15, 30, 60)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def store_ticks(store: DataFrame) -> DataFrame:
    """Rows of the tick table that quotes use, with ``event_time``.

    A row counts when its currency is present, its price finite and its time
    text a real ISO local date-time. Everything else is reported by
    :func:`store_rejects`.
    """
    with_time = bind(store, event_time=P.parse_time("ts"))
    return with_time.where(F.col("currency").isNotNull() & P.is_finite("price") & F.col("event_time").isNotNull())


def store_rejects(store: DataFrame) -> DataFrame:
    """Rows of the tick table that quotes ignore, with the first failing reason."""
    price = F.col("price")
    reason = (F.when(F.col("currency").isNull(), F.lit("no_currency"))
              .when(price.isNull(), F.lit("no_price"))
              .when(~P.is_finite(price), F.lit("bad_price"))
              .when(F.col("ts").isNull(), F.lit("no_ts"))
              .when(P.parse_time("ts").isNull(), F.lit("bad_ts")))
    return store.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def anchor(ticks: DataFrame) -> Column:
    """The newest event_time of ``ticks`` as an uncorrelated scalar subquery."""
    return ticks.select(F.max("event_time")).scalar()


def window_start(anchor_time: Column, minutes) -> Column:
    """The inclusive lower bound: the anchor's whole second minus N minutes."""
    minutes = F.lit(minutes) if isinstance(minutes, int) else _col(minutes)
    return F.timestamp_seconds(F.unix_seconds(anchor_time) - F.lit(60) * minutes.cast("bigint"))


def in_window(ticks: DataFrame, minutes=1, anchor_time: Column | None = None) -> DataFrame:
    """Ticks within N minutes before the anchor (default: the newest tick of ``ticks``)."""
    anchor_time = anchor(ticks) if anchor_time is None else anchor_time
    return ticks.where(F.col("event_time") >= window_start(anchor_time, minutes))


def _ends(order: str) -> tuple[Column, Column]:
    first = F.min(F.struct("event_time", order, "price")).alias("first")
    last = F.max(F.struct("event_time", order, "price", "ts")).alias("last")
    return first, last


def quotes_of(window_ticks: DataFrame, order: str = "id", keys: tuple[str, ...] = ("currency",)) -> DataFrame:
    """First price, latest price and latest ts per group of window ticks.

    ``order`` breaks ties between ticks with equal event_time: the larger value
    counts as later.
    """
    first, last = _ends(order)
    grouped = window_ticks.groupBy(*keys).agg(first, last)
    return grouped.select(*keys,
                          F.col("first.price").alias("first_price"),
                          F.col("last.price").alias("current_price"),
                          F.col("last.ts").alias("ts"),
                          F.col("last.event_time").alias("event_time"))


def current_quote(ticks: DataFrame, minutes: int = 1, currency: str | None = None, order: str = "id") -> DataFrame:
    """Each symbol's quote over the last ``minutes`` (or only ``currency``'s).

    The anchor is taken before the symbol filter, so a quiet symbol gives no row.
    """
    window = in_window(ticks, minutes)
    if currency is not None:
        window = window.where(F.col("currency") == F.lit(currency))
    return quotes_of(window, order)


def with_change(quotes: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Add change_pct (rounded to 4 places, halves up) and direction."""
    out = quotes.withColumn("change_raw", M.change_raw("first_price", "current_price"))
    out = out.withColumn("change_pct", M.round_half_up("change_raw")).withColumn("direction", M.direction("change_raw"))
    return out if keep_raw else out.drop("change_raw")


def with_age(quotes: DataFrame, as_of) -> DataFrame:
    """Add age_ms (as_of minus the latest tick time) and a relative-time label."""
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    age = (F.unix_millis(as_of_col) - F.unix_millis("event_time")).alias("age_ms")
    return quotes.select("*", age).withColumn("age_label", M.age_label("age_ms"))


def quote_json(quotes: DataFrame) -> Column:
    """The quote as a JSON object with currency, first_price, current_price and ts."""
    return F.to_json(F.struct("currency", "first_price", "current_price", "ts"))


def minute_summaries(ticks: DataFrame, max_minutes: int, order: str = "id", anchor_time: Column | None = None) -> DataFrame:
    """Per (currency, minutes back from the anchor) first and last tick.

    ``back`` is the smallest N whose window holds the tick (0 for the anchor's
    own second). Any window of N <= ``max_minutes`` is the union of the rows
    with ``back <= N``, so one pass over the widest window serves every
    lookback, and the summary has at most ``max_minutes + 1`` rows per symbol
    however many ticks there are.
    """
    anchor_time = anchor(ticks) if anchor_time is None else anchor_time
    window = in_window(ticks, max_minutes, anchor_time)
    back = F.ceil((F.unix_seconds(anchor_time) - F.unix_seconds("event_time")) / F.lit(60.0)).cast("int")
    first, last = _ends(order)
    return window.groupBy("currency", back.alias("back")).agg(first, last)


def store_minute_summaries(store: DataFrame, max_minutes: int, order: str = "id") -> DataFrame:
    """:func:`minute_summaries` of a stored table, reading only the widest window's rows."""
    anchor_s = store_anchor_seconds(store)
    window = store_window(store, max_minutes, anchor_s=anchor_s)
    anchor_time = F.timestamp_seconds(F.lit(anchor_s if anchor_s is not None else 0))
    return minute_summaries(window, max_minutes, order, anchor_time)


def quotes_from_summaries(summaries: DataFrame, lookbacks: DataFrame) -> DataFrame:
    """Merge minute summaries into quotes for each (currency, minutes) in ``lookbacks``.

    ``lookbacks`` holds ``minutes`` and optionally ``currency``; it must be
    small (one row per requested pair), and the join output is bounded by its
    size times ``max_minutes + 1``.
    """
    keys = ["currency", "minutes"] if "currency" in lookbacks.columns else ["minutes"]
    cond = F.col("s.back") <= F.col("l.minutes")
    if "currency" in lookbacks.columns:
        cond = cond & (F.col("s.currency") == F.col("l.currency"))
    joined = summaries.alias("s").join(lookbacks.alias("l"), cond)
    merged = joined.groupBy(F.col("s.currency").alias("currency"), F.col("l.minutes").alias("minutes")).agg(
        F.min("s.first").alias("first"), F.max("s.last").alias("last"))
    return merged.select("minutes", "currency",
                         F.col("first.price").alias("first_price"),
                         F.col("last.price").alias("current_price"),
                         F.col("last.ts").alias("ts"),
                         F.col("last.event_time").alias("event_time"))


def symbol_ends(ticks: DataFrame, order: str = "id") -> DataFrame:
    """Per currency: the price of its earliest and latest tick over the whole input."""
    return quotes_of(ticks, order).select("currency", "first_price", "current_price")


def opening_prices(ticks: DataFrame) -> DataFrame:
    """Per currency: the price of its earliest tick; of several at that time, the one with the largest id."""
    earliest = F.max(F.struct((-F.unix_micros("event_time")).alias("before"), "id", "price")).alias("tick")
    return ticks.groupBy("currency").agg(earliest).select("currency", F.col("tick.price").alias("first_price"))


def latest_ticks(ticks: DataFrame, order: str = "id") -> DataFrame:
    """Each currency's newest tick (ties: the larger ``order`` value)."""
    cols = [c for c in ticks.columns if c not in ("currency", "event_time", order)]
    newest = ticks.groupBy("currency").agg(F.max(F.struct("event_time", order, *cols)).alias("t"))
    return newest.select("currency", "t.*")


def stored_anchor_seconds(table: DataFrame, part: str = "dt") -> int | None:
    """Whole epoch seconds of the newest tick of a keyed table partitioned by day or hour.

    The newest partition holds the newest tick, so only its ``event_time``
    column is read. Two single-value actions run on the driver.
    """
    newest_part = table.agg(F.max(part)).collect()[0][0]
    if newest_part is None:
        return None
    newest = table.where(F.col(part) == F.lit(newest_part)).agg(F.unix_seconds(F.max("event_time")))
    return newest.collect()[0][0]


def stored_window(table: DataFrame, minutes: int = 1, currency: str | None = None, part: str = "dt") -> DataFrame:
    """Ticks of a stored keyed table within N minutes of its anchor, with literal bounds.

    ``part`` is the partition column: the day ``dt``, or the hour since the epoch
    that the streaming upsert writes. Its lower bound prunes partitions and ``event_time >= lower`` is
    pushed to the Parquet scan, so a quote reads the last day or two, not
    the whole history.
    """
    anchor_s = stored_anchor_seconds(table, part)
    if anchor_s is None:
        return table.where(F.lit(False))
    window = table if currency is None else table.where(F.col("currency") == F.lit(currency))
    lower_s = anchor_s - 60 * minutes
    if lower_s < EARLIEST_S:
        return window
    lower = F.timestamp_seconds(F.lit(lower_s))
    first_part = F.to_date(lower) if part == "dt" else F.lit(lower_s // 3600)
    return window.where((F.col(part) >= first_part) & (F.col("event_time") >= lower))


def stored_quote(table: DataFrame, minutes: int = 1, currency: str | None = None, part: str = "dt") -> DataFrame:
    """Each symbol's quote (or only ``currency``'s) over a stored keyed table (one row per key, seq kept)."""
    return quotes_of(stored_window(table, minutes, currency, part), order="seq")


def _minute_text(epoch_s: int) -> str:
    t = datetime.datetime.fromtimestamp(epoch_s, tz=datetime.timezone.utc)
    return f"{t.year:04d}-{t.month:02d}-{t.day:02d}T{t.hour:02d}:{t.minute:02d}"


def store_anchor_seconds(store: DataFrame) -> int | None:
    """Whole epoch seconds of the newest valid tick of a stored table of time texts."""
    return store_ticks(store).agg(F.unix_seconds(F.max("event_time"))).collect()[0][0]


def store_window(store: DataFrame, minutes: int = 1, currency: str | None = None,
                 anchor_s: int | None = None) -> DataFrame:
    """Store ticks within N minutes of the anchor, for a stored table of time texts.

    The anchor is fetched first as one number. The window then becomes literal
    filters that reach the Parquet scan: ``ts >= <the lower bound's minute>``
    (every valid time text at or after the bound starts with a minute text at
    or after it, so this only keeps a superset) and, if given, the symbol.
    The exact bound is applied after the time texts are validated.
    """
    anchor_s = store_anchor_seconds(store) if anchor_s is None else anchor_s
    if anchor_s is None:
        return store_ticks(store).where(F.lit(False))
    lower_s = anchor_s - 60 * minutes
    narrowed = store if currency is None else store.where(F.col("currency") == F.lit(currency))
    if lower_s < EARLIEST_S:
        return store_ticks(narrowed)
    narrowed = narrowed.where(F.col("ts") >= F.lit(_minute_text(lower_s)))
    return store_ticks(narrowed).where(F.col("event_time") >= F.timestamp_seconds(F.lit(lower_s)))
