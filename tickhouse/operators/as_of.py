"""Quotes as they stood when they were asked for.

Two times count: a tick happened at its ``event_time`` and was known from its
``record_ts`` on. A request may use only what was known when it was made. Its
window ends at the newest tick known by then, of any symbol, and reaches back up
to an hour.

No request meets more than a few rows. The newest tick known at a time is a
running maximum over arrivals. The oldest known tick of a window is found from
coarse to fine: per symbol, summaries tell when the first tick of each minute
and of each second became known, so a request reads one row of minutes, at most
two rows of seconds and then the ticks of the seconds found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrivals are scanned in parts of this many seconds.
SCAN_SECONDS = 60
# The first part of the year 1, and the bits that number all parts up to the year 9999.
EARLIEST_PART = -62_135_596_800 // SCAN_SECONDS
PART_BITS = 33


def known_max(requests: DataFrame, ticks: DataFrame, value: Column, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``requests`` with the largest ``value`` of the ticks known at ``requested_at`` with equal ``by``; null if there is none.

    Each part of the arrivals is scanned on its own, and brings the maximum of
    the parts before it from a summary.
    """
    def part(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / SCAN_SECONDS).alias("_part")

    arrivals = ticks.select(*by, part("record_ts"), F.col("record_ts").alias("_at"), value.alias(name))
    maxima = arrivals.groupBy(*by, "_part").agg(F.max(name).alias(name))
    asked = requests.select(*by, part("requested_at"), F.col("requested_at").alias("_at"), F.struct(*requests.columns).alias("_request"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [arrivals, asked])
    scan = Window.partitionBy(*by, "_part").orderBy("_at", F.col("_request").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("_within", F.max(name).over(scan)).where(F.col("_request").isNotNull()).select(*by, "_part", "_request", "_within")
    # Parts are also summed up in blocks of 1, 2, 4 and so on. The blocks before a
    # part are one for each bit of its number, so no task scans all parts.
    number = F.col("_part") - EARLIEST_PART
    blocks = F.array(*[F.struct(F.lit(n).alias("size"), F.shiftright(number, n).alias("block")) for n in range(PART_BITS)])
    sums = maxima.withColumn("_block", F.explode(blocks)).groupBy(*by, "_block").agg(F.max(name).alias(name))
    preceding = F.transform(F.filter(blocks, lambda b: b["block"] % 2 == 1), lambda b: F.struct(b["size"].alias("size"), (b["block"] - 1).alias("block")))
    asked_parts = within.select(*by, "_part").distinct().withColumn("_block", F.explode_outer(preceding))
    before = asked_parts.join(sums, [*by, "_block"], "left").groupBy(*by, "_part").agg(F.max(name).alias("_before"))
    return within.join(before, [*by, "_part"]).select("_request.*", F.greatest("_within", "_before").alias(name))


def _first_known(entries: str, time: str, since: Column) -> Column:
    """The smallest ``time`` of at least ``since`` in a list of times and when each became known."""
    return F.array_min(F.transform(F.filter(entries, lambda e: (e[time] >= since) & (e["known"] <= F.col("requested_at"))), lambda e: e[time]))


def quotes_as_of(requests: DataFrame, ticks: DataFrame, most_minutes: int = 60) -> DataFrame:
    """``requests`` with the ``first`` and ``last`` tick (event_time, price) of their windows, from ticks known at ``requested_at``.

    ``requests`` holds currency, minutes (up to ``most_minutes``) and requested_at, and ``ticks``
    seq, currency, price, event_time and record_ts. Of ticks with one currency and
    event_time, the known one with the highest seq counts. Requests without a
    tick in their window are left out.
    """
    asked = known_max(requests, ticks, F.unix_seconds("event_time"), "_newest")
    asked = known_max(asked, ticks, F.struct("event_time", "seq", "price"), "last", ("currency",))
    asked = asked.withColumn("_low", F.col("_newest") - 60 * F.col("minutes")).where(F.unix_seconds("last.event_time") >= F.col("_low"))

    seconds = ticks.groupBy("currency", F.unix_seconds("event_time").alias("second")).agg(F.min("record_ts").alias("known"))
    minutes = seconds.groupBy("currency", F.floor(F.col("second") / 60).alias("minute")).agg(
        F.collect_list(F.struct("second", "known")).alias("seconds"), F.min("known").alias("known"))
    # A row of minutes starts with an hour and reaches as far as a window that starts in that hour.
    hour = F.floor(F.col("minute") / 60)
    hours = minutes.select("currency", F.explode(F.sequence(hour - (most_minutes + 59) // 60, hour)).alias("hour"), "minute", "known").groupBy("currency", "hour").agg(
        F.collect_list(F.struct("minute", "known")).alias("minutes_known"))

    own_minute = F.floor(F.col("_low") / 60)
    found = asked.withColumn("hour", F.floor(F.col("_low") / 3600)).join(hours, ["currency", "hour"])
    # The window's first minute may hold only ticks from before the window, so the next one counts too.
    found = found.withColumn("minute", F.explode(F.array_compact(F.array(own_minute, _first_known("minutes_known", "minute", own_minute + 1)))))
    found = found.drop("minutes_known", "hour").join(minutes.select("currency", "minute", "seconds"), ["currency", "minute"])
    found = found.withColumn("second", _first_known("seconds", "second", F.col("_low"))).where("second IS NOT NULL").drop("seconds", "minute")
    candidates = ticks.select("currency", F.unix_seconds("event_time").alias("second"), "record_ts",
                              F.struct("event_time", (-F.col("seq")).alias("order"), "price").alias("_tick"))
    known = found.join(candidates, ["currency", "second"]).where(F.col("record_ts") <= F.col("requested_at"))
    return known.groupBy(*requests.columns, "last").agg(F.min("_tick").alias("first"))
