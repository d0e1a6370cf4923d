"""Arrival-order analytics: running state per symbol along the topic's seq order.

A window partitioned by symbol alone would move all of a hot symbol's ticks
into one task. The running maximum here is a segmented scan instead: seq is
cut into ranges of a fixed width, which bounds their rows because no seq
repeats, each (symbol, range) is scanned in its own task, and the maxima of earlier
ranges come from a small per-(symbol, range) summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 1_000_000


def even_width(rows: DataFrame, order: str = "seq", most: int = RANGE_WIDTH) -> int:
    """A width of ranges of ``order`` that hold about ``most`` rows each.

    Numbers may be far apart, as those of a broker's topic are, where the offset
    is followed by the partition.
    """
    found = rows.agg(F.count("*").alias("n"), (F.max(order) - F.min(order) + 1).alias("span")).first()
    return max(most, most * (found["span"] or 0) // max(1, found["n"]))


def prior_max(ticks: DataFrame, value: str = "event_time", order: str = "seq", by: str = "currency",
              width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` among rows of the same ``by`` with a smaller ``order``.

    ``order`` is a whole number that no two rows share (remove copies first), so
    a range of ``width`` numbers holds at most that many rows. Rows without an
    earlier row get NULL.
    """
    ranged = ticks.withColumn("_range", F.floor(F.col(order) / F.lit(width)))

    # Per (symbol, range) maxima combine map-side, so this shuffle is small.
    summary = ranged.groupBy(by, "_range").agg(F.max(value).alias("_range_max"))
    before = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(by, "_range", F.max("_range_max").over(before).alias("_before"))

    within = Window.partitionBy(by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_within", F.max(value).over(within))
    joined = scanned.join(carried, [by, "_range"], "left")
    return joined.withColumn("prior_max", F.greatest("_within", "_before")).drop("_range", "_within", "_before")


def with_neighbours(ticks: DataFrame, value: str = "price", order: str = "event_time", by: str = "currency", seconds: int = 3600) -> DataFrame:
    """Add ``previous`` and ``following``: the ``value`` of the rows before and after in ``order``, however far away.

    ``order`` is a time that no two rows of the same ``by`` share, and ``value`` is
    never null. Each stretch of ``seconds`` is scanned on its own and takes the
    values beyond its ends from a summary, so no task holds a whole ``by``. The
    first and the last row lack a neighbour and get null.
    """
    ranged = ticks.withColumn("_range", F.floor(F.unix_seconds(order) / seconds))
    ends = ranged.groupBy(by, "_range").agg(F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last"))
    ranges = Window.partitionBy(by).orderBy("_range")
    ends = ends.select(by, "_range", F.lag("_last").over(ranges).alias("_before"), F.lead("_first").over(ranges).alias("_after"))
    within = Window.partitionBy(by, "_range").orderBy(order)
    scanned = ranged.withColumn("previous", F.lag(value).over(within)).withColumn("following", F.lead(value).over(within))
    return (scanned.join(ends, [by, "_range"]).withColumn("previous", F.coalesce("previous", "_before"))
            .withColumn("following", F.coalesce("following", "_after")).drop("_range", "_before", "_after"))


def with_position(rows: DataFrame, by: str, order: str = "seq", name: str = "offset", width: int = RANGE_WIDTH) -> DataFrame:
    """Add each row's place among the rows of the same ``by`` in ``order``, from 0.

    ``order`` is a whole number that no two rows share. Ranges of ``width``
    numbers are counted first, so each range is numbered in a task of its own,
    starting from the number of rows before it.
    """
    ranged = rows.withColumn("_range", F.floor(F.col(order) / width))
    counts = ranged.groupBy(by, "_range").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.col(by).alias("_by"), F.col("_range").alias("_of"), F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(by, "_range").orderBy(order)) - 1
    joined = ranged.withColumn("_place", place).join(starts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_range") == F.col("_of")))
    return joined.withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_place", "_by", "_of", "_start")
