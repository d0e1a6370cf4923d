"""Exact quantiles per group, from histograms instead of a sort of all rows.

Equal values are counted first. A coarse histogram then tells which stretch of
values holds a rank, and only the counts of that stretch are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.storage import written

# A stretch spans 2^16 neighbouring values.
STRETCH_BITS = 16


def exact_quantiles(rows: DataFrame, by: str, value: str, percents: tuple[int, ...]) -> DataFrame:
    """(by, n, percent, value): the smallest ``value`` that at least ``percent`` of the group's rows don't exceed.

    ``value`` is a whole number and ``by`` is never null; rows without a value don't
    count. ``n`` is the number of rows counted.
    """
    counts = written(rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_rows")), "value-counts")
    stretch = F.shiftright(value, STRETCH_BITS)
    group = Window.partitionBy(by)
    stretches = counts.groupBy(by, stretch.alias("_stretch")).agg(F.sum("_rows").alias("_rows")).select(
        by, "_stretch", "_rows", F.sum("_rows").over(group).alias("n"), F.sum("_rows").over(group.orderBy("_stretch")).alias("_until"))
    ranked = stretches.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    # Whole numbers give the exact rank: n * percent / 100, rounded up.
    rank = F.greatest(F.lit(1), F.expr("(n * percent + 99) div 100"))
    sought = ranked.withColumn("_rank", rank - F.col("_until") + F.col("_rows")).where(F.col("_rank").between(1, F.col("_rows"))).drop("_rows", "_until")
    near = counts.withColumn("_stretch", stretch).join(sought, [by, "_stretch"])
    reached = F.sum("_rows").over(Window.partitionBy(by, "percent").orderBy(value))
    return near.withColumn("_reached", reached).where("_reached >= _rank").groupBy(by, "n", "percent").agg(F.min(value).alias(value))
