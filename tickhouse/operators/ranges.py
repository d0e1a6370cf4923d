"""Highest and lowest prices between any two times, from summaries of nested stretches.

Stretches of level n last 2^n seconds and follow each other without gaps. Any
range of whole seconds is at most two stretches of each level, so a request
reads a number of summaries that grows with the logarithm of its range, however
many ticks that holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stretches of the highest level last over 136 years.
LEVELS = 33
# Levels from this one on are summed up from stretches of this level, which are few.
COARSE = 8


def _stretches(rows: DataFrame, first: int, levels: range) -> DataFrame:
    """Summaries of ``levels``, from summaries (currency, stretch, high, low) of level ``first``."""
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright("stretch", n - first).alias("stretch")) for n in levels])).alias("s")
    return rows.select("currency", steps, "high", "low").groupBy("currency", "s.level", "s.stretch").agg(
        F.max("high").alias("high"), F.min("low").alias("low"))


def price_stretches(ticks: DataFrame) -> DataFrame:
    """(currency, level, stretch, high, low) of every stretch that holds a tick."""
    seconds = ticks.groupBy("currency", F.unix_seconds("event_time").alias("stretch")).agg(F.max("price").alias("high"), F.min("price").alias("low"))
    fine = _stretches(seconds, 0, range(COARSE + 1))
    coarse = _stretches(fine.where(F.col("level") == COARSE).drop("level"), COARSE, range(COARSE + 1, LEVELS))
    return fine.unionByName(coarse)


def price_ranges(requests: DataFrame, stretches: DataFrame) -> DataFrame:
    """``requests`` with the ``high`` and ``low`` of their currency from second ``since`` to second ``until``, both included.

    Requests without a tick in their range are left out.
    """
    def parts(level: int):
        """The stretches of one level that the range needs: an odd one at its start and an even one at its end."""
        first = -F.shiftright(-F.col("since"), level)
        end = F.shiftright(F.col("until") + 1, level)
        one = F.when((first < end) & (first % 2 != 0), F.struct(F.lit(level).alias("level"), first.alias("stretch")))
        other = F.when((first < end) & (end % 2 != 0), F.struct(F.lit(level).alias("level"), (end - 1).alias("stretch")))
        return [one, other]

    needed = F.explode(F.array_compact(F.array(*[p for level in range(LEVELS) for p in parts(level)])))
    asked = requests.withColumn("_part", needed).withColumns({"level": F.col("_part.level"), "stretch": F.col("_part.stretch")}).drop("_part")
    return asked.join(stretches, ["currency", "level", "stretch"]).groupBy(*requests.columns).agg(F.max("high").alias("high"), F.min("low").alias("low"))
