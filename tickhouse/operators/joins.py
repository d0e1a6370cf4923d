"""Join helpers that broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 200_000


def lookup_join(big: DataFrame, lookup: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup table, broadcasting it only after counting its rows.

    The count runs on the lookup side alone. Past ``limit`` rows the join is
    left to the planner (a shuffle join, with adaptive skew handling).
    """
    if lookup.count() <= limit:
        return big.join(F.broadcast(lookup), on, how)
    return big.join(lookup, on, how)
