"""Which rows of a vector table can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``(id, v)`` of the rows whose vectors can be compared, ``v`` in double precision.

    Left out are rows without an id, and vectors that are null, empty, zero or
    of another length than most, or that hold a null or non-finite component.
    """
    rows = rows.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("v") == (common["n"] if common else 0))
