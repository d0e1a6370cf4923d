"""Idempotent micro-batch sinks for path-based tables.

A micro-batch may be retried after a failure, and a record may be landed twice
on the topic, so every streaming sink here merges by a key instead of blindly
appending. Each sink is partitioned by a day column and a batch only reads
and rewrites the days it carries, so the cost of a batch follows its own size,
not the size of the history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.storage import path_exists, rebalanced


def batch_partitions(batch: DataFrame, part: str) -> list:
    """The distinct partition values (days or hours) of one micro-batch; a handful."""
    return [r[0] for r in batch.select(part).distinct().collect()]


HOUR_US = 3_600_000_000
# A filter names at most so many time ranges; of more, the closest are joined.
MAX_RANGES = 64


def days_and_hours(batch: DataFrame, part: str, column: str) -> tuple[list, list[tuple[int, int]]]:
    """The batch's partition values and the hours ``column`` spans, in one pass."""
    rows = batch.select(part, F.unix_micros(F.date_trunc("hour", column)).alias("h")).distinct().collect()
    days = sorted({r[0] for r in rows}, key=lambda d: (d is None, d))
    return days, merge_hours(r[1] for r in rows)


def hour_ranges(batch: DataFrame, column: str) -> list[tuple[int, int]]:
    """The hours (as merged [start, end) microsecond ranges) that ``column`` spans in a batch.

    A micro-batch spans a few hours at most, so the list is short; copies
    landed late add their own hours and nothing in between.
    """
    return merge_hours(r[0] for r in batch.select(F.unix_micros(F.date_trunc("hour", column))).distinct().collect())


def merge_hours(starts) -> list[tuple[int, int]]:
    """Merge hour start times (microseconds) into at most ``MAX_RANGES`` [start, end) ranges.

    Consecutive hours form a range. Times that senders choose may lie in
    thousands of separate hours; then the ranges also hold the shortest gaps.
    """
    hours = sorted({h for h in starts if h is not None})
    merged: list[tuple[int, int]] = []
    for h in hours:
        if merged and merged[-1][1] == h:
            merged[-1] = (merged[-1][0], h + HOUR_US)
        else:
            merged.append((h, h + HOUR_US))
    gaps = sorted(range(1, len(merged)), key=lambda i: merged[i][0] - merged[i - 1][1])
    cuts = [0, *sorted(gaps[max(0, len(merged) - MAX_RANGES):]), len(merged)]
    return [(merged[a][0], merged[b - 1][1]) for a, b in zip(cuts, cuts[1:]) if a < b]


def in_hours(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Whether a number of hours since the epoch lies in one of the ranges."""
    return reduce(lambda found, r: found | F.col(column).between(r[0] // HOUR_US, r[1] // HOUR_US - 1), ranges, F.lit(False))


def _in_ranges(column: str, ranges: list[tuple[int, int]]):
    cond = F.lit(False)
    for lo, hi in ranges:
        value = F.col(column)
        cond = cond | ((value >= F.timestamp_micros(F.lit(lo))) & (value < F.timestamp_micros(F.lit(hi))))
    return cond


def existing_rows(spark: SparkSession, path: str, part: str, days: list, schema,
                  prune: str | None = None, ranges: list | None = None) -> DataFrame | None:
    """Stored rows of the given partitions (and, with ``prune``, of the given time ranges); None if no sink yet."""
    if not path_exists(spark, path):
        return None
    stored = spark.read.schema(schema).parquet(path)
    known = [d for d in days if d is not None]
    cond = F.col(part).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(part).isNull()
    if prune is not None:
        # Literal time ranges reach the Parquet scan and skip other batches' row groups.
        cond = cond & _in_ranges(prune, ranges or [])
    return stored.where(cond)


def append_new(spark: SparkSession, batch: DataFrame, path: str, key="seq", part: str = "dt",
               prune: str | None = None, order: tuple[str, ...] = ()) -> None:
    """Append batch rows whose (part, key) the sink does not hold yet.

    ``part`` must be a function of the row, so de-duplicating and the
    anti-join both hash on (part, key) and share one shuffle of the batch.
    ``prune`` names a time column that a stored copy of a row shares with it
    (an append time, or the key's own time): only stored rows within the
    batch's hours of that column are read, so the lookup follows the batch's
    size, not the size of the touched partitions. Each file is sorted by ``order``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    deduped = batch.dropDuplicates([part, *keys]).persist()
    if prune is not None:
        days, ranges = days_and_hours(deduped, part, prune)
    else:
        days, ranges = batch_partitions(deduped, part), None
    stored = existing_rows(spark, path, part, days, deduped.schema, prune, ranges)
    fresh = deduped if stored is None else deduped.join(stored.select(part, *keys), [part, *keys], "left_anti")
    rows = rebalanced(fresh, part)
    if order:
        rows = rows.sortWithinPartitions(part, *order)
    rows.write.mode("append").partitionBy(part).parquet(path)
    deduped.unpersist()


def merge_partitions(spark: SparkSession, batch: DataFrame, path: str, merge, part: str = "dt") -> None:
    """Replace the batch's partitions with ``merge(stored rows of those days ∪ batch)``.

    ``merge`` must be idempotent (a key-wise maximum, a distinct), so replaying
    a batch leaves the sink unchanged. Dynamic partition overwrite stages the
    new files and swaps in only the partitions the batch carries.
    """
    batch = batch.persist()
    days = batch_partitions(batch, part)
    stored = existing_rows(spark, path, part, days, batch.schema)
    combined = batch if stored is None else stored.unionByName(batch)
    merged = merge(combined).select(*batch.columns)
    rebalanced(merged, part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
    batch.unpersist()


def compact(spark: SparkSession, path: str, schema, days: list, part: str = "dt",
            files_per_day: int | None = None) -> None:
    """Rewrite closed day partitions of a sink into fewer, larger files.

    One-second micro-batches leave many small files per day. By default the
    rewrite is rebalanced, so adaptive execution sizes the files and splits a
    large day across several tasks; ``files_per_day`` asks for a fixed count.
    Compact only days that no running stream still writes to (older than the
    longest accepted lateness); the rewrite replaces just those partitions.
    """
    if not days:
        return
    stored = spark.read.schema(schema).parquet(path).where(F.col(part).isin(days))
    if files_per_day is None:
        rows = rebalanced(stored, part)
    else:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in schema.fieldNames() if c != part]), F.lit(files_per_day))
        rows = stored.repartition(len(days) * files_per_day, F.col(part), salt)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
