"""Catalog tables for ticks: create, register, upsert and quarantine.

Parquet tables have no MERGE, so an upsert rewrites only the partitions a
batch touches, with dynamic partition overwrite: the rows already stored in
those partitions are merged with the batch, and the partitions are replaced
in one write. The partition column is a function of the key, so a key can
only ever live in one partition and an upsert never leaves a stale copy
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions import parsing as P
from tickhouse.operators.keyed import keyed_rows
from tickhouse.session import configure
from tickhouse.storage import rebalanced, written


def key_day(id_col: str = "id"):
    """The UTC day encoded in a row key ``<currency>_<ts>``; NULL for junk times."""
    return F.to_date(P.parse_time(F.regexp_extract(F.col(id_col), r"_([^_]*)$", 1)))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; a managed table's data goes with it, an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_table(spark: SparkSession, name: str, rows: DataFrame, partition_by: str | None = "dt") -> DataFrame:
    """Drop ``name`` with its data and create it afresh from ``rows``."""
    configure(spark)
    drop_table(spark, name)
    if partition_by:
        rows = rebalanced(rows, partition_by)
    writer = rows.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def register_external(spark: SparkSession, name: str, path: str, schema_ddl: str,
                      partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Expose files in place as a table. Dropping it later leaves the files.

    Partitions present at registration are discovered, so partitioned layouts
    read every partition and not zero rows.
    """
    configure(spark)
    drop_table(spark, name)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def touched_partitions(existing: DataFrame, batch: DataFrame, part: str) -> DataFrame:
    """Stored rows of the batch's days, as literal values that prune the other partitions."""
    days = [r[0] for r in batch.select(part).distinct().collect()]
    return existing.where(F.col(part).isin([d for d in days if d is not None]) | (F.col(part).isNull() & F.lit(None in days)))


def upsert_by_seq(spark: SparkSession, name: str, batch: DataFrame, part: str = "dt") -> None:
    """Merge a batch of ticks, keys resolved or not, into ``name``: per (currency, event_time) the highest seq wins.

    id, ts and dt derive from the key, so the merge is the hash-aggregated
    last-write-wins over the stored rows of the touched days plus the batch.
    Replaying a batch, or an older one, leaves the table unchanged.
    """
    existing = configure(spark).table(name)
    ticks = ["currency", "event_time", "price", "seq"]
    batch = batch.select(*ticks, part).persist()
    merged = touched_partitions(existing, batch, part).select(*ticks).unionByName(batch.select(*ticks))
    rebalanced(keyed_rows(merged).select(*existing.columns), part).write.mode("overwrite").insertInto(name)
    batch.unpersist()


def upsert_by_id(spark: SparkSession, name: str, batch: DataFrame, part: str = "key_day") -> None:
    """Merge rows into ``name`` by ``id``: a batch row replaces the stored row of its id."""
    existing = configure(spark).table(name)
    batch = batch.select(*existing.columns).persist()
    kept = touched_partitions(existing, batch, part).join(batch.select("id"), "id", "left_anti")
    rows = kept.unionByName(batch).select(*existing.columns)
    rebalanced(rows, part).write.mode("overwrite").insertInto(name)
    batch.unpersist()


def append_new_by(spark: SparkSession, name: str, rows: DataFrame, key: str = "seq", part: str = "day") -> None:
    """Append rows whose ``key`` the table does not hold yet (an idempotent append).

    ``part``, the table's partition column, is a function of the row, so only the
    rows' own partitions are read.
    """
    existing = spark.table(name)
    rows = rows.select(*existing.columns).persist()
    held = touched_partitions(existing, rows, part).select(key)
    rebalanced(rows.join(held, key, "left_anti").select(*existing.columns), part).write.mode("append").insertInto(name)
    rows.unpersist()


def remove_by(spark: SparkSession, name: str, gone: DataFrame, key: str = "seq", part: str = "day") -> None:
    """Remove the rows that share ``key`` with a row of ``gone``, which also holds their partition ``part``.

    Partitions that keep other rows are rewritten, and the others are dropped.
    Repeating it changes nothing.
    """
    existing = configure(spark).table(name)
    touched = touched_partitions(existing, gone, part)
    keep_only(spark, name, touched, touched.join(gone.select(key), key, "left_anti"), part)


def keep_only(spark: SparkSession, name: str, touched: DataFrame, kept: DataFrame, part: str) -> None:
    """Replace the whole partitions ``touched`` of a table by their rows ``kept``, and drop those that keep none."""
    kept = written(kept.select(*spark.table(name).columns), "kept-rows")
    left = {r[0] for r in kept.select(part).distinct().collect()}
    rebalanced(kept, part).write.mode("overwrite").insertInto(name)
    for (value,) in touched.select(part).distinct().collect():
        if value not in left:
            spec = "NULL" if value is None else f"'{value}'"
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({part} = {spec})")
