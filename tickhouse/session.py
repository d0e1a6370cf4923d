"""Session settings and shared storage locations.

Every job reads zoneless time text as UTC, so the session time zone is pinned
to UTC. Scratch output (topic folders, tables written by jobs, stream
checkpoints) lives under the cluster's shared checkpoint directory so that it
survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Micros instead of INT96 keep row-group statistics usable on time columns.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keyed-table upserts rewrite only the partitions a batch touches.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job in this package relies on."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the cluster.

    It is read from the session. Only a local session without one gets a fresh
    directory of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickhouse-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, prefix: str = "tickhouse") -> str:
    """Create a database whose managed tables live under the checkpoint root."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = work_path(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
