"""File-system checks on the cluster's storage (HDFS, object stores or local files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse.session import work_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than one file."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def rebalanced(frame, *columns: str):
    """Cluster rows by the partition columns of a write, in files of a sensible size.

    Without it every upstream task writes a file for each partition value it
    holds, which at scale means tasks x days small files. The REBALANCE hint
    lets adaptive execution size the output and split a large day across
    several tasks.
    """
    return frame.hint("rebalance", *columns)


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once under the shared checkpoint directory and read it back.

    For rows that several steps of a job read: they are computed once, and a lost
    executor doesn't repeat the work before them.
    """
    spark = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
