"""Batch and streaming readers for the landed tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse import schemas
from tickhouse.session import configure
from tickhouse.storage import is_folder


def table_path(base: str, name: str) -> str:
    """The file or folder of a landed table under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from ``base`` with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as an unbounded stream of its files.

    A table landed as a folder is streamed file by file, and files that land in
    it later are picked up. A table landed as one file is a stream of that file,
    which Spark reads through the folder around it.
    """
    configure(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All vendor feeds that land under ``folder``, each in a subfolder of its own, as one table.

    Every message is kept, copies too. It is one scan, however many feeds there are.
    """
    configure(spark)
    return spark.read.schema(schemas.FEED_MESSAGES).option("recursiveFileLookup", "true").parquet(folder)
