"""Reading and storing the tables that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.session import configure, work_path
from tickhouse.sources.tables import table_path

# Texts differ in length by four orders of magnitude, so Python batches are
# bounded by bytes as well as by rows.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` under ``base``, in a session set up for long texts."""
    configure(spark)
    for key, value in _BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    return spark.read.parquet(table_path(base, name))


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` once to the shared work folder and read it back.

    Later steps start from the files, so a lost executor never repeats the
    steps before them.
    """
    spark = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame) -> DataFrame:
    """``frame``, stored, with a number of its own for each row in ``_row``."""
    return stored(frame.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
