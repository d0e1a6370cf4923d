"""The local Spark session used by the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def make_session() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tickhouse-test-")
    spark = (SparkSession.builder.master("local[8]")
             .appName("tickhouse-tests")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
             .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
             .config("spark.driver.memory", "8g")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark
