"""What a streaming job keeps from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse.storage import path_exists, remove_path


class BatchState:
    """A small table that every micro-batch reads and replaces, with one folder for each batch.

    A retried batch starts from what the batch before it left, so it gives the
    same result again. Folders that this run wrote are deleted once no batch can
    start from them; the last two stay.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/version={batch_id}"

    def before(self, spark: SparkSession, batch_id: int, schema) -> DataFrame:
        """What the previous batch left; no rows before the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        previous = self._folder(batch_id - 1)
        if not path_exists(spark, previous):
            raise RuntimeError(f"the state of the batch before is missing: {previous}")
        return spark.read.schema(schema).parquet(previous)

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store ``rows`` for the next batch and return them as stored."""
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        self._written.append(batch_id)
        for old in [v for v in self._written if v < batch_id - 1]:
            remove_path(spark, self._folder(old))
            self._written.remove(old)
        return spark.read.schema(rows.schema).parquet(self._folder(batch_id))
