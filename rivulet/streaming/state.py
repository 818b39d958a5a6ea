"""Rows that a streaming job keeps between its micro-batches, in a fixed number of folders.

Each micro-batch writes what it adds to one of ``every`` delta folders, in turn. After the last
of them, everything so far is folded into one of two base folders, also in turn. A micro-batch
that is replayed after a failure therefore finds all that it found the first time: nothing that
it reads is overwritten before the micro-batch after it, and the job never needs more than
``every + 2`` folders, however long it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class StateTable:
    """State at ``path``, with the columns of ``schema``.

    ``fold`` may shrink the rows of a base, for example to the latest row of each key; it must
    give the same result whether or not some of its rows have been folded before.
    """

    def __init__(self, path: str, schema: str, every: int = 20, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.path, self.schema, self.every, self.fold = path, schema, every, fold

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{name}" for name in folders])

    def _folders(self, batch_id: int) -> list[str]:
        """Where the rows of all micro-batches before ``batch_id`` are."""
        folded = batch_id // self.every
        base = [f"base-{(folded - 1) % 2}"] if folded else []
        return base + [f"delta-{n % self.every}" for n in range(folded * self.every, batch_id)]

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the micro-batches before ``batch_id`` left. A missing folder is an error."""
        return self._read(spark, self._folders(batch_id))

    def put(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Keep ``rows`` of micro-batch ``batch_id``, fold when due, and return them as stored."""
        spark = rows.sparkSession
        delta = f"delta-{batch_id % self.every}"
        rows.write.mode("overwrite").parquet(f"{self.path}/{delta}")
        if (batch_id + 1) % self.every == 0:
            everything = self.before(spark, batch_id).unionByName(self._read(spark, [delta]))
            self.fold(everything).write.mode("overwrite").parquet(f"{self.path}/base-{batch_id // self.every % 2}")
        return self._read(spark, [delta])
