"""Sinks: per-topic folders, message topics, day-partitioned detail tables and text archives.

Streaming jobs hand each micro-batch to a sink as rows with ``topic`` and ``value`` (and, for
tables that are read back, further columns). :class:`FolderSink` and :class:`KafkaSink` take the
same rows, so a job runs unchanged between files or between message topics.

Topics are written as Parquet folders partitioned by ``topic`` (one folder per topic, so
each destination reads like a topic). Parquet keeps every value byte for byte, including
lines with embedded newlines, which a text file would split. When Spark's Kafka connector
is on the classpath, :func:`write_topics` can instead write to Kafka.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FolderSink:
    """Parquet folders below ``path``, one for each value of ``partitions`` and each micro-batch.

    A micro-batch that is replayed overwrites its own folders, so no row is lost or repeated.
    """

    path: str
    schema: str
    partitions: Sequence[str] = ("topic",)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch."""
        (
            rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions, "batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything stored so far."""
        return spark.read.schema(f"{self.schema}, batch_id BIGINT").parquet(self.path).drop("batch_id")


@dataclass(frozen=True)
class KafkaSink:
    """Message topics: each row's ``value`` goes to its ``topic``, without a key.

    Delivery is at least once, as a replayed micro-batch is sent again. ``options`` carry
    ``kafka.bootstrap.servers`` and producer settings. Needs Spark's Kafka connector.
    """

    options: dict[str, str] = field(default_factory=dict)
    fmt: str = "kafka"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Send the rows of one micro-batch."""
        rows.select("topic", F.col("value").cast("string")).write.format(self.fmt).mode("append").options(**self.options).save()


def write_topics(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write ``topic, value`` rows (plus any other columns) to one destination per topic.

    ``fmt="kafka"`` sends ``value`` unkeyed to the topic named in each row; ``options``
    then carry ``kafka.bootstrap.servers`` and the like.
    """
    if fmt == "kafka":
        df.select("topic", F.col("value").cast("string")).write.format("kafka").options(**(options or {})).save()
        return
    df.write.mode("overwrite").options(**(options or {})).partitionBy("topic").format(fmt).save(path)


def read_topics(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read per-topic folders back; ``schema`` lists the stored columns and ``topic STRING``."""
    return spark.read.schema(schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions present.

    Dynamic partition overwrite means rerunning one day rewrites that day and leaves the
    other days as they are. Rows are rebalanced on the partition columns first: adaptive
    execution splits a large day into several tasks, so files stay few and no day is
    written by a single task.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


# Ends every archived line. A log line may hold line breaks of its own, so a record separator
# (U+001E) stands before the line break that parts one value from the next. A separator within a
# value gets a zero after it, so that no value holds a line end.
SEPARATOR = "\u001e"
ARCHIVE_LINE_END = SEPARATOR + "\n"


def write_text_archive(lines: DataFrame, path: str, day_col: str = "dt") -> None:
    """Write raw lines as text files partitioned by day, one line per value, verbatim.

    Lines end in ``ARCHIVE_LINE_END``, so values with line breaks are read back whole. Only a
    record separator within a value is written differently.

    Rows are rebalanced by day (adaptive execution splits a large day over several
    tasks) and sorted by arrival inside each file when the input carries ``received_at``.
    """
    order = [day_col, "received_at"] if "received_at" in lines.columns else [day_col]
    (
        lines.hint("rebalance", day_col)
        .sortWithinPartitions(*order)
        .select(day_col, F.replace("value", F.lit(SEPARATOR), F.lit(SEPARATOR + "0")).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .text(path, lineSep=ARCHIVE_LINE_END)
    )


def read_text_archive(spark: SparkSession, path: str, day_col: str = "dt") -> DataFrame:
    """Read a day-partitioned text archive: ``value`` and the day as text."""
    lines = spark.read.schema(f"value STRING, {day_col} STRING").text(path, lineSep=ARCHIVE_LINE_END)
    return lines.withColumn("value", F.replace("value", F.lit(SEPARATOR + "0"), F.lit(SEPARATOR)))
