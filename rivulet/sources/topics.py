"""File-backed topics: landing rows in arrival order and reading them as a stream.

Offline, a topic is a folder of Parquet files. Landing writes rows in arrival order and
numbers them with a dense arrival position; streaming reads the folder with the file
source in the order the files were landed. With Spark's Kafka connector the same jobs
read :func:`read_kafka_stream` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rivulet.sources.tables import file_number
from rivulet.workspace import read_if_present


def land_in_order(df: DataFrame, path: str, order: list[str | Column]) -> DataFrame:
    """Write ``df`` sorted by ``order`` and read it back with a dense ``seq`` from 1.

    Rows are range-partitioned and sorted, so part files hold consecutive runs of the
    order and their numbers sort like the runs. The position of a row is the number of rows
    in earlier files plus its index inside its file, taken from Parquet row metadata. Only
    one count per file passes through a window, so nothing is numbered on a single task.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    stored = spark.read.parquet(path).withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    )
    per_file = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(file_number(F.col("_file")), "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per landed file: a bounded broadcast.
    numbered = stored.join(F.broadcast(offsets), "_file")
    return numbered.withColumn("seq", (F.col("_offset") + F.col("_row") + 1).cast("bigint")).drop(
        "_file", "_row", "_offset"
    )


def append_in_order(df: DataFrame, topic: str, staging: str, order: list[str | Column]) -> None:
    """Append ``df`` to the topic folder in ``order``, with the next dense ``seq`` after those in it.

    ``staging`` is a new folder, in which the rows are put in order first. One landing job writes
    to a topic at a time.
    """
    landed = land_in_order(df, staging, order)
    before = read_if_present(df.sparkSession, topic, "seq BIGINT")
    last = 0 if before is None else before.agg(F.max("seq")).first()[0] or 0
    landed.withColumn("seq", F.col("seq") + F.lit(last)).write.mode("append").parquet(topic)


# Most rows that are landed, and so read by one micro-batch, at a time, and most rows in one file.
# A file is often a single row group, which only one task can read; many files let every core take
# a share of the micro-batch, however large the files are from which the topic is landed.
SEGMENT_ROWS = 2_000_000
FILE_ROWS = 50_000


def segment_bounds(df: DataFrame, least: int, key: str = "seq", most_rows: int = SEGMENT_ROWS) -> list[tuple]:
    """``(low, high)`` ranges of the column ``key`` that cut ``df`` into segments of about equal size.

    ``key`` is a whole number or a timestamp, whose bounds are epoch microseconds. There are ``least``
    segments, or as many as keep each below ``most_rows`` rows. They are cut by rank, so busy hours and
    gaps in the numbers make no segment larger; only rows of one and the same key stay together.
    ``None`` leaves a side open.
    """
    value = F.unix_micros(key) if _is_time(df, key) else F.col(key)
    first, rows = df.agg(F.min(value), F.count("*")).first()
    if not rows:
        return [(None, None)]
    # A twentieth is left for the error of the ranks, which is at most a hundredth of a segment on each side.
    segments = max(least, -(-rows * 20 // (most_rows * 19)))
    shares = [i / segments for i in range(1, segments)]
    cuts = df.agg(F.percentile_approx(value, shares, max(10_000, 100 * segments))).first()[0] if shares else []
    edges = [None, *sorted({cut for cut in cuts or [] if cut > first}), None]
    return list(zip(edges[:-1], edges[1:]))


def _is_time(df: DataFrame, key: str) -> bool:
    return isinstance(df.schema[key].dataType, TimestampType)


def land_segment(df: DataFrame, path: str, low: int | None, high: int | None, key: str = "seq") -> None:
    """Append the rows with ``low <= key < high`` to a topic folder.

    One write per segment, with the DataFrame's own parallelism, into files of at most
    ``FILE_ROWS`` rows. The file source takes files oldest first, so segments landed one after
    another are replayed in order. The column itself is compared, so that the scan skips files and
    row groups outside the segment.
    """
    bound = (lambda edge: F.timestamp_micros(F.lit(edge))) if _is_time(df, key) else F.lit
    if low is not None:
        df = df.where(F.col(key) >= bound(low))
    if high is not None:
        df = df.where(F.col(key) < bound(high))
    df.write.mode("append").option("maxRecordsPerFile", FILE_ROWS).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed topic folder as a stream.

    Without ``files_per_trigger`` each micro-batch takes every file landed since the last
    one; with it, at most that many files, oldest first.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


# Bits of an arrival position that hold the topic partition: 65,536 partitions, and 47 bits
# for the offset.
PARTITION_BITS = 16


def kafka_seq(partition, offset):
    """A unique BIGINT arrival position from a Kafka partition and offset.

    It grows with the offset inside each partition, which is all the order a topic with
    several partitions has. A partition or offset beyond its bits is an error, not a collision.
    """
    fits = (partition < 1 << PARTITION_BITS) & (offset < 1 << (63 - PARTITION_BITS))
    seq = offset.cast("bigint") * F.lit(1 << PARTITION_BITS) + partition.cast("bigint")
    return F.when(fits, seq).otherwise(F.raise_error(F.lit("Topic partition or offset out of range"))).alias("seq")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                      options: dict | None = None) -> DataFrame:
    """Read a Kafka topic as ``seq, kafka_partition, kafka_offset, received_at, value``.

    ``starting`` is ``earliest`` or ``latest`` (the start modes of the capture jobs).
    Needs Spark's Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        kafka_seq(F.col("partition"), F.col("offset")),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )
