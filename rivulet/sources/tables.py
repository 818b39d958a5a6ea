"""Reading the landed tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Reads are plain
``spark.read.parquet`` so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_APP_LOGS = "raw_app_logs"
COLLECTOR_HITS = "collector_hits"
BINLOG_FEED = "binlog_feed"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, balance: bool = True) -> DataFrame:
    """Batch read of one landed table, spread over the cluster when the scan is narrow."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if balance else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` when its scan yields fewer partitions than the session's cores.

    A Parquet file is split by row groups, so a small table with one big row group is
    read by a single task; the per-row JSON work that follows would then use one core.
    Large tables already yield many partitions and are returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def with_table_position(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``row_index``: a row's position in a file-based table.

    Parquet readers expose both as hidden metadata, so the position is exact and stable
    across re-reads without numbering rows on one task.
    """
    return df.withColumn("file_name", F.col("_metadata.file_name")).withColumn(
        "row_index", F.col("_metadata.row_index")
    )


def file_number(name: Column) -> Column:
    """The number of a part file; as text, ``part-100000`` would sort before ``part-99999``."""
    return F.coalesce(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("bigint"), F.lit(0))
