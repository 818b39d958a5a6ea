"""Where jobs keep checkpoints, state and written outputs.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``. When a
local session has none (a laptop or a test), its warehouse folder is used and set as the
checkpoint folder; on a cluster a missing setting is an error, because executors do not
share local folders. Every run gets a fresh sub-folder, so nothing is ever removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting one from the warehouse when unset."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that driver and executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
        except Exception:
            # Sessions without a SparkContext (Spark Connect) take the folder as a setting.
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/rivulet/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in a fresh shared folder and read back.

    Cuts the lineage at a table that survives lost executors, and gives the planner its size.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when there is no such folder yet. A lost file is an error."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_or_store(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The value stored at ``path``; on first use ``build()`` is written there and read back.

    Jobs keep values that must not change across restarts (a hand-over position, a start
    moment) this way.
    """
    stored = read_if_present(spark, path)
    if stored is None:
        build().write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
    return stored
