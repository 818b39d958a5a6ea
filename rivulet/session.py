"""Session settings the jobs are designed around.

The jobs read their settings from the session they are given and never require these;
they are what a deployment should start from.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution: coalesce small shuffle partitions, split skewed join partitions and
# rebalance partitions, and switch joins to broadcast when a side turns out small.
# RocksDB keeps streaming state (one claim per device, never expiring) off the JVM heap.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings, then ``overrides``, to a session builder."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
