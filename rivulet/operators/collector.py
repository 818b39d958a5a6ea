"""The log collector's data work, restated over a table of received requests.

The collector answered ``/applog`` calls by taking the ``param`` argument and landing it,
unvalidated, on the raw log topic and in a daily file. Here a table of requests
(``received_at``, ``url`` and any other columns) is turned into those raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import utc_day
from rivulet.functions.urls import applog_param, request_outcome


def ingest_requests(hits: DataFrame) -> DataFrame:
    """One raw line per ``/applog`` request with a decodable ``param``: adds ``value``.

    Other paths, requests without ``param`` and broken percent escapes give no row;
    repeated requests give repeated rows. Input columns are kept.
    """
    return hits.withColumn("value", applog_param(F.col("url"))).where(F.col("value").isNotNull())


def classify_requests(hits: DataFrame) -> DataFrame:
    """Add ``outcome`` (logged, bad_escape, no_param, other_path) and ``day`` to every request."""
    return hits.withColumn("outcome", request_outcome(F.col("url"))).withColumn("day", utc_day(F.col("received_at")))


def with_archive_day(lines: DataFrame) -> DataFrame:
    """Add ``dt``: the UTC day a line arrived, which names its archive partition."""
    return lines.withColumn("dt", utc_day(F.col("received_at")))
