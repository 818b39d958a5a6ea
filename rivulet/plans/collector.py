"""Collector jobs over the table of received requests ``collector_hits``.

The collector took the ``param`` argument of every ``/applog`` call, landed it on the raw
log topic and appended it to a daily file. These jobs do the same over a request table
and can carry on into the log cleaning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import collector as R
from rivulet.operators import logs as L
from rivulet.sources.sinks import read_text_archive, write_partitioned, write_text_archive
from rivulet.sources.tables import COLLECTOR_HITS, file_number, read_table, spread, with_table_position
from rivulet.sources.topics import append_in_order, land_in_order
from rivulet.workspace import run_folder

# The archive day that the replay job re-runs.
REPLAY_DAY = dt.date(2024, 6, 3)


def requests(spark: SparkSession, root: str) -> DataFrame:
    """The request table with each row's table position."""
    return spread(with_table_position(read_table(spark, root, COLLECTOR_HITS, balance=False)))


def request_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The raw log line of each ``/applog`` request, unvalidated."""
    return R.ingest_requests(read_table(spark, root, COLLECTOR_HITS)).select("received_at", "value")


def request_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day by what ingest made of them."""
    hits = R.classify_requests(read_table(spark, root, COLLECTOR_HITS))
    return hits.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def _in_arrival_order(spark: SparkSession, root: str) -> tuple[DataFrame, list]:
    """Lines of the requests, and their order: time, then the position of the request in its table."""
    lines = R.ingest_requests(requests(spark, root)).select("received_at", "file_name", "row_index", "value")
    return lines, ["received_at", file_number(F.col("file_name")), "file_name", "row_index"]


def land_raw_lines(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Ingest requests and land the lines on the raw log topic in arrival order.

    Returns the landed topic: ``seq`` (dense arrival position from 1), ``received_at``
    and ``value``.
    """
    lines, order = _in_arrival_order(spark, root)
    return land_in_order(lines, path, order).select("seq", "received_at", "value")


def raw_log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines archived as text by arrival day; lines per day read back."""
    lines = R.with_archive_day(R.ingest_requests(read_table(spark, root, COLLECTOR_HITS)))
    path = run_folder(spark, "raw_log_archive")
    write_text_archive(lines, path)
    return read_text_archive(spark, path).groupBy("dt").agg(F.count(F.lit(1)).alias("lines"))


def log_collection_job(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    """Collector job: append lines to the raw log topic with new positions, archive them by day.

    With the ``job_folder`` of an earlier run, the lines come after those that it landed.
    """
    folder = job_folder or run_folder(spark, "log_collection_job")
    topic = f"{folder}/ods_base_log"
    lines, order = _in_arrival_order(spark, root)
    append_in_order(lines, topic, run_folder(spark, "log_collection_staging"), order)
    landed = R.with_archive_day(spark.read.schema("seq BIGINT, received_at TIMESTAMP, value STRING").parquet(topic))
    write_text_archive(landed, f"{folder}/archive")
    return landed.select("received_at", "dt", "value")


def requests_to_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """End to end: requests become landed lines, which are cleaned into detail and rejects."""
    folder = run_folder(spark, "requests_to_detail_job")
    landed = land_raw_lines(spark, root, f"{folder}/ods_base_log")
    write_text_archive(R.with_archive_day(landed), f"{folder}/archive")
    out = L.cleaned_rows(L.parse_logs(landed), L.first_claims(landed))
    return out.select("topic", "seq", "pos", "mid", "is_new", "reason")


def archive_day_replay(spark: SparkSession, root: str) -> DataFrame:
    """Re-run the log cleaning from one day of the raw archive.

    Only that day's partition is read. The archive keeps the arrival position of each line,
    because the first claim of a device decides which outcome its new-visitor flag counts for,
    and neither the time (whole seconds) nor the order of files tells which one was first.
    """
    folder = run_folder(spark, "archive_day_replay")
    landed = land_raw_lines(spark, root, f"{folder}/ods_base_log")
    write_partitioned(R.with_archive_day(landed), f"{folder}/archive", ["dt"])
    archive = spark.read.schema("seq BIGINT, received_at TIMESTAMP, value STRING, dt STRING").parquet(f"{folder}/archive")
    day = archive.where(F.col("dt") == F.lit(REPLAY_DAY.isoformat()))
    repaired = L.repair_new_visitor(L.parse_logs(day))
    outcome = F.coalesce(F.col("reason"), F.col("route"))
    return repaired.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_new") == F.lit("1"), F.lit(1))).alias("new_flags"),
    )
