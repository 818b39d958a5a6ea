"""Streaming jobs run end to end over the landed tables.

Each function lands a table as a file-backed topic in arrival order, segment by segment;
after each segment the streaming job starts from its checkpoint, processes what is new
and stops. It then returns what the job wrote. On a cluster the same jobs read message topics
and run continuously; the stop-and-restart runs show that a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import object_member_text
from rivulet.functions.time import utc_day
from rivulet.operators import cdc as C
from rivulet.operators import logs as L
from rivulet.plans.cdc import CATE_INFO, START_MOMENT
from rivulet.sources.sinks import FolderSink
from rivulet.sources.tables import BINLOG_FEED, RAW_APP_LOGS, read_table
from rivulet.sources.topics import land_segment, read_topic_stream, segment_bounds
from rivulet.streaming.jobs import (
    CLEANED_SCHEMA,
    BounceJob,
    CaptureJob,
    CurrentTableJob,
    FirstSeenJob,
    LogCleaningJob,
    Route,
    RoutingJob,
    VisitorRepairJob,
    run_stream,
)
from rivulet.workspace import run_folder

# Segments landed one after another, at least; the job stops and restarts after each one.
SEGMENTS = 3


def _in_runs(table: DataFrame, topic: str, run: Callable[[DataFrame], object], key: str = "seq") -> None:
    """Land ``table`` in order of ``key``, segment by segment, calling ``run`` with the stream after each.

    Each call starts the job from its checkpoint, takes what was landed since the last
    run as one micro-batch, and stops.
    """
    for low, high in segment_bounds(table, SEGMENTS, key):
        land_segment(table, topic, low, high, key)
        run(read_topic_stream(table.sparkSession, topic, table.schema))


def topic_source(spark: SparkSession, root: str) -> DataFrame:
    """The landed app-log topic read as a stream from the earliest position: ``seq, value``."""
    table = read_table(spark, root, RAW_APP_LOGS).select("seq", "value")
    folder = run_folder(spark, "topic_source")
    sink = FolderSink(f"{folder}/copy", "seq BIGINT, value STRING", ())
    _in_runs(table, f"{folder}/topic", lambda stream: run_stream(stream, sink.write, f"{folder}/checkpoint"))
    return sink.read(spark)


def new_visitor_repair_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flag repair over the log topic as a stream, with claim state across restarts."""
    table = read_table(spark, root, RAW_APP_LOGS)
    folder = run_folder(spark, "new_visitor_repair_stream")
    sink = FolderSink(f"{folder}/repaired", "seq BIGINT, mid STRING, is_new STRING", ())
    job = VisitorRepairJob(sink, f"{folder}/visitor_state")
    _in_runs(table, f"{folder}/topic", lambda stream: job.run(stream, f"{folder}/checkpoint"))
    return sink.read(spark)


def log_cleaning_job(spark: SparkSession, root: str) -> DataFrame:
    """The streaming log cleaning job; returns every row it wrote to the four topics."""
    table = read_table(spark, root, RAW_APP_LOGS)
    folder = run_folder(spark, "log_cleaning_job")
    sink = FolderSink(f"{folder}/topics", CLEANED_SCHEMA)
    job = LogCleaningJob(sink, f"{folder}/visitor_state")
    _in_runs(table, f"{folder}/ods_base_log", lambda stream: job.run(stream, f"{folder}/checkpoint"))
    return sink.read(spark)


# The order in which a topic of several partitions delivers messages.
DELIVERY = ("received_at", "kafka_partition", "kafka_offset", "seq")


def log_topics_job(spark: SparkSession, root: str) -> DataFrame:
    """Log cleaning between topics, claims decided in the order in which messages are delivered.

    Here both ends are folders. With :func:`rivulet.sources.topics.read_kafka_stream` as source and
    :class:`rivulet.sources.sinks.KafkaSink` as sink the same job runs between message topics.
    """
    table = read_table(spark, root, RAW_APP_LOGS)
    folder = run_folder(spark, "log_topics_job")
    sink = FolderSink(f"{folder}/topics", CLEANED_SCHEMA)
    job = LogCleaningJob(sink, f"{folder}/visitor_state", order=DELIVERY)
    _in_runs(table, f"{folder}/ods_base_log", lambda stream: job.run(stream, f"{folder}/checkpoint"), "received_at")
    return sink.read(spark).select("topic", "seq", "pos", "value")


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows written by the streaming job to one folder per topic, across a restart.

    Returns, per topic and value text, how many rows the destinations hold.
    """
    return L.count_texts(log_cleaning_job(spark, root))


def _captured(spark: SparkSession, root: str, name: str, jobs: list[CaptureJob]) -> DataFrame:
    """``topic, seq, value`` written by capture jobs, each over the messages of its own tables."""
    table = read_table(spark, root, BINLOG_FEED)
    folder = run_folder(spark, name)
    sinks = [FolderSink(f"{folder}/{job.topic}/envelopes", "topic STRING, seq BIGINT, value STRING") for job in jobs]
    for job, sink in zip(jobs, sinks):
        own = f"{folder}/{job.topic}"
        _in_runs(table.where(job.wanted()), f"{own}/binlog", lambda feed: job.run(feed, sink, own))
    rows = [sink.read(spark) for sink in sinks]
    for more in rows[1:]:
        rows[0] = rows[0].unionByName(more)
    return rows[0]


def db_change_capture_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole-database capture of ``shop`` from the start moment, as full envelopes."""
    job = CaptureJob("ods_base_db", ["shop"], start="latest", moment=START_MOMENT)
    return _captured(spark, root, "db_change_capture_job", [job]).select("seq", "value")


def table_change_capture_job(spark: SparkSession, root: str) -> DataFrame:
    """Single-table capture of test.cate_info: snapshot then binlog, after-only envelopes."""
    job = CaptureJob("ods_cate_info", ["test"], ["test.cate_info"], envelope="after")
    return _captured(spark, root, "table_change_capture_job", [job]).select("seq", "value")


# The warehouse's capture jobs.
CAPTURES = [
    CaptureJob("ods_cate_info", ["test"], ["test.cate_info"], "initial", "after"),
    CaptureJob("ods_base_db", ["shop", "shop_audit"], None, "latest", "full", START_MOMENT),
    CaptureJob("ods_orders", ["shop"], ["shop.order_info", "shop.order_detail"], "earliest", "full"),
]


def configured_capture_job(spark: SparkSession, root: str) -> DataFrame:
    """Every configured capture, each into its own sink: ``sink, seq, value``."""
    return _captured(spark, root, "configured_capture_job", CAPTURES).withColumnRenamed("topic", "sink")


# Which changes the warehouse's facts and dimensions are made of.
ROUTES = [
    Route("shop.order_info", "dwd_order_info", ["id", "user_id", "province_id", "total_amount"], ["create"]),
    Route("shop.order_info", "dwd_order_change", ["id", "order_status", "operate_time"], ["update"], since=START_MOMENT),
    Route("shop.order_detail", "dwd_order_detail", ["id", "order_id", "sku_id", "sku_num", "order_price"], ["create"]),
    Route("shop.user_info", "dim_user", ["id", "user_level", "gender", "birthday"], dimension=True),
    Route("shop.sku_info", "dim_sku", ["id", "sku_name", "price", "category3_id"], dimension=True),
]


def change_routing_job(spark: SparkSession, root: str) -> DataFrame:
    """Captured changes as fact topics and current dimension tables, by the table ``ROUTES``."""
    table = read_table(spark, root, BINLOG_FEED).where(C.topic_is_of(["shop"]))
    folder = run_folder(spark, "change_routing_job")
    sink = FolderSink(f"{folder}/facts", "topic STRING, seq BIGINT, value STRING")
    job = RoutingJob(ROUTES, sink, f"{folder}/dimensions")
    _in_runs(table, f"{folder}/binlog", lambda feed: run_stream(feed, job.process, f"{folder}/checkpoint"))
    facts = sink.read(spark).select(F.col("topic").alias("sink"), "seq", F.col("value").alias("row_json"))
    return facts.unionByName(job.tables.read_current(spark).select("sink", F.col("last_seq").alias("seq"), "row_json"))


def changing_table_sql_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """SQL over the typed test.cate_info table while it changes: additions and retractions as they arrive."""
    table = read_table(spark, root, BINLOG_FEED).where(C.topic_is_of(["test"], ["test.cate_info"]))
    folder = run_folder(spark, "changing_table_sql_stream_job")
    columns = ", ".join(f"{name} {kind}" for name, kind in CATE_INFO.items())
    sink = FolderSink(f"{folder}/rows", f"seq BIGINT, is_add BOOLEAN, {columns}", ())

    def run(feed: DataFrame) -> None:
        C.retract_stream(C.normalize_changes(feed), CATE_INFO).createOrReplaceTempView("cate_info")
        run_stream(spark.sql("SELECT * FROM cate_info"), sink.write, f"{folder}/checkpoint")

    _in_runs(table, f"{folder}/binlog", run)
    spark.catalog.dropTempView("cate_info")
    return sink.read(spark).select("seq", "is_add", *CATE_INFO)


def _page_records(batch: DataFrame) -> DataFrame:
    pages = L.valid_records(L.parse_logs(batch)).where(F.col("route") == "page")
    return pages.select(utc_day(F.col("received_at")).alias("day"), "mid", "seq",
                        object_member_text(F.col("page_v"), "page_id").alias("page_id"))


def unique_visitors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first page record of each day, from the log topic read as a stream."""
    table = read_table(spark, root, RAW_APP_LOGS)
    folder = run_folder(spark, "unique_visitors_by_day")
    sink = FolderSink(f"{folder}/visitors", "day STRING, mid STRING, seq BIGINT, page_id STRING", ())
    job = FirstSeenJob(sink, f"{folder}/seen", {"day": "STRING", "mid": "STRING"}, _page_records)
    _in_runs(table, f"{folder}/topic", lambda stream: run_stream(stream, job.process, f"{folder}/checkpoint"))
    return sink.read(spark)


def bounce_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits that end on their first page, decided while the log topic is read as a stream."""
    table = read_table(spark, root, RAW_APP_LOGS)
    folder = run_folder(spark, "bounce_visits")
    sink = FolderSink(f"{folder}/bounces", "seq BIGINT, mid STRING, received_at TIMESTAMP, page_id STRING", ())
    job = BounceJob(sink, f"{folder}/views")
    _in_runs(table, f"{folder}/topic", lambda stream: run_stream(stream, job.process, f"{folder}/checkpoint"))
    job.settle(spark)
    return sink.read(spark)


def _keyed_rows(batch: DataFrame) -> DataFrame:
    """Changes of rows with an id, with the position and whether they delete it."""
    keyed = C.with_row_id(C.normalize_changes(batch)).where(F.col("id").isNotNull())
    return keyed.withColumns({"last_seq": F.col("seq"), "deleted": F.col("operation") == "delete"})


def _sku_rows(batch: DataFrame) -> DataFrame:
    after = F.col("after")
    return _keyed_rows(batch).select("id", "last_seq", "deleted", C.image_member(after, "price", "decimal(10,2)").alias("price"),
                                     C.image_member(after, "sku_name", "string").alias("sku_name"))


def cdc_current_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current shop.sku_info kept up to date from the change stream."""
    table = read_table(spark, root, BINLOG_FEED).where(C.topic_is_of(["shop"], ["shop.sku_info"]))
    folder = run_folder(spark, "cdc_current_table_stream")
    # Folding after every other micro-batch keeps the bases and the deltas both in use.
    job = CurrentTableJob(f"{folder}/sku_info", {"id": "BIGINT"}, {"price": "DECIMAL(10,2)", "sku_name": "STRING"}, _sku_rows, every=2)
    _in_runs(table, f"{folder}/binlog", lambda stream: run_stream(stream, job.process, f"{folder}/checkpoint"))
    return job.read_current(spark).select("id", "price", "sku_name", "last_seq")


def _shop_rows(batch: DataFrame) -> DataFrame:
    return _keyed_rows(batch).select("table_name", "id", "last_seq", "deleted", F.col("after_json").alias("row_json"))


def change_feed_to_current_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Current copies of every keyed shop table, merged from the change stream."""
    table = read_table(spark, root, BINLOG_FEED).where(C.topic_is_of(["shop"]))
    folder = run_folder(spark, "change_feed_to_current_tables_job")
    job = CurrentTableJob(f"{folder}/shop", {"table_name": "STRING", "id": "BIGINT"}, {"row_json": "STRING"}, _shop_rows)
    _in_runs(table, f"{folder}/binlog", lambda stream: run_stream(stream, job.process, f"{folder}/checkpoint"))
    return job.read_current(spark).select("table_name", "id", "row_json", "last_seq")
