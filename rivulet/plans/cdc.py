"""Change-capture jobs and reports over the landed binlog table ``binlog_feed``.

Each function takes a session and the folder that holds the tables and returns a
DataFrame. Jobs that write (fan-out folders, merged targets, hand-over positions) write
under a fresh run folder in the session's checkpoint area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import variant_text
from rivulet.functions.time import utc_hour, utc_moment
from rivulet.operators import cdc as C
from rivulet.sources.tables import BINLOG_FEED, read_table
from rivulet.workspace import run_folder

# Declared schemas of the captured tables that jobs bind to types.
CATE_INFO = {
    "id": "string",
    "cate_title": "string",
    "cate_subtitle": "string",
    "create_time": "timestamp_ntz",
    "creator_name": "string",
}
ORDER_INFO = {
    "id": "bigint",
    "user_id": "bigint",
    "order_status": "string",
    "total_amount": "decimal(16,2)",
    "operate_time": "timestamp_ntz",
}

# The start moment of the "latest" start mode and the cut of time-split jobs (UTC).
START_MOMENT = dt.datetime(2024, 6, 8, 0, 0, 0)
# Databases and tables the filter job keeps.
FILTER_DATABASES = ["shop"]
FILTER_TABLES = ["shop.order_info", "shop.user_info"]


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed change feed."""
    return read_table(spark, root, BINLOG_FEED)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """Normalized changes: tombstones skipped, rejects removed."""
    return C.normalize_changes(feed(spark, root))


_CHANGE_COLS = ["seq", "database", "table_name", "operation", "before_json", "after_json"]


def cdc_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Uniform change rows of every table."""
    return changes(spark, root).select(*_CHANGE_COLS)


def cdc_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become change rows, with a reason."""
    return C.change_rejects(feed(spark, root)).select("seq", "topic", "reason")


def cdc_filter(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the listed databases and tables."""
    kept = C.filter_changes(changes(spark, root), FILTER_DATABASES, FILTER_TABLES)
    return kept.select("seq", "database", "table_name", "operation")


def cdc_envelope_after(spark: SparkSession, root: str) -> DataFrame:
    """After-only JSON envelopes with an upper-case operation."""
    return C.envelope_after(changes(spark, root))


def cdc_envelope_full(spark: SparkSession, root: str) -> DataFrame:
    """Full JSON envelopes with both images and a lower-case operation."""
    return C.envelope_full(changes(spark, root)).select("seq", "value")


def cdc_start_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Start mode earliest: every binlog change, no snapshot."""
    return changes(spark, root).where(F.col("snapshot") == F.lit(C.BINLOG_MARKER)).select(*_CHANGE_COLS)


def cdc_start_latest(spark: SparkSession, root: str) -> DataFrame:
    """Start mode latest: binlog changes captured from the start moment on."""
    start = changes(spark, root).where(
        (F.col("snapshot") == F.lit(C.BINLOG_MARKER)) & (F.col("captured_at") >= utc_moment(START_MOMENT))
    )
    return start.select(*_CHANGE_COLS)


def cdc_start_initial(spark: SparkSession, root: str, job_folder: str | None = None) -> DataFrame:
    """Start mode initial: the opening snapshot, then every binlog change after it.

    The hand-over position is stored in ``job_folder``. Started again with the same folder,
    the job resumes from that position instead of taking a new snapshot. Without a folder,
    the start is a new job's.
    """
    folder = job_folder or run_folder(spark, "cdc_start_initial")
    return C.start_initial(changes(spark, root), f"{folder}/handover").select(*_CHANGE_COLS)


def cdc_typed_table(spark: SparkSession, root: str) -> DataFrame:
    """test.cate_info images bound to the declared columns and types."""
    cate = C.only_table(changes(spark, root), "test", "cate_info")
    return C.typed_images(cate, CATE_INFO)


def cdc_retract_stream(spark: SparkSession, root: str) -> DataFrame:
    """shop.order_info changes as typed additions and retractions."""
    orders = C.only_table(changes(spark, root), "shop", "order_info")
    return C.retract_stream(orders, ORDER_INFO)


def cate_info_retractions(spark: SparkSession, root: str) -> DataFrame:
    """test.cate_info changes as typed additions and retractions."""
    cate = C.only_table(changes(spark, root), "test", "cate_info")
    return C.retract_stream(cate, CATE_INFO)


def cdc_table_query_bag(spark: SparkSession, root: str) -> DataFrame:
    """Current contents of the keyless test.cate_info table with multiplicities."""
    return C.bag_table(cate_info_retractions(spark, root), list(CATE_INFO))


# Name under which the typed changing table is registered for SQL.
CATE_INFO_VIEW = "cate_info"


def cdc_table_query(spark: SparkSession, root: str) -> DataFrame:
    """``SELECT * FROM cate_info`` over the keyless table's current contents.

    The table has no key, so its contents are a bag: a row with net weight n appears n
    times. Any SQL can run over the registered view in the same way.
    """
    current = C.expand_bag(cdc_table_query_bag(spark, root))
    return C.table_query(current, f"{CATE_INFO_VIEW}_current", f"SELECT * FROM {CATE_INFO_VIEW}_current")


def changing_table_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Declare test.cate_info as a typed changing table and run ``select *`` over it.

    Spark has no retract mode, so the table is registered as its stream of additions and
    retractions; ``select *`` passes them through as rows with ``is_add``.
    """
    cate_info_retractions(spark, root).createOrReplaceTempView(CATE_INFO_VIEW)
    return spark.sql(f"SELECT * FROM {CATE_INFO_VIEW}")


def current_rows(changes: DataFrame, payload: dict[str, str]) -> DataFrame:
    """Current rows of one keyed table from its normalized changes: ``id, last_seq`` and ``payload``."""
    rows = C.with_row_id(changes).where(F.col("id").isNotNull()).select(
        "seq", "id", "operation", *[C.image_member(F.col("after"), c, t).alias(c) for c, t in payload.items()]
    )
    return C.current_table(rows, ["id"], list(payload))


def _current_rows(spark: SparkSession, root: str, database: str, table: str, payload: dict[str, str],
                  until: dt.datetime | None = None) -> DataFrame:
    rows = C.only_table(changes(spark, root), database, table)
    if until is not None:
        rows = rows.where(F.col("captured_at") <= utc_moment(until))
    return current_rows(rows, payload)


def cdc_table_query_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Current contents of shop.order_info keyed by id."""
    cur = _current_rows(
        spark, root, "shop", "order_info",
        {"order_status": "string", "user_id": "bigint", "total_amount": "decimal(16,2)"},
    )
    return cur.select("id", "order_status", "user_id", "total_amount", "last_seq")


def cdc_point_in_time_table(spark: SparkSession, root: str) -> DataFrame:
    """shop.user_info as it stood at the start moment."""
    cur = _current_rows(
        spark, root, "shop", "user_info", {"nick_name": "string", "user_level": "string"}, until=START_MOMENT
    )
    return cur.select("id", "nick_name", "user_level", "last_seq")


def cdc_grouped_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Count of current orders per status, after all changes."""
    cur = _current_rows(spark, root, "shop", "order_info", {"order_status": "string"})
    return cur.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def cdc_latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest change of every row key of every table."""
    keyed = changes(spark, root).where(F.col("msg_key").isNotNull())
    latest = C.latest_per_key(keyed, ["database", "table_name", "msg_key"], ["operation", "captured_at"])
    return latest.select(
        "database", "table_name", "msg_key", "operation", "last_seq", F.col("captured_at").alias("last_captured_at")
    )


def cdc_change_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Changes per UTC hour, database, table and operation."""
    return (
        changes(spark, root)
        .groupBy(utc_hour(F.col("captured_at")).alias("hour"), "database", "table_name", "operation")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def cdc_delete_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every captured delete with the deleted row's image."""
    deletes = changes(spark, root).where(F.col("operation") == F.lit("delete"))
    return deletes.select("seq", "database", "table_name", "before_json", "captured_at")


def cdc_snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows each table held in its opening snapshot, and the servers that sent them."""
    snap = changes(spark, root).where(F.col("snapshot").isin(*C.SNAPSHOT_MARKERS))
    return snap.groupBy("database", "table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("server").alias("servers")
    )


def _with_digest(messages: DataFrame) -> DataFrame:
    """Add ``digest``, which stands for the message text, so that shuffles carry no payload."""
    return messages.withColumn("digest", F.sha2("value", 256))


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Messages without redelivered copies: of those equal in topic and value, the first one."""
    rest = [c for c in messages.columns if c != "topic"]
    kept = messages.where(F.col("value").isNotNull()).groupBy("topic", F.sha2("value", 256)).agg(F.min_by(F.struct(*rest), "seq").alias("_m"))
    return kept.select("topic", "_m.*").select(messages.columns)


def _repeated_groups(messages: DataFrame) -> DataFrame:
    """Sets of identical messages (topic, key with nulls equal, digest) seen more than once,
    with their first arrival."""
    groups = messages.groupBy("topic", "msg_key", "digest").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") > 1).drop("copies")


def cdc_redelivery_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered again: an earlier message has the same topic, key and text.

    Copy groups come from a map-side-combined aggregate; only groups seen more than once
    are joined back (null-safe on the key), so the join side is small when redeliveries
    are rare and adaptive execution can broadcast it; a hot copy group is split by the
    skew-join handling.
    """
    live = _with_digest(feed(spark, root).where(F.col("value").isNotNull())).select("seq", "topic", "msg_key", "digest")
    first = _repeated_groups(live).withColumnsRenamed({"topic": "_t", "msg_key": "_k", "digest": "_d"})
    cond = (
        (F.col("topic") == F.col("_t"))
        & F.col("msg_key").eqNullSafe(F.col("_k"))
        & (F.col("digest") == F.col("_d"))
    )
    joined = live.join(first, cond)
    return joined.where(F.col("seq") > F.col("first_seq")).select("seq", "first_seq", "topic")


def cdc_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Normalized changes with redelivered copies removed, keeping the first arrival."""
    kept = _with_digest(changes(spark, root)).groupBy("topic", "msg_key", "digest").agg(
        F.min_by(F.struct("database", "table_name", "operation"), "seq").alias("_c"), F.min("seq").alias("seq")
    )
    return kept.select("seq", "_c.database", "_c.table_name", "_c.operation")


def sku_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price changes of sku_info rows, from updates whose price text changed."""
    upd = C.only_table(changes(spark, root), "shop", "sku_info").where(F.col("operation") == F.lit("update"))
    old = variant_text(F.try_variant_get(F.col("before"), "$.price", "variant"))
    new = variant_text(F.try_variant_get(F.col("after"), "$.price", "variant"))
    moved = upd.where(~old.eqNullSafe(new))
    return moved.select(
        "seq",
        C.image_member(F.col("after"), "id", "bigint").alias("id"),
        old.try_cast("decimal(10,2)").alias("old_price"),
        new.try_cast("decimal(10,2)").alias("new_price"),
        "captured_at",
    )


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of order status transitions seen in order_info updates."""
    upd = C.only_table(changes(spark, root), "shop", "order_info").where(F.col("operation") == F.lit("update"))
    old = variant_text(F.try_variant_get(F.col("before"), "$.order_status", "variant"))
    new = variant_text(F.try_variant_get(F.col("after"), "$.order_status", "variant"))
    moved = upd.select(old.alias("from_status"), new.alias("to_status")).where(
        ~F.col("from_status").eqNullSafe(F.col("to_status"))
    )
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("changes"))


def cdc_table_fanout_write(spark: SparkSession, root: str) -> DataFrame:
    """Full envelopes written to one folder per database and table; counts read back."""
    env = C.envelope_full(changes(spark, root))
    path = run_folder(spark, "cdc_fanout")
    (
        env.select("database", "table_name", "value")
        .write.mode("overwrite")
        .partitionBy("database", "table_name")
        .text(path)
    )
    stored = spark.read.schema("value STRING, database STRING, table_name STRING").text(path)
    is_delete = F.get_json_object(F.col("value"), "$.operation") == F.lit("delete")
    # An empty name is read back as null, which no change has.
    names = [F.coalesce(c, F.lit("")).alias(c) for c in ("database", "table_name")]
    return stored.groupBy(*names).agg(
        F.count(F.lit(1)).alias("changes"), F.count(F.when(is_delete, F.lit(1))).alias("deletes")
    )


# Columns of shop.order_detail kept by the incremental merge.
ORDER_DETAIL = {"order_id": "bigint", "sku_id": "bigint", "sku_num": "int", "order_price": "decimal(10,2)"}


def merge_changes(target: DataFrame | None, rows: DataFrame, payload: list[str]) -> DataFrame:
    """Merge keyed change rows (``id, last_seq, deleted`` and payload) into a target."""
    if target is not None:
        rows = target.unionByName(rows)
    return C.merge_latest(rows, ["id"], payload)


def _as_merge_rows(rows: DataFrame, payload: dict[str, str]) -> DataFrame:
    keyed = C.with_row_id(rows).where(F.col("id").isNotNull())
    return keyed.select(
        "id",
        F.col("seq").alias("last_seq"),
        (F.col("operation") == F.lit("delete")).alias("deleted"),
        *[C.image_member(F.col("after"), c, t).alias(c) for c, t in payload.items()],
    )


def cdc_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """shop.order_detail merged in two runs split at the start moment; equals one full merge.

    Run one merges changes captured before the moment and writes the target; run two
    reads only the later changes and merges them into the stored target.
    """
    detail = C.only_table(changes(spark, root), "shop", "order_detail")
    cut = utc_moment(START_MOMENT)
    path = run_folder(spark, "cdc_incremental_merge")
    first = merge_changes(None, _as_merge_rows(detail.where(F.col("captured_at") < cut), ORDER_DETAIL), list(ORDER_DETAIL))
    first.write.mode("overwrite").parquet(f"{path}/run=1")
    target = spark.read.parquet(f"{path}/run=1")
    later = _as_merge_rows(detail.where(F.col("captured_at") >= cut), ORDER_DETAIL)
    second = merge_changes(target, later, list(ORDER_DETAIL))
    second.write.mode("overwrite").parquet(f"{path}/run=2")
    final = spark.read.parquet(f"{path}/run=2").where(~F.col("deleted"))
    return final.select("id", *ORDER_DETAIL)
