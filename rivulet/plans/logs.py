"""App-log jobs and reports over the landed log topic table ``raw_app_logs``.

Each function takes a session and the folder that holds the tables, and returns a
DataFrame. Jobs that write (detail folders, reject topic) write under a fresh run folder
in the session's checkpoint area and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.json import object_member_text, variant_is_object, variant_text
from rivulet.functions.time import utc_day
from rivulet.operators import logs as L
from rivulet.sources.sinks import read_topics, write_partitioned, write_topics
from rivulet.sources.tables import RAW_APP_LOGS, read_table
from rivulet.workspace import run_folder

# Item type of sku impressions, as the app sends it.
SKU_ITEM_TYPE = "sku_id"
TOP_ITEMS = 20

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line, parsed and classified (see :func:`rivulet.operators.logs.parse_logs`)."""
    return L.parse_logs(read_table(spark, root, RAW_APP_LOGS))


def claims(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first new-visitor claim: ``mid, first_seq``."""
    return L.first_claims(read_table(spark, root, RAW_APP_LOGS))


def repaired_logs(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with the repaired new-visitor flag."""
    return L.repair_new_visitor(L.valid_records(parsed_logs(spark, root)), claims(spark, root))


def unrepaired_logs(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with flags as sent, for reports that do not read the flag."""
    return L.without_repair(L.valid_records(parsed_logs(spark, root)))


def log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with their known fields as text, one row per record."""
    valid = L.valid_records(parsed_logs(spark, root))
    return valid.select(
        "seq", "mid", F.col("is_new_in").alias("is_new"), "start", "actions", "page", "ts", "n_displays"
    )


def log_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines, verbatim, with their reason; written to the ``mistake_log`` topic."""
    bad = L.rejects(parsed_logs(spark, root)).select(
        F.lit(L.REJECT_TOPIC).alias("topic"), "seq", "value", "reason"
    )
    path = run_folder(spark, "log_dead_letter")
    write_topics(bad, path)
    stored = read_topics(spark, path, "seq BIGINT, value STRING, reason STRING, topic STRING")
    return stored.where(F.col("topic") == F.lit(L.REJECT_TOPIC)).select("seq", "value", "reason")


def log_route(spark: SparkSession, root: str) -> DataFrame:
    """The one route (start, display or page) of each valid record."""
    return L.valid_records(parsed_logs(spark, root)).select("seq", "mid", "route")


def log_start(spark: SparkSession, root: str) -> DataFrame:
    """Launch records, whole, with the repaired flag."""
    return L.start_rows(repaired_logs(spark, root)).select("seq", "mid", "is_new", "value")


def log_display(spark: SparkSession, root: str) -> DataFrame:
    """One impression row per ``displays`` element of display records."""
    rows = L.display_rows(repaired_logs(spark, root))
    return rows.select("seq", "pos", "mid", "is_new", "element", "value")


def log_page(spark: SparkSession, root: str) -> DataFrame:
    """Page records, whole, with the repaired flag and ``page_id``."""
    return L.page_rows(repaired_logs(spark, root)).select("seq", "mid", "is_new", "page_id", "value")


def new_visitor_repair(spark: SparkSession, root: str) -> DataFrame:
    """The new-visitor flag before and after repair, per valid record."""
    return repaired_logs(spark, root).select("seq", "mid", "is_new_in", "is_new")


def _member_text(common_or_obj, name: str):
    return variant_text(F.try_variant_get(common_or_obj, f"$.{name}", "variant"))


def _integral(v) -> F.Column:
    """A variant as INT when it holds an integral number, else NULL."""
    kind = F.schema_of_variant(v)
    as_dec = F.try_variant_get(v, "$", "decimal(38,6)")
    return (
        F.when(kind.isin(*_INTEGRAL), F.try_variant_get(v, "$", "int"))
        .when(
            (kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & (as_dec == F.floor(as_dec)),
            as_dec.try_cast("int"),
        )
    )


def _whole_number(text: F.Column) -> F.Column:
    """Numeric text, decimal or exponent forms included, as BIGINT without its fraction; else NULL."""
    return text.try_cast("decimal(38,6)").try_cast("bigint")


def _object_text(name: str) -> F.Column:
    """JSON text of a record's member if it is an object; text that holds JSON has no fields."""
    return F.when(variant_is_object(F.col(f"{name}_v")), F.col(name))


def log_start_typed(spark: SparkSession, root: str) -> DataFrame:
    """Launch detail as typed columns."""
    rows = L.start_rows(repaired_logs(spark, root))
    start = F.from_json(_object_text("start"), "entry STRING, loading_time STRING", {"mode": "PERMISSIVE"})
    return rows.select(
        "seq",
        "mid",
        "is_new",
        _member_text(F.col("common"), "ch").alias("channel"),
        start["entry"].alias("entry"),
        _whole_number(start["loading_time"]).alias("loading_time"),
        _whole_number(F.col("ts")).alias("ts"),
    )


def log_display_typed(spark: SparkSession, root: str) -> DataFrame:
    """Impression detail as typed columns; null elements are skipped."""
    rows = L.display_rows(unrepaired_logs(spark, root)).where(F.col("element_v").isNotNull())
    e = F.col("element_v")
    return rows.select(
        "seq",
        "pos",
        "mid",
        _member_text(e, "display_type").alias("display_type"),
        _member_text(e, "item").alias("item"),
        _member_text(e, "item_type").alias("item_type"),
        _integral(F.try_variant_get(e, "$.order", "variant")).alias("item_order"),
        _integral(F.try_variant_get(e, "$.pos_id", "variant")).alias("pos_id"),
        object_member_text(F.col("page_v"), "page_id").alias("page_id"),
    )


_PAGE_FIELDS = "page_id STRING, last_page_id STRING, item STRING, item_type STRING, during_time STRING"


def log_page_typed(spark: SparkSession, root: str) -> DataFrame:
    """Page detail as typed columns."""
    rows = L.page_rows(repaired_logs(spark, root))
    page = F.from_json(_object_text("page"), _PAGE_FIELDS, {"mode": "PERMISSIVE"})
    return rows.select(
        "seq",
        "mid",
        "is_new",
        page["page_id"].alias("page_id"),
        page["last_page_id"].alias("last_page_id"),
        page["item"].alias("item"),
        page["item_type"].alias("item_type"),
        _whole_number(page["during_time"]).alias("during_time"),
        _whole_number(F.col("ts")).alias("ts"),
    )


def cleaning_output(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the log cleaning (start, display, page and rejects) with ``topic``."""
    return L.cleaned_rows(parsed_logs(spark, root), claims(spark, root))


def log_cleaning_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch backfill of the log cleaning, written as one folder per topic and read back."""
    path = run_folder(spark, "log_cleaning_batch")
    write_topics(cleaning_output(spark, root).drop("received_at"), path)
    return read_topics(
        spark,
        path,
        "seq BIGINT, pos INT, mid STRING, is_new STRING, reason STRING, value STRING, topic STRING",
    ).select("topic", "seq", "pos", "mid", "is_new", "reason", "value")


def log_detail_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Detail and reject rows written by topic and arrival day; row counts read back."""
    rows = cleaning_output(spark, root).withColumn("day", utc_day(F.col("received_at"))).drop("received_at")
    path = run_folder(spark, "log_detail")
    write_partitioned(rows, path, ["topic", "day"])
    stored = spark.read.schema(
        "seq BIGINT, pos INT, mid STRING, is_new STRING, reason STRING, value STRING, topic STRING, day STRING"
    ).parquet(path)
    return stored.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("rows"))


def new_visitors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Records that keep the repaired new-visitor flag, per arrival day."""
    kept = repaired_logs(spark, root).where(F.col("is_new") == F.lit("1"))
    return kept.groupBy(utc_day(F.col("received_at")).alias("day")).agg(F.count(F.lit(1)).alias("new_visitors"))


def active_devices_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and valid records per arrival day."""
    valid = L.valid_records(parsed_logs(spark, root))
    return valid.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count_distinct("mid").alias("devices"), F.count(F.lit(1)).alias("records")
    )


# Relative standard deviation of the HyperLogLog++ sketch; the daily estimate stays well
# inside a 5% error bound.
DEVICE_SKETCH_RSD = 0.01


def approx_active_devices_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per arrival day, from a fixed-size sketch per day."""
    valid = L.valid_records(parsed_logs(spark, root))
    return valid.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.approx_count_distinct("mid", DEVICE_SKETCH_RSD).alias("devices")
    )


def top_display_items(spark: SparkSession, root: str) -> DataFrame:
    """The most displayed sku items, ties broken by item."""
    rows = L.display_rows(unrepaired_logs(spark, root)).where(F.col("element_v").isNotNull())
    e = F.col("element_v")
    skus = rows.where(_member_text(e, "item_type") == F.lit(SKU_ITEM_TYPE)).select(
        _member_text(e, "item").alias("item")
    ).where(F.col("item").isNotNull())
    counts = skus.groupBy("item").agg(F.count(F.lit(1)).alias("impressions"))
    top = counts.orderBy(F.col("impressions").desc(), F.col("item").asc()).limit(TOP_ITEMS)
    order = Window.orderBy(F.col("impressions").desc(), F.col("item").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "item", "impressions")


# Accuracy of percentile_approx: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_start_loading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of launch loading time per channel."""
    rows = L.valid_records(parsed_logs(spark, root)).where(F.col("route") == F.lit("start"))
    lt = F.when(variant_is_object(F.col("start_v")), F.try_variant_get("start_v", "$.loading_time", "variant"))
    numeric = F.schema_of_variant(lt).isin(*_INTEGRAL) | F.schema_of_variant(lt).startswith("DECIMAL") | F.schema_of_variant(lt).isin("DOUBLE", "FLOAT")
    values = rows.select(
        _member_text(F.col("common"), "ch").alias("channel"),
        F.when(numeric, F.try_variant_get(lt, "$", "bigint")).alias("loading_time"),
    ).where(F.col("channel").isNotNull() & F.col("loading_time").isNotNull())
    q = F.percentile_approx("loading_time", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = values.groupBy("channel").agg(q.alias("q"))
    return agg.select("channel", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))


def visitor_claim_state(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the record holding its first new-visitor claim and its number of claims."""
    claims = L.valid_records(parsed_logs(spark, root)).where(F.col("claim"))
    return claims.groupBy("mid").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("received_at", "seq").alias("first_received_at"),
        F.count(F.lit(1)).alias("claims"),
    )


def new_visitor_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Records whose flag the repair changed from 1 to 0, with the device's kept claim.

    The kept claims (one row per device) are broadcast when their count is small; past
    that, the join on the device id relies on adaptive execution to split a device with
    very many corrections, since the other side holds one row per device.
    """
    valid = L.valid_records(parsed_logs(spark, root))
    winners = L.materialized(claims(spark, root))
    fixed = L.repair_new_visitor(valid, winners).where(F.col("repaired"))
    side = F.broadcast(winners) if winners.count() <= L.BROADCAST_CLAIMS_LIMIT else winners
    return fixed.join(side, "mid").select("seq", "mid", F.col("first_seq").alias("winner_seq"), "route")


def log_reject_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per arrival day and reason."""
    bad = L.rejects(parsed_logs(spark, root))
    return bad.groupBy(utc_day(F.col("received_at")).alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejects"))


def log_route_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Records per arrival day and route, and the detail rows they produce."""
    valid = L.valid_records(parsed_logs(spark, root))
    out_rows = F.when(F.col("route") == F.lit("display"), F.col("n_displays")).otherwise(F.lit(1))
    return valid.groupBy(utc_day(F.col("received_at")).alias("day"), "route").agg(
        F.count(F.lit(1)).alias("records"), F.sum(out_rows).cast("bigint").alias("out_rows")
    )


def log_resend_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Line texts that arrived more than once, with first and last arrival."""
    raw = read_table(spark, root, RAW_APP_LOGS)
    # A digest stands for the text, so that the shuffle carries no payload.
    groups = raw.groupBy(F.sha2("value", 256), F.length("value").alias("value_length")).agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"), F.max("seq").alias("last_seq")
    )
    return groups.where(F.col("copies") >= 2).select("first_seq", "copies", "last_seq", "value_length")


def log_repair_partition_order(spark: SparkSession, root: str) -> DataFrame:
    """Flag repair in the order topic partitions delivered records.

    The streaming job reads each topic partition in offset order and interleaves the
    partitions as messages arrive; there is no global arrival order. This replays that:
    a device's winning claim is the first by (received_at, partition, offset), which keeps
    every partition's own order. ``agrees`` tells whether the result equals the repair in
    global ``seq`` order.
    """
    valid = L.valid_records(parsed_logs(spark, root))
    delivery = F.struct("received_at", "kafka_partition", "kafka_offset", "seq")
    first = F.min(F.when(F.col("claim"), delivery))["seq"].alias("first_seq")
    lowest = F.min(F.when(F.col("claim"), F.col("seq"))).alias("lowest_seq")
    winners = L.materialized(valid.groupBy("mid").agg(first, lowest).where(F.col("lowest_seq").isNotNull()))
    # The two orders differ only on the claims that win in one of them.
    differing = winners.where("first_seq != lowest_seq").select(
        F.explode(F.array("first_seq", "lowest_seq")).alias("seq"), F.lit(False).alias("_agrees"))
    return L.repair_new_visitor(valid, winners, materialize=False).join(differing, "seq", "left").select(
        "seq", "kafka_partition", "kafka_offset", "mid", "is_new_in", "is_new",
        F.coalesce("_agrees", F.lit(True)).alias("agrees"))


# An upload counts as buffered when the device time is this far behind arrival.
BUFFERED_AFTER_MS = 3_600_000


def device_clock_skew_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How far device time (``ts``) departs from arrival time, per arrival day.

    Valid records only. ``ahead`` counts records whose device time is later than their
    arrival (clock skew), ``buffered`` those more than an hour behind (uploads held on the
    device), ``no_ts`` those without a numeric ``ts``; ``max_behind_ms`` is the largest
    delay. The flag repair ignores ``ts``; this report shows how much it would disagree.
    """
    valid = L.valid_records(parsed_logs(spark, root))
    lag = F.unix_millis(F.col("received_at")) - _whole_number(F.col("ts"))
    return valid.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag < 0, F.lit(1))).alias("ahead"),
        F.count(F.when(lag > BUFFERED_AFTER_MS, F.lit(1))).alias("buffered"),
        F.count(F.when(lag.isNull(), F.lit(1))).alias("no_ts"),
        F.max(lag).alias("max_behind_ms"),
    )


def page_transitions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Page-to-page moves per arrival day: ``day, last_page_id, page_id, moves``.

    Every valid record with a ``page.page_id`` counts, whatever its route, so page views
    with impressions are included; a missing ``last_page_id`` (an entry page) is its own
    value.
    """
    valid = L.valid_records(parsed_logs(spark, root))
    views = valid.select(
        utc_day(F.col("received_at")).alias("day"),
        object_member_text(F.col("page_v"), "last_page_id").alias("last_page_id"),
        object_member_text(F.col("page_v"), "page_id").alias("page_id"),
    ).where(F.col("page_id").isNotNull())
    return views.groupBy("day", "last_page_id", "page_id").agg(F.count(F.lit(1)).alias("moves"))
