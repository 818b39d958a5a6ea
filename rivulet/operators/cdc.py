"""Change data capture: normalize binlog messages and derive envelopes, typed images,
retract streams and current tables.

Input is a change feed with ``seq`` (unique arrival position), ``topic``
(``server.database.table``), ``msg_key`` (JSON key or NULL), ``value`` (the change as
JSON, NULL for a tombstone) and ``captured_at``. Everything here is narrow except the
current-table functions, which use one grouped ``max_by`` per key: that aggregate is
combined map-side, so a row updated very often does not make a hot task.

Rules
-----
* Tombstones (NULL ``value``) are skipped, never rejected.
* ``database`` and ``table_name`` are parts 2 and 3 of ``topic`` split on ``.``; a topic
  with fewer than three parts is rejected as ``short_topic``.
* ``op`` must be ``c``, ``u``, ``d`` or ``r`` (create, update, delete, read); anything
  else, a missing ``op`` included, is rejected as ``unknown_op``.
* Row images keep their JSON types (decimals stay text, times stay epoch numbers);
  null-valued members are left out of emitted JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import PERMISSIVE, allow_repeated_keys, json_object_text, variant_is_missing
from rivulet.functions.time import epoch_millis_to_utc_ntz
from rivulet.workspace import read_if_present, read_or_store

# Members of a change message that the jobs read. Images stay VARIANT so any table fits.
CHANGE_SCHEMA = (
    "before VARIANT, after VARIANT, op STRING, ts_ms STRING, "
    "source STRUCT<name: STRING, db: STRING, table: STRING, snapshot: STRING>, _corrupt_record STRING"
)

# Change operation codes and their names.
OPERATIONS = {"c": "create", "u": "update", "d": "delete", "r": "read"}

# Snapshot markers of source.snapshot: rows of the opening snapshot, and binlog rows.
SNAPSHOT_END = "last"
SNAPSHOT_MARKERS = ("true", SNAPSHOT_END)
BINLOG_MARKER = "false"


def _operation_name(op: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None))
    for code, name in OPERATIONS.items():
        expr = expr.when(op == F.lit(code), F.lit(name))
    return expr


def classify_changes(feed: DataFrame) -> DataFrame:
    """Parse every non-tombstone message; one row per message.

    Adds ``server``, ``database``, ``table_name``, ``op``, ``operation`` (create, update,
    delete, read), ``snapshot`` (source.snapshot text), the ``before`` and ``after``
    variants and ``reject`` (``short_topic``, ``unknown_op`` or NULL). Raw columns stay.
    """
    allow_repeated_keys(feed.sparkSession)
    live = feed.where(F.col("value").isNotNull())
    parts = F.split(F.col("topic"), r"\.", -1)
    msg = F.from_json(F.col("value"), CHANGE_SCHEMA, PERMISSIVE)
    # One-element explode: filters on parsed fields stay above the parse (see parse_logs).
    out = live.select("*", F.explode(F.array(msg)).alias("_msg")).select(
        "*",
        F.get(parts, 0).alias("server"),
        F.get(parts, 1).alias("database"),
        F.get(parts, 2).alias("table_name"),
        F.col("_msg.op").alias("op"),
        F.col("_msg.source.snapshot").alias("snapshot"),
        F.col("_msg.before").alias("before"),
        F.col("_msg.after").alias("after"),
        F.size(parts).alias("_nparts"),
    )
    reject = F.when(F.col("_nparts") < 3, F.lit("short_topic")).when(
        ~F.coalesce(F.col("op").isin(*OPERATIONS), F.lit(False)), F.lit("unknown_op")
    )
    return (
        out.withColumn("reject", reject)
        .withColumn("operation", _operation_name(F.col("op")))
        .drop("_msg", "_nparts")
    )


def normalize_changes(feed: DataFrame) -> DataFrame:
    """Uniform change rows of any table: rejects and tombstones removed.

    Columns added by :func:`classify_changes` plus ``before_json`` and ``after_json``:
    the images as JSON with null members left out, NULL when absent.
    """
    ok = classify_changes(feed).where(F.col("reject").isNull())
    return ok.withColumn("before_json", json_object_text(F.col("before"))).withColumn(
        "after_json", json_object_text(F.col("after"))
    )


def change_rejects(feed: DataFrame) -> DataFrame:
    """Messages that cannot become a change row: ``seq, topic, reason`` plus raw columns."""
    return classify_changes(feed).where(F.col("reject").isNotNull()).withColumnRenamed("reject", "reason")


def filter_changes(changes: DataFrame, databases: Iterable[str], tables: Iterable[str] | None = None) -> DataFrame:
    """Keep changes of the listed databases and, when given, of listed ``db.table`` names.

    Names match exactly and case-sensitively. On a Parquet feed the filter runs after the
    parse; on Kafka the same selection is made with ``subscribe``.
    """
    kept = changes.where(F.col("database").isin(list(databases)))
    if tables is not None:
        kept = kept.where(F.concat_ws(".", F.col("database"), F.col("table_name")).isin(list(tables)))
    return kept


def topic_is_of(databases: Iterable[str], tables: Iterable[str] | None = None) -> Column:
    """Whether a message belongs to the databases and ``database.table`` names, by its topic alone.

    Like :func:`filter_changes`, but for messages that have not been parsed.
    """
    parts = F.split("topic", r"\.", -1)
    database, table = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    found = F.coalesce(database.isin(list(databases)) & table.isNotNull(), F.lit(False))
    return found if tables is None else found & F.concat_ws(".", database, table).isin(list(tables))


def start_initial(changes: DataFrame, handover_path: str) -> DataFrame:
    """Start mode initial: the opening snapshot, then the binlog changes after the hand-over.

    The hand-over position of a server is the ``seq`` that ends its first snapshot. It is
    stored at ``handover_path`` on the first start. A later start finds it there and returns
    only the binlog changes after it. Snapshots taken later never appear.
    """
    spark = changes.sparkSession
    in_snapshot = F.col("snapshot").isin(*SNAPSHOT_MARKERS)
    restarted = read_if_present(spark, handover_path) is not None

    def handover() -> DataFrame:
        ends = F.min(F.when(F.col("snapshot") == F.lit(SNAPSHOT_END), F.col("seq")))
        # A snapshot whose end was never marked lasts to its latest row.
        return changes.where(in_snapshot).groupBy("server").agg(F.coalesce(ends, F.max("seq")).alias("handover_seq"))

    positions = read_or_store(spark, handover_path, handover)
    # One row per server: a bounded broadcast.
    placed = changes.join(F.broadcast(positions), "server", "left")
    later = F.col("handover_seq").isNull() | (F.col("seq") > F.col("handover_seq"))
    wanted = (F.col("snapshot") == F.lit(BINLOG_MARKER)) & later
    if not restarted:
        wanted |= in_snapshot & ~later
    return placed.where(wanted).select(changes.columns)


def snapshot_changes(snapshot: DataFrame, server: str, database: str, table: str, seq: int,
                     operation: str = "read") -> DataFrame:
    """Rows of a table snapshot as change rows, for starting capture without a feed snapshot.

    ``snapshot`` is any DataFrame of the table's rows, for example a partitioned
    ``spark.read.jdbc`` taken at the moment whose binlog position is ``seq``. Each row
    becomes one change with the given ``operation`` and the row as its after image; all
    share the snapshot's position ``seq``.
    """
    after = F.to_variant_object(F.struct(*[F.col(c) for c in snapshot.columns]))
    return snapshot.select(
        F.lit(seq).cast("bigint").alias("seq"),
        F.lit(f"{server}.{database}.{table}").alias("topic"),
        F.lit(server).alias("server"),
        F.lit(database).alias("database"),
        F.lit(table).alias("table_name"),
        F.lit(operation).alias("operation"),
        F.lit("true").alias("snapshot"),
        F.lit(None).cast("variant").alias("before"),
        after.alias("after"),
    )


def start_from_snapshot(snapshot: DataFrame, changes: DataFrame, cut: int) -> DataFrame:
    """Start mode initial from an external snapshot: its rows, then changes after ``cut``.

    ``snapshot`` comes from :func:`snapshot_changes`; ``changes`` are normalized changes.
    The caller keeps ``cut`` with the job so that a restart does not take a new snapshot.
    """
    later = changes.where(F.col("seq") > F.lit(cut)).select(*snapshot.columns)
    return snapshot.unionByName(later)


def only_table(changes: DataFrame, database: str, table: str) -> DataFrame:
    """Changes of one table."""
    return changes.where((F.col("database") == F.lit(database)) & (F.col("table_name") == F.lit(table)))


def _image_or_empty(v: Column) -> Column:
    """An image as a JSON object value for an envelope: null members left out, ``{}`` when absent."""
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda _k, x: ~F.coalesce(F.is_variant_null(x), F.lit(False)))
    empty = F.create_map().cast("map<string,variant>")
    return F.when(variant_is_missing(v), empty).otherwise(F.coalesce(kept, empty))


def envelope_after(changes: DataFrame) -> DataFrame:
    """After-only envelope ``{dataBases, tableName, operation, value}``; ``seq, value``.

    The operation is upper case (CREATE, UPDATE, DELETE, READ) and ``value`` is the after
    image, ``{}`` for a delete.
    """
    body = F.struct(
        F.col("database").alias("dataBases"),
        F.col("table_name").alias("tableName"),
        F.upper(F.col("operation")).alias("operation"),
        _image_or_empty(F.col("after")).alias("value"),
    )
    return changes.select("seq", F.to_json(body).alias("value"))


def envelope_full(changes: DataFrame) -> DataFrame:
    """Full envelope ``{dataBases, tableName, operation, beforeData, value}``; ``seq, value``.

    The operation is lower case; missing images are ``{}``.
    """
    body = F.struct(
        F.col("database").alias("dataBases"),
        F.col("table_name").alias("tableName"),
        F.lower(F.col("operation")).alias("operation"),
        _image_or_empty(F.col("before")).alias("beforeData"),
        _image_or_empty(F.col("after")).alias("value"),
    )
    return changes.select("seq", F.to_json(body).alias("value"), "database", "table_name", "operation")


# ---------------------------------------------------------------------------------------
# Typed images

def image_member(image: Column, name: str, spark_type: str) -> Column:
    """One member of a row image cast to a Spark type; NULL when missing, null or not castable."""
    return F.try_variant_get(image, f"$.{name}", spark_type)


def typed_image(image: Column, schema: dict[str, str]) -> list[Column]:
    """Columns of a declared table schema read from a row image.

    ``schema`` maps column names to Spark types. ``timestamp_ntz`` columns are read from
    epoch milliseconds as UTC wall time cut to seconds; decimals are read from their text.
    """
    cols = []
    for name, spark_type in schema.items():
        if spark_type == "timestamp_ntz":
            col = epoch_millis_to_utc_ntz(image_member(image, name, "bigint"))
        else:
            col = image_member(image, name, spark_type)
        cols.append(col.alias(name))
    return cols


def typed_images(changes: DataFrame, schema: dict[str, str]) -> DataFrame:
    """One row per present image of each change: ``seq, operation, side`` and typed columns."""
    sides = F.filter(
        F.array(
            F.struct(F.lit("before").alias("side"), F.col("before").alias("image")),
            F.struct(F.lit("after").alias("side"), F.col("after").alias("image")),
        ),
        lambda s: ~variant_is_missing(s["image"]),
    )
    rows = changes.select("seq", "operation", F.inline(sides))
    return rows.select("seq", "operation", "side", *typed_image(F.col("image"), schema))


def retract_stream(changes: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Additions and retractions: ``seq, is_add`` and the typed columns.

    A create or read adds its after image; a delete retracts its before image; an update
    retracts the before image and then adds the after image.
    """
    op = F.col("operation")
    pairs = F.filter(
        F.array(
            F.struct(
                F.lit(False).alias("is_add"),
                F.when(op.isin("update", "delete"), F.col("before")).alias("image"),
            ),
            F.struct(
                F.lit(True).alias("is_add"),
                F.when(op.isin("create", "read", "update"), F.col("after")).alias("image"),
            ),
        ),
        lambda s: ~variant_is_missing(s["image"]),
    )
    rows = changes.select("seq", F.inline(pairs))
    return rows.select("seq", "is_add", *typed_image(F.col("image"), schema))


def bag_table(retractions: DataFrame, columns: list[str]) -> DataFrame:
    """Current contents of a keyless table: distinct rows with positive weight and ``copies``.

    The weight of a row is its additions minus its retractions; rows equal in every
    column (nulls equal) are the same row. A grouped sum is combined map-side.
    """
    weight = F.sum(F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))).alias("copies")
    return retractions.groupBy(*columns).agg(weight).where(F.col("copies") > 0)


# Rows produced from one weighted row per step when a bag is expanded.
EXPAND_CHUNK = 100_000


def expand_bag(bag: DataFrame, weight: str = "copies", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per copy of each weighted row of a bag (the weight column is dropped).

    Expansion runs in two steps: first one row per chunk of ``chunk`` copies, spread over
    the cluster, then the copies of each chunk. No single array holds more than ``chunk``
    entries, so a row inserted millions of times does not land in one task.
    """
    w = F.col(weight)
    chunks = bag.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((w - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk")
    ).hint("rebalance")
    size = F.least(F.lit(chunk).cast("bigint"), w - F.col("_chunk") * F.lit(chunk))
    rows = chunks.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy"))
    return rows.drop(weight, "_chunk", "_copy")


def table_query(current: DataFrame, view: str, sql: str) -> DataFrame:
    """Run ``sql`` over a table's current contents registered as the temp view ``view``."""
    current.createOrReplaceTempView(view)
    return current.sparkSession.sql(sql)


def latest_per_key(changes: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """For each key, the change with the highest ``seq``: ``keys``, ``last_seq`` and payload.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key changed
    millions of times is reduced before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in payload])
    latest = changes.groupBy(*keys).agg(F.max_by(row, F.col("seq")).alias("_row"), F.max("seq").alias("last_seq"))
    return latest.select(*keys, "last_seq", *[F.col(f"_row.{c}").alias(c) for c in payload])


def merge_latest(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Merge rows of ``keys, last_seq, deleted`` and payload: per key the highest ``last_seq`` wins.

    Deletes stay as tombstones (``deleted``), so merging a target with later changes equals
    one merge over all changes, even when a later run holds an older change of a key.
    """
    row = F.struct("deleted", *payload)
    merged = rows.groupBy(*keys).agg(F.max_by(row, "last_seq").alias("_r"), F.max("last_seq").alias("last_seq"))
    return merged.select(*keys, "last_seq", "_r.deleted", *[F.col(f"_r.{c}").alias(c) for c in payload])


def current_table(changes: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Current rows of a keyed table: the latest change per key decides, deletes remove.

    ``changes`` needs ``operation`` and the payload columns (taken from the after image).
    """
    latest = latest_per_key(changes, keys, ["operation", *payload])
    return latest.where(F.col("operation") != F.lit("delete")).drop("operation")


def with_row_id(changes: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Add ``id``: the ``id`` member of the after image, or of the before image for deletes."""
    image = F.when(F.col("operation") == F.lit("delete"), F.col("before")).otherwise(F.col("after"))
    return changes.withColumn("id", image_member(image, "id", id_type))
