"""Structured Streaming jobs of the warehouse.

Every job takes a stream and hands each micro-batch to a sink (see :mod:`rivulet.sources.sinks`).

* :class:`LogCleaningJob` reads the raw log topic, rejects bad lines, repairs the new-visitor
  flag against claims kept beside the checkpoint and writes the start, display, page and reject
  topics. Each micro-batch is read once and all four outputs come from one pass over it.
* :class:`CaptureJob` turns the changes of chosen databases and tables into JSON envelopes.
* :class:`RoutingJob` splits changes by a table of routes into fact topics and dimension tables.
* :class:`FirstSeenJob` writes the first row of each key, once.
* :class:`BounceJob` finds visits that end on their first page.
* :class:`CurrentTableJob` keeps current copies of keyed tables.

Every write is keyed by the micro-batch's id and overwrites that key, so replaying one after a
failure rewrites the same files. What a job has to remember lies in a :class:`StateTable`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.time import utc_moment
from rivulet.operators import cdc as C
from rivulet.operators import logs as L
from rivulet.operators import visits as V
from rivulet.sources.sinks import FolderSink, KafkaSink
from rivulet.streaming.state import StateTable
from rivulet.workspace import read_or_store

Sink = FolderSink | KafkaSink

# Stored columns of the cleaned-log topics.
CLEANED_SCHEMA = "topic STRING, seq BIGINT, pos INT, mid STRING, is_new STRING, reason STRING, value STRING"


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Hand each micro-batch of ``stream`` and its id to ``process``, from where ``checkpoint`` stands.

    With ``available_now`` the query takes what has arrived and ends; otherwise it runs on, with a
    micro-batch every ``interval``.
    """
    when = {"availableNow": True} if available_now else {"processingTime": interval}
    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**when).start()
    if available_now:
        query.awaitTermination()
    return query


class LogCleaningJob:
    """The streaming log cleaning: raw log topic in; start, display, page and reject rows out.

    ``state`` is the folder that remembers which devices have made their first new-visitor claim.
    A device keeps the claim of its first record in arrival order, the order of the columns
    ``order``; a micro-batch comes after all micro-batches before it. The claims of a micro-batch
    are reduced to one for each device, and the state is filtered against a broadcast of them
    while they are few, so that it is not shuffled.
    """

    def __init__(self, sink: Sink, state: str, every: int = 20, order: Sequence[str] = ("seq",)):
        self.sink, self.order = sink, order
        self.state = StateTable(state, "mid STRING, first_seq BIGINT", every)

    def rows(self, parsed: DataFrame, kept: DataFrame) -> DataFrame:
        """What to write for a parsed micro-batch, given the claims that it keeps."""
        return L.cleaned_rows(parsed, kept, materialize=False).drop("received_at")

    def run(self, stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return run_stream(stream, self.process, checkpoint, **trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Cached for this micro-batch only; a checkpoint for each one would leave ever more folders.
        batch = batch.persist()
        claims = L.first_claims(batch, self.order).persist()
        try:
            earlier = self.state.before(spark, batch_id).select("mid")
            if claims.count() <= L.BROADCAST_CLAIMS_LIMIT:
                earlier = earlier.join(F.broadcast(claims.select("mid")), "mid", "left_semi")
            kept = self.state.put(claims.join(earlier, "mid", "left_anti"), batch_id)
            self.sink.write(self.rows(L.parse_logs(batch), kept), batch_id)
        finally:
            claims.unpersist()
            batch.unpersist()


class VisitorRepairJob(LogCleaningJob):
    """New-visitor repair over a stream: ``seq, mid, is_new`` of every valid record."""

    def rows(self, parsed: DataFrame, kept: DataFrame) -> DataFrame:
        return L.repair_new_visitor(L.valid_records(parsed), kept, materialize=False).select("seq", "mid", "is_new")


ENVELOPES = {"after": C.envelope_after, "full": C.envelope_full}


@dataclass(frozen=True)
class CaptureJob:
    """One change-capture job: what to take, from where on, and in which form.

    ``databases`` and ``tables`` (``database.table``, or None for all) match exactly. ``start`` is
    ``initial`` (the opening snapshot, then the binlog), ``earliest`` (the whole binlog) or
    ``latest`` (the binlog from ``moment`` on, in UTC; by default from the first start). The
    moment is stored in ``folder``, beside the checkpoint, and so doesn't move when the job is
    started again. ``envelope`` is ``after`` or ``full``; ``topic`` names where envelopes go.
    """

    topic: str
    databases: Sequence[str]
    tables: Sequence[str] | None = None
    start: str = "initial"
    envelope: str = "full"
    moment: dt.datetime | None = None

    def __post_init__(self):
        if self.start not in ("initial", "earliest", "latest") or self.envelope not in ENVELOPES:
            raise ValueError(f"Unknown start mode or envelope: {self.start}, {self.envelope}")

    def wanted(self) -> Column:
        """Whether a message of the feed belongs to the databases and tables."""
        return C.topic_is_of(self.databases, self.tables)

    def envelopes(self, feed: DataFrame, start_at: Column | None = None) -> DataFrame:
        """``topic, seq, value`` for each change of ``feed`` that the job takes."""
        changes = C.normalize_changes(feed.where(self.wanted()))
        if self.start != "initial":
            changes = changes.where(F.col("snapshot") == C.BINLOG_MARKER)
        if start_at is not None:
            changes = changes.where(F.col("captured_at") >= start_at)
        return ENVELOPES[self.envelope](changes).select(F.lit(self.topic).alias("topic"), "seq", "value")

    def run(self, feed: DataFrame, sink: Sink, folder: str, **trigger) -> StreamingQuery:
        """Capture from a stream of the feed, going on where an earlier run ended."""
        spark, start_at = feed.sparkSession, None
        if self.start == "latest":
            first = F.current_timestamp() if self.moment is None else utc_moment(self.moment)
            kept = read_or_store(spark, f"{folder}/start_moment", lambda: spark.range(1).select(first.alias("start_at")))
            start_at = F.lit(kept.first()["start_at"])
        return run_stream(self.envelopes(feed, start_at), sink.write, f"{folder}/checkpoint", **trigger)


@dataclass(frozen=True)
class Route:
    """Where changes of one table go, and which columns of the new row go with them.

    ``operations`` None takes all. A ``dimension`` sink holds the table's current rows; others get
    a row for each change, captured from ``since`` (UTC) on.
    """

    table: str
    sink: str
    columns: Sequence[str]
    operations: Sequence[str] | None = None
    dimension: bool = False
    since: dt.datetime | None = None

    def column(self) -> Column:
        """The rule as data, which :class:`RoutingJob` holds against each change."""
        listed = [F.array(*map(F.lit, x)).cast("array<string>") for x in (self.operations or C.OPERATIONS.values(), self.columns)]
        since = F.lit(None).cast("timestamp") if self.since is None else utc_moment(self.since)
        return F.struct(F.lit(self.table).alias("table"), F.lit(self.sink).alias("sink"), listed[0].alias("operations"),
                        listed[1].alias("columns"), F.lit(self.dimension).alias("dimension"), since.alias("since"))


class RoutingJob:
    """Splits captured changes by a table of routes into fact topics and current dimension tables."""

    def __init__(self, routes: Sequence[Route], sink: Sink, dimensions: str, every: int = 10):
        self.routes, self.sink = routes, sink
        self.tables = CurrentTableJob(dimensions, {"sink": "STRING", "id": "BIGINT"}, {"row_json": "STRING"}, lambda rows: rows, every)

    def routed(self, feed: DataFrame) -> DataFrame:
        """``sink, dimension, seq, id, deleted, row_json`` for each change and route that fits it."""
        rules = F.array(*[route.column() for route in self.routes])
        changes = C.with_row_id(C.normalize_changes(feed.where(C.topic_is_of({r.table.split(".")[0] for r in self.routes}, {r.table for r in self.routes}))))
        table, operation, at = F.concat_ws(".", "database", "table_name"), F.col("operation"), F.col("captured_at")
        fitting = F.filter(rules, lambda r: (r["table"] == table) & F.array_contains(r["operations"], operation) & (r["since"].isNull() | (at >= r["since"])))
        found = changes.select("seq", "id", "operation", "after", F.explode(fitting).alias("rule"))
        members = F.coalesce(F.try_variant_get("after", "$", "map<string,variant>"), F.create_map().cast("map<string,variant>"))
        kept = F.map_filter(members, lambda k, v: F.array_contains("rule.columns", k) & ~F.is_variant_null(v))
        return found.select("rule.sink", "rule.dimension", "seq", "id", (F.col("operation") == "delete").alias("deleted"), F.to_json(kept).alias("row_json"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.routed(batch).persist()
        try:
            current = rows.where(F.col("dimension") & F.col("id").isNotNull())
            self.tables.process(current.select("sink", "id", F.col("seq").alias("last_seq"), "deleted", "row_json"), batch_id)
            self.sink.write(rows.where(~F.col("dimension")).select(F.col("sink").alias("topic"), "seq", F.col("row_json").alias("value")), batch_id)
        finally:
            rows.unpersist()


class FirstSeenJob:
    """Writes the first row of each key over a whole stream, once.

    ``to_rows`` turns a micro-batch into rows with ``keys`` (name to type), ``seq`` and anything
    else. A key belongs to the micro-batch that brings it first, and there to the lowest ``seq``.
    The rows are reduced to one for each key before the shuffle, so a frequent key is cheap.
    """

    def __init__(self, sink: Sink, state: str, keys: dict[str, str], to_rows: Callable[[DataFrame], DataFrame], every: int = 20):
        self.sink, self.keys, self.to_rows = sink, list(keys), to_rows
        self.state = StateTable(state, ", ".join(f"{name} {kind}" for name, kind in keys.items()), every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.to_rows(batch)
        others = [c for c in rows.columns if c not in self.keys]
        first = rows.groupBy(*self.keys).agg(F.min_by(F.struct(*others), "seq").alias("row"))
        seen = self.state.before(batch.sparkSession, batch_id)
        new = first.join(seen, self.keys, "left_anti").select(*self.keys, "row.*").persist()
        try:
            self.state.put(new.select(*self.keys), batch_id)
            self.sink.write(new, batch_id)
        finally:
            new.unpersist()


class BounceJob:
    """Finds visits that end on their first page: no page view follows within ``V.IDLE``.

    An entry page is decided once the newest arrival is more than ``V.IDLE`` and ``delay`` later.
    ``delay`` is how far the partitions of the topic may lag behind each other. Only the views of
    that last stretch are kept between micro-batches. ``settle`` decides up to the newest arrival
    itself, when a feed has ended or has been delivered in full. Its rows count as those of the
    next micro-batch, which replaces them by its own.
    """

    def __init__(self, sink: Sink, state: str, delay: dt.timedelta = dt.timedelta(minutes=10)):
        self.sink, self.delay = sink, delay
        # Each micro-batch leaves its whole state, so the one before it is all that is read.
        self.open, self.newest = f"{state}/open", f"{state}/newest"

    def _left(self, spark: SparkSession, batch_id: int) -> tuple[list[DataFrame], int | None]:
        """Open spans and the newest arrival (epoch microseconds) after micro-batch ``batch_id``."""
        if batch_id < 0:
            return [], None
        slot = batch_id % 2
        return [spark.read.parquet(f"{self.open}-{slot}")], spark.read.parquet(f"{self.newest}-{slot}").first()["newest"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, slot = batch.sparkSession, batch_id % 2
        batch = batch.persist()
        left, before = self._left(spark, batch_id - 1)
        found = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        newest = max((x for x in (found, before) if x is not None), default=None)
        spans = reduce(DataFrame.unionByName, left, V.view_spans(V.page_views(L.parse_logs(batch))))
        spans = V.merged_spans(spans).persist()
        try:
            horizon = F.timestamp_micros(F.lit(newest).cast("bigint")) - F.lit(self.delay)
            self.sink.write(V.bounces(spans, horizon), batch_id)
            spans.where(~V.decided(horizon)).write.mode("overwrite").parquet(f"{self.open}-{slot}")
            mark = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(newest).cast("bigint").alias("newest"))
            mark.write.mode("overwrite").parquet(f"{self.newest}-{slot}")
        finally:
            spans.unpersist()
            batch.unpersist()

    def settle(self, spark: SparkSession) -> None:
        """Decide what is still open, taking the feed as complete up to its newest arrival."""
        last = spark.read.parquet(f"{self.newest}-*").agg(F.max("batch_id")).first()[0]
        (spans,), newest = self._left(spark, last)
        self.sink.write(V.bounces(spans, F.timestamp_micros(F.lit(newest).cast("bigint"))), last + 1)


class CurrentTableJob:
    """Keep current copies of keyed tables from a change stream, merge-on-read.

    ``to_rows`` turns a micro-batch of raw change messages into merge rows with ``keys``,
    ``last_seq``, ``deleted`` and the payload (names to types). Each micro-batch stores only its
    latest row per key (deletes kept as tombstones), so it costs in proportion to its own size;
    they are folded every ``every`` micro-batches. Readers merge what is there: per key the
    highest ``last_seq`` wins, and tombstones keep a deleted row from coming back.
    """

    def __init__(self, target: str, keys: dict[str, str], payload: dict[str, str], to_rows: Callable[[DataFrame], DataFrame],
                 every: int = 10):
        self.target, self.keys, self.payload, self.to_rows = target, list(keys), list(payload), to_rows
        columns = {**keys, "last_seq": "BIGINT", "deleted": "BOOLEAN", **payload}
        self.schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
        self.state = StateTable(target, self.schema, every, self.merge)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Latest row per key; ``max_by`` is combined map-side, so hot keys are cheap."""
        return C.merge_latest(rows, self.keys, self.payload)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.state.put(self.merge(self.to_rows(batch)), batch_id)

    def read_current(self, spark: SparkSession) -> DataFrame:
        """Present rows. Folders that a fold has made obsolete change nothing, as older rows lose."""
        return self.merge(spark.read.schema(self.schema).parquet(f"{self.target}/*")).where(~F.col("deleted"))
