"""App-log cleaning: parse, reject, repair the new-visitor flag, route and split.

Input is any DataFrame with ``seq`` (a unique, sortable arrival position) and ``value``
(the raw line); other columns such as ``received_at`` ride along. Every function is a
narrow DataFrame transformation except :func:`repair_new_visitor`, which needs one
aggregation and one join, and so works for batch and, per micro-batch, for streams.

Rules
-----
* A line is valid when it is one JSON object (single quotes allowed) whose ``common`` is
  an object with a string ``mid`` (empty allowed) and whose ``displays`` is absent, null
  or an array. Otherwise it is a reject with reason ``empty`` (blank line), ``malformed``
  (not an object, or ``displays`` not an array) or ``missing_key``.
* Repair: per ``mid`` in ``seq`` order, the first valid record whose ``common.is_new`` is
  ``"1"`` or ``1`` keeps ``"1"``; later claims become ``"0"``; other values pass.
* Route: ``start`` if the text of ``start`` is non-empty (``{}`` counts), else ``display``
  if ``displays`` has elements (null elements count), else ``page``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json import (
    PERMISSIVE,
    allow_repeated_keys,
    object_member_text,
    variant_array,
    variant_is_missing,
    variant_text,
)
from rivulet.workspace import checkpoint_root

# Known members of an app-log record. Those whose JSON type or members matter are VARIANT; the
# others are read as STRING, which yields a string as itself and any other value as its JSON text.
LOG_SCHEMA = (
    "common VARIANT, start VARIANT, displays VARIANT, page VARIANT, actions VARIANT, "
    "ts STRING"
)

# Names of the detail topics and the reject topic.
START_TOPIC = "dwd_start_log"
DISPLAY_TOPIC = "dwd_display_log"
PAGE_TOPIC = "dwd_page_log"
REJECT_TOPIC = "mistake_log"
ROUTE_TOPICS = {"start": START_TOPIC, "display": DISPLAY_TOPIC, "page": PAGE_TOPIC}

_BLANK = r"(?U)^\s*$"


# The members that decide validity and the device's claim; enough for the claim pass.
CLAIM_SCHEMA = "common VARIANT, displays VARIANT"


def _typed(schema: str) -> str:
    """The fields of a table schema as those of a STRUCT type."""
    return ", ".join(field.replace(" ", ": ", 1) for field in schema.split(", "))


def _parse(raw: DataFrame, schema: str) -> DataFrame:
    allow_repeated_keys(raw.sparkSession)
    # Read as the first of two elements, the line must be one whole value: text or another
    # value after the object breaks the array or its length. The second element depends on the
    # line, so that no line can close the array by itself.
    mark = F.xxhash64("value").cast("string")
    pair = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(',{"_end":"'), mark, F.lit('"}]')),
                       f"ARRAY<STRUCT<{_typed(schema)}, _end: STRING>>", PERMISSIVE)
    # The parse sits in a one-element explode. Everything above it, filters included, then reads
    # the parsed record instead of parsing the line again.
    parsed = raw.select("*", F.explode(F.array(pair)).alias("_pair"))
    whole = (F.size("_pair") == 2) & (F.get("_pair", F.lit(1))["_end"] == mark)
    parsed = parsed.withColumn("_rec", F.when(whole, F.get("_pair", F.lit(0)))).drop("_pair")
    r = F.col("_rec")
    common = r["common"]
    mid_v = F.try_variant_get(common, "$.mid", "variant")
    displays = variant_array(r["displays"])

    blank = F.col("value").isNull() | F.col("value").rlike(_BLANK)
    not_object = r.isNull()
    bad_displays = ~variant_is_missing(r["displays"]) & displays.isNull()
    key_ok = F.coalesce(F.schema_of_variant(mid_v) == F.lit("STRING"), F.lit(False))
    reason = (
        F.when(blank, F.lit("empty"))
        .when(not_object | bad_displays, F.lit("malformed"))
        .when(~key_ok, F.lit("missing_key"))
    )
    n_displays = F.when(displays.isNull(), F.lit(0)).otherwise(F.size(displays))
    is_new_in = variant_text(F.try_variant_get(common, "$.is_new", "variant"))
    out = parsed.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(common, "$.mid", "string")).alias("mid"),
        F.when(reason.isNull(), is_new_in).alias("is_new_in"),
        common.alias("common"),
        displays.alias("displays"),
        n_displays.cast("int").alias("n_displays"),
    )
    claim = F.col("reason").isNull() & F.coalesce(F.col("is_new_in") == F.lit("1"), F.lit(False))
    return out.withColumn("claim", claim)


def parse_logs(raw: DataFrame) -> DataFrame:
    """Parse every raw line and classify it; one row per input row.

    Adds ``reason`` (NULL for valid records), ``mid`` and ``is_new_in`` (text of
    ``common.is_new``; both NULL on rejects), ``claim`` (the record claims a first visit),
    the member texts ``start``, ``page``, ``actions``, ``ts``, the variants ``common``,
    ``start_v``, ``page_v`` and ``actions_v``, ``displays`` (ARRAY<VARIANT>), ``n_displays`` and ``route``
    (NULL for rejects). Raw columns are kept, including ``value``.
    """
    rec = F.col("_rec")
    out = _parse(raw, LOG_SCHEMA).select(
        "*",
        *[variant_text(rec[name]).alias(name) for name in ("start", "page", "actions")],
        *[rec[name].alias(f"{name}_v") for name in ("start", "page", "actions")],
        rec["ts"].alias("ts"),
    ).drop("_rec")
    route = (
        F.when(F.col("reason").isNotNull(), F.lit(None).cast("string"))
        .when(F.coalesce(F.length("start"), F.lit(0)) > 0, F.lit("start"))
        .when(F.col("n_displays") > 0, F.lit("display"))
        .otherwise(F.lit("page"))
    )
    return out.withColumn("route", route)


def first_claims(raw: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Each device's first new-visitor claim straight from raw lines: ``mid, first_seq``.

    Reads only the members that decide validity and the claim, so this pass skips
    copying the launch, page and action payloads.
    """
    return claim_winners(_parse(raw, CLAIM_SCHEMA), order)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Records that passed validation."""
    return parsed.where(F.col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines, verbatim, with their reason: ``seq, value, reason`` plus raw columns."""
    return parsed.where(F.col("reason").isNotNull())


def claim_winners(valid: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Each device's first new-visitor claim by the columns ``order``, whose last is seq: ``mid, first_seq``.

    A grouped ``min`` is combined map-side, so a device holding a large share of all rows
    costs one partial row per input partition, not a hot task.
    """
    if len(order) == 1:
        first = F.min(F.when(F.col("claim"), F.col("seq"))).alias("first_seq")
    else:
        first = F.min(F.when(F.col("claim"), F.struct(*order)))["seq"].alias("first_seq")
    return valid.groupBy("mid").agg(first).where(F.col("first_seq").isNotNull())


# Most kept claims joined back by broadcasting them: a (seq, flag) pair is about 16 bytes,
# so the broadcast stays near 32 MB. Beyond it only claim records are shuffled.
BROADCAST_CLAIMS_LIMIT = 2_000_000


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def repair_new_visitor(
    valid: DataFrame,
    winners: DataFrame | None = None,
    broadcast_limit: int = BROADCAST_CLAIMS_LIMIT,
    materialize: bool = True,
) -> DataFrame:
    """Add ``is_new`` (repaired flag text) and ``repaired`` (flag changed from 1 to 0).

    A claim keeps "1" when its ``seq`` is its device's first claim. The kept claims are
    materialized once and counted: up to ``broadcast_limit`` they are broadcast, so no
    record moves. Past it, only records that claim are shuffled, on ``seq`` (unique and
    evenly spread, unlike the device id); all other records bypass the join. ``winners``
    (with ``first_seq``) may be given when claims were decided elsewhere, for example
    against streaming state; pass ``materialize=False`` when they are already stored.
    """
    if winners is None:
        winners = claim_winners(valid)
    keep = winners.select(F.col("first_seq").alias("seq"), F.lit(True).alias("_kept"))
    if materialize:
        keep = materialized(keep)
    if keep.count() <= broadcast_limit:
        joined = valid.join(F.broadcast(keep), "seq", "left")
    else:
        claims = valid.where(F.col("claim")).join(keep, "seq", "left")
        others = valid.where(~F.col("claim")).withColumn("_kept", F.lit(None).cast("boolean"))
        joined = claims.unionByName(others)
    won = F.coalesce(F.col("_kept"), F.lit(False))
    is_new = F.when(F.col("claim") & ~won, F.lit("0")).otherwise(F.col("is_new_in"))
    return joined.withColumn("is_new", is_new).withColumn("repaired", F.col("claim") & ~won).drop("_kept")


def without_repair(valid: DataFrame) -> DataFrame:
    """Valid records shaped like repaired ones, flags as sent, for work that ignores them."""
    return valid.withColumn("is_new", F.col("is_new_in")).withColumn("repaired", F.lit(False))


def _patched_common(common: Column, flag: Column) -> Column:
    """``common`` with ``is_new`` replaced by ``flag`` (a string)."""
    as_map = F.try_variant_get(common, "$", "map<string,variant>")
    patched = F.transform_values(
        as_map, lambda k, v: F.when(k == F.lit("is_new"), flag.cast("variant")).otherwise(v)
    )
    return F.to_variant_object(patched)


def whole_record_json(repaired: DataFrame) -> Column:
    """The whole record as JSON text, every member kept, with the repaired flag.

    A line whose flag is unchanged and that has no single quote is already strict JSON
    and is kept as sent. Otherwise it is re-read as a map of variants, so unknown members
    survive with their JSON types, patched, and written as strict JSON.
    """
    as_map = F.try_variant_get(F.from_json(F.col("value"), "VARIANT", PERMISSIVE), "$", "map<string,variant>")
    patched = F.transform_values(
        as_map,
        lambda k, v: F.when(F.col("repaired") & (k == F.lit("common")), _patched_common(v, F.col("is_new"))).otherwise(
            v
        ),
    )
    as_sent = ~F.col("repaired") & (F.instr(F.col("value"), "'") == 0)
    return F.when(as_sent, F.col("value")).otherwise(F.to_json(patched))


def _json_string(text: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    return F.to_json(text.cast("variant"))


def _member(name: str, json_text: Column) -> Column:
    """``,"name":<json>`` or an empty string when the member is missing."""
    return F.coalesce(F.concat(F.lit(f',"{name}":'), json_text), F.lit(""))


def display_parent_json() -> dict[str, Column]:
    """Per-record JSON pieces shared by all impression rows of a display record.

    ``common`` (with the repaired flag) and the ``actions``, ``page`` and ``ts`` texts are
    serialized once per record rather than once per element.
    """
    repaired = F.col("repaired")
    common = F.when(repaired, _patched_common(F.col("common"), F.col("is_new"))).otherwise(F.col("common"))
    return {
        "_common_json": F.to_json(common),
        "_members_json": F.concat(
            _member("actions", _json_string(F.col("actions"))),
            _member("page", _json_string(F.col("page"))),
            _member("ts", _json_string(F.col("ts"))),
        ),
    }


def display_value(element: Column) -> Column:
    """``{common, actions, page, ts, displays}`` for one element, from the parent pieces."""
    element_json = F.when(variant_is_missing(element), F.lit(None).cast("string")).otherwise(F.to_json(element))
    return F.concat(
        F.lit('{"common":'), F.col("_common_json"), F.col("_members_json"), _member("displays", element_json), F.lit("}")
    )


def start_rows(repaired: DataFrame) -> DataFrame:
    """Launch records, each with ``value``: the whole record with the repaired flag."""
    return _whole_rows(repaired, "start")


def page_rows(repaired: DataFrame) -> DataFrame:
    """Page records, whole, with ``page_id``: ``seq, mid, is_new, page_id, value``."""
    rows = _whole_rows(repaired, "page")
    return rows.withColumn("page_id", object_member_text(F.col("page_v"), "page_id"))


def _whole_rows(repaired: DataFrame, route: str) -> DataFrame:
    rows = repaired.where(F.col("route") == F.lit(route))
    return rows.withColumn("value", whole_record_json(rows))


def display_rows(repaired: DataFrame) -> DataFrame:
    """One row per ``displays`` element of display records, in array order.

    Adds ``pos`` (1-based), ``element_v`` (the element variant, NULL for a JSON null),
    ``element`` (its JSON text) and ``value``: ``{common, actions, page, ts, displays}``
    where ``actions``, ``page`` and ``ts`` are JSON strings holding the members' text
    and ``displays`` is the single element. Repeats and null elements are kept.
    """
    rows = repaired.where(F.col("route") == F.lit("display")).withColumns(display_parent_json())
    exploded = rows.select("*", F.posexplode("displays").alias("_pos", "_elem")).drop("displays")
    elem = F.col("_elem")
    elem = F.when(variant_is_missing(elem), F.lit(None).cast("variant")).otherwise(elem)
    exploded = exploded.withColumn("element_v", elem).withColumn("pos", (F.col("_pos") + 1).cast("int"))
    return (
        exploded.withColumn("element", F.to_json(F.col("element_v")))
        .withColumn("value", display_value(F.col("element_v")))
        .drop("_pos", "_elem", "_common_json", "_members_json")
    )


def cleaned_rows(parsed: DataFrame, winners: DataFrame | None = None, materialize: bool = True) -> DataFrame:
    """All outputs of the log cleaning as one DataFrame with a ``topic`` column.

    Columns: ``topic, seq, pos, mid, is_new, reason, value`` plus ``received_at`` when
    the input has it. ``pos`` is the 1-based element index on display rows, else 0.
    Rejects keep their line verbatim. Each parsed row yields an array of output rows
    that is inlined, so one scan of the input feeds all four outputs without a union.
    """
    extra = ["received_at"] if "received_at" in parsed.columns else []
    if winners is None:
        winners = claim_winners(parsed)
    rep = repair_new_visitor(parsed, winners, materialize=materialize)
    is_display = F.col("route") == F.lit("display")
    rep = rep.withColumns({k: F.when(is_display, v) for k, v in display_parent_json().items()})

    per_element = F.transform(
        F.col("displays"),
        lambda e, i: F.struct(
            F.lit(DISPLAY_TOPIC).alias("topic"), (i + 1).cast("int").alias("pos"), display_value(e).alias("value")
        ),
    )
    topic = (
        F.when(F.col("reason").isNotNull(), F.lit(REJECT_TOPIC))
        .when(F.col("route") == F.lit("start"), F.lit(START_TOPIC))
        .otherwise(F.lit(PAGE_TOPIC))
    )
    single = F.array(
        F.struct(
            topic.alias("topic"),
            F.lit(0).alias("pos"),
            F.when(F.col("reason").isNotNull(), F.col("value")).otherwise(whole_record_json(rep)).alias("value"),
        )
    )
    outputs = F.when(F.col("route") == F.lit("display"), per_element).otherwise(single)
    rows = rep.select("seq", "mid", "is_new", "reason", *extra, F.inline(outputs))
    return rows.select("topic", "seq", "pos", "mid", "is_new", "reason", "value", *extra)


# Most digests of repeated texts that are broadcast: about 16 bytes each, so near 64 MB.
BROADCAST_DIGESTS_LIMIT = 4_000_000


def count_texts(rows: DataFrame, broadcast_limit: int = BROADCAST_DIGESTS_LIMIT) -> DataFrame:
    """How many of ``rows`` have each topic and value text: ``topic, value, count``.

    Most texts occur once. Their digests tell, so they are passed on as they are, and no task has to
    hold or move them. Only texts whose digest occurs again are grouped, by the texts themselves, so two
    texts that share a digest are still counted apart. ``rows`` is read more than once: it should be stored.
    """
    rows = rows.select("topic", "value", F.xxhash64("topic", "value").alias("_digest"))
    again = rows.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_digest")
    again = materialized(again)
    if again.count() <= broadcast_limit:
        again = F.broadcast(again)
    once = rows.join(again, "_digest", "left_anti").select("topic", "value", F.lit(1).cast("bigint").alias("count"))
    repeated = rows.join(again, "_digest", "left_semi").groupBy("topic", "value").agg(F.count(F.lit(1)).alias("count"))
    return once.unionByName(repeated)
