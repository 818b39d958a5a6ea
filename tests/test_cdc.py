"""Change capture: edge-case messages, and every change job against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import brute_force as B
import pytest
from pyspark.sql import functions as F

from rivulet.operators import cdc as C
from rivulet.plans import cdc as P

# Made-up change messages for the test, in the layout of a captured binlog.
A = {"id": "k-17", "cate_title": "garden tools", "cate_subtitle": "for small plots"}
B_ROW = {"id": "2", "cate_title": "x", "create_time": 1650703844000, "creator_name": None}
C_ROW = dict(B_ROW, cate_title="y")


def _msg(op, before, after, snapshot="false"):
    return json.dumps({"before": before, "after": after, "op": op, "source": {"snapshot": snapshot}})


EDGE_MESSAGES = [
    (1, "srv.test.cate_info", None, _msg("c", None, A, "true")),
    (2, "srv.test.cate_info", None, _msg("c", None, B_ROW)),
    (3, "srv.test.cate_info", None, _msg("u", B_ROW, C_ROW)),
    (4, "srv.test.cate_info", None, _msg("d", A, None)),
    (5, "srv.test.cate_info", None, _msg("r", None, C_ROW)),
    (6, "s.test.other", None, _msg("c", None, {"n": 1})),
    (7, "s.other.cate_info", None, _msg("c", None, A)),
    (8, "short", None, _msg("c", None, A)),
    (9, "srv.test.cate_info", None, _msg("x", None, A)),
    (10, "srv.test.cate_info", None, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    t0 = dt.datetime(2024, 6, 1)
    rows = [(s, t, k, v, t0) for s, t, k, v in EDGE_MESSAGES]
    return spark.createDataFrame(rows, "seq BIGINT, topic STRING, msg_key STRING, value STRING, captured_at TIMESTAMP")


def test_edge_rejects_and_envelopes(edge):
    rejects = {r.seq: r.reason for r in C.change_rejects(edge).collect()}
    assert rejects == {8: "short_topic", 9: "unknown_op"}
    changes = C.normalize_changes(edge)
    full = {r.seq: json.loads(r.value) for r in C.envelope_full(changes).collect()}
    assert set(full) == {1, 2, 3, 4, 5, 6, 7}
    assert full[3] == {
        "dataBases": "test", "tableName": "cate_info", "operation": "update",
        "beforeData": {"id": "2", "cate_title": "x", "create_time": 1650703844000},
        "value": {"id": "2", "cate_title": "y", "create_time": 1650703844000},
    }
    assert full[4]["value"] == {} and full[1]["beforeData"] == {}
    after = {r.seq: json.loads(r.value) for r in C.envelope_after(changes).collect()}
    assert after[4] == {"dataBases": "test", "tableName": "cate_info", "operation": "DELETE", "value": {}}
    assert "beforeData" not in after[1]
    kept = {r.seq for r in C.filter_changes(changes, ["test"], ["test.cate_info"]).collect()}
    assert kept == {1, 2, 3, 4, 5}


def test_edge_typed_bag_and_keyed(edge):
    cate = C.only_table(C.normalize_changes(edge), "test", "cate_info")
    typed = {(r.seq, r.side): r for r in C.typed_images(cate, P.CATE_INFO).collect()}
    assert typed[(2, "after")].create_time == dt.datetime(2022, 4, 23, 8, 50, 44)
    assert typed[(2, "after")].creator_name is None
    retract = sorted((r.seq, r.is_add, r.id, r.cate_title) for r in C.retract_stream(cate, P.CATE_INFO).collect())
    assert retract == [
        (1, True, "k-17", "garden tools"), (2, True, "2", "x"), (3, False, "2", "x"), (3, True, "2", "y"),
        (4, False, "k-17", "garden tools"), (5, True, "2", "y"),
    ]
    bag = C.bag_table(C.retract_stream(cate, P.CATE_INFO), list(P.CATE_INFO)).collect()
    assert [(r.id, r.cate_title, r.copies) for r in bag] == [("2", "y", 2)]
    keyed = C.current_table(
        C.with_row_id(cate, "string").select("seq", "id", "operation", C.image_member(F.col("after"), "cate_title", "string").alias("t")),
        ["id"], ["t"],
    ).collect()
    assert [(r.id, r.t) for r in keyed] == [("2", "y")]


def _feed_rows(spark, root):
    df = P.feed(spark, root).select("seq", "topic", "msg_key", "value", F.unix_micros("captured_at").alias("us"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [(r.seq, r.topic, r.msg_key, r.value, epoch + dt.timedelta(microseconds=r.us)) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    rows = _feed_rows(spark, root)
    changes, rejects = B.normalize(rows)
    return root, rows, changes, rejects


def _parsed(text):
    return None if text is None else json.loads(text)


def test_normalize_and_rejects(spark, case):
    root, _, changes, rejects = case
    got = {r.seq: r for r in P.cdc_normalize(spark, root).collect()}
    assert set(got) == {c["seq"] for c in changes}
    for c in changes:
        r = got[c["seq"]]
        assert (r.database, r.table_name, r.operation) == (c["database"], c["table_name"], c["operation"])
        assert _parsed(r.before_json) == B.image_without_nulls(c["before"])
        assert _parsed(r.after_json) == B.image_without_nulls(c["after"])
    assert sorted(tuple(r) for r in P.cdc_rejects(spark, root).collect()) == sorted(rejects)


def test_envelopes(spark, case):
    root, _, changes, _ = case
    full = {r.seq: json.loads(r.value) for r in P.cdc_envelope_full(spark, root).collect()}
    after = {r.seq: json.loads(r.value) for r in P.cdc_envelope_after(spark, root).collect()}
    for c in changes:
        assert full[c["seq"]] == {
            "dataBases": c["database"], "tableName": c["table_name"], "operation": c["operation"],
            "beforeData": B.image_without_nulls(c["before"]) or {}, "value": B.image_without_nulls(c["after"]) or {},
        }
        assert after[c["seq"]] == {
            "dataBases": c["database"], "tableName": c["table_name"], "operation": c["operation"].upper(),
            "value": B.image_without_nulls(c["after"]) or {},
        }


def test_start_modes(spark, case):
    root, _, changes, _ = case
    moment = dt.datetime(2024, 6, 8, tzinfo=dt.timezone.utc)
    earliest = {r.seq for r in P.cdc_start_earliest(spark, root).collect()}
    assert earliest == {c["seq"] for c in changes if c["snapshot"] == "false"}
    latest = {r.seq for r in P.cdc_start_latest(spark, root).collect()}
    assert latest == {c["seq"] for c in changes if c["snapshot"] == "false" and c["captured_at"] >= moment}
    initial = Counter(r.seq for r in P.cdc_start_initial(spark, root).collect())
    assert max(initial.values()) == 1
    snapshot = {c["seq"] for c in changes if c["snapshot"] in ("true", "last")}
    assert snapshot <= set(initial) and earliest <= set(initial) | snapshot


def _cate(changes):
    return [c for c in changes if c["database"] == "test" and c["table_name"] == "cate_info"]


def test_typed_retract_and_bag(spark, case):
    root, _, changes, _ = case
    cate = _cate(changes)
    typed = P.cdc_typed_table(spark, root).collect()
    assert len(typed) == sum(isinstance(c["before"], dict) + isinstance(c["after"], dict) for c in cate)
    orders = [c for c in changes if c["database"] == "shop" and c["table_name"] == "order_info"]
    pairs = Counter((r.seq, r.is_add, r.id) for r in P.cdc_retract_stream(spark, root).collect())
    exp = Counter()
    for c in orders:
        if c["operation"] in ("update", "delete") and isinstance(c["before"], dict):
            exp[(c["seq"], False, c["before"].get("id"))] += 1
        if c["operation"] in ("create", "read", "update") and isinstance(c["after"], dict):
            exp[(c["seq"], True, c["after"].get("id"))] += 1
    assert pairs == exp
    cols = list(P.CATE_INFO)
    got = {}
    for r in P.cdc_table_query_bag(spark, root).collect():
        ms = None if r.create_time is None else int((r.create_time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        got[(r.id, r.cate_title, r.cate_subtitle, ms, r.creator_name)] = r.copies

    def cut(row):
        ms = row[3]
        return (*row[:3], None if ms is None else ms - ms % 1000, row[4])

    exp = Counter()
    for k, w in B.bag(cate, cols).items():
        exp[cut(k)] += w
    assert got == dict(exp)
    sql = {(r.seq, r.is_add) for r in P.changing_table_sql_job(spark, root).collect()}
    assert sql == {(r.seq, r.is_add) for r in P.cate_info_retractions(spark, root).collect()}


def _current(changes, database, table, until=None):
    rows = [
        c for c in changes
        if c["database"] == database and c["table_name"] == table and (until is None or c["captured_at"] <= until)
    ]

    def key(c):
        image = c["before"] if c["operation"] == "delete" else c["after"]
        return image.get("id") if isinstance(image, dict) else None

    return {k: c for k, c in B.latest_by_key(rows, key).items() if c["operation"] != "delete"}


def test_current_tables(spark, case):
    root, _, changes, _ = case
    cur = _current(changes, "shop", "order_info")
    got = {r.id: r for r in P.cdc_table_query_keyed(spark, root).collect()}
    assert set(got) == set(cur)
    for k, c in cur.items():
        assert got[k].last_seq == c["seq"]
        assert got[k].order_status == B.text_of(c["after"].get("order_status"))
        amount = c["after"].get("total_amount")
        assert got[k].total_amount == (None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01")))
    statuses = Counter(B.text_of(c["after"].get("order_status")) for c in cur.values())
    assert {r.order_status: r.orders for r in P.cdc_grouped_count_changelog(spark, root).collect()} == dict(statuses)
    moment = dt.datetime(2024, 6, 8, tzinfo=dt.timezone.utc)
    users = _current(changes, "shop", "user_info", until=moment)
    got = {r.id: (r.nick_name, r.user_level, r.last_seq) for r in P.cdc_point_in_time_table(spark, root).collect()}
    assert got == {
        k: (B.text_of(c["after"].get("nick_name")), B.text_of(c["after"].get("user_level")), c["seq"])
        for k, c in users.items()
    }


def test_incremental_merge_equals_full_merge(spark, case):
    root, _, changes, _ = case
    cur = _current(changes, "shop", "order_detail")
    got = {r.id: r for r in P.cdc_incremental_merge(spark, root).collect()}
    assert set(got) == set(cur)
    for k, c in cur.items():
        assert got[k].order_id == c["after"].get("order_id")
        assert got[k].sku_num == c["after"].get("sku_num")


def test_latest_per_key_and_audits(spark, case):
    root, _, changes, _ = case
    keyed = [c for c in changes if c["msg_key"] is not None]
    best = B.latest_by_key(keyed, lambda c: (c["database"], c["table_name"], c["msg_key"]))
    got = {(r.database, r.table_name, r.msg_key): (r.operation, r.last_seq) for r in P.cdc_latest_change_per_key(spark, root).collect()}
    assert got == {k: (c["operation"], c["seq"]) for k, c in best.items()}
    deletes = {r.seq: _parsed(r.before_json) for r in P.cdc_delete_audit(spark, root).collect()}
    assert deletes == {c["seq"]: B.image_without_nulls(c["before"]) for c in changes if c["operation"] == "delete"}
    counts = Counter()
    for c in changes:
        hour = c["captured_at"].replace(minute=0, second=0, microsecond=0)
        counts[(int(hour.timestamp()), c["database"], c["table_name"], c["operation"])] += 1
    got = {
        (r.h, r.database, r.table_name, r.operation): r.changes
        for r in P.cdc_change_counts_by_hour(spark, root).select("*", F.unix_seconds("hour").alias("h")).collect()
    }
    assert got == dict(counts)


def test_redelivery(spark, case):
    root, rows, changes, _ = case
    first = {}
    for seq, topic, key, value, _ in sorted(rows):
        if value is not None:
            first.setdefault((topic, key, value), seq)
    exp = sorted(
        (seq, first[(t, k, v)], t) for seq, t, k, v, _ in rows if v is not None and seq != first[(t, k, v)]
    )
    assert sorted(tuple(r) for r in P.cdc_redelivery_duplicates(spark, root).collect()) == exp
    kept = {r.seq for r in P.cdc_redelivery_dedup(spark, root).collect()}
    assert kept == {c["seq"] for c in changes if first[(c["topic"], c["msg_key"], c["value"])] == c["seq"]}


def test_price_history_and_transitions(spark, case):
    root, _, changes, _ = case
    sku = [c for c in changes if c["database"] == "shop" and c["table_name"] == "sku_info" and c["operation"] == "update"]
    moved = {c["seq"] for c in sku if B.text_of(c["before"].get("price")) != B.text_of(c["after"].get("price"))}
    assert {r.seq for r in P.sku_price_history(spark, root).collect()} == moved
    orders = [c for c in changes if c["database"] == "shop" and c["table_name"] == "order_info" and c["operation"] == "update"]
    exp = Counter()
    for c in orders:
        a, b = B.text_of(c["before"].get("order_status")), B.text_of(c["after"].get("order_status"))
        if a != b:
            exp[(a, b)] += 1
    assert {(r.from_status, r.to_status): r.changes for r in P.order_status_transitions(spark, root).collect()} == dict(exp)


def test_fanout_and_inventory(spark, case):
    root, _, changes, _ = case
    exp = Counter()
    dels = Counter()
    for c in changes:
        exp[(c["database"], c["table_name"])] += 1
        dels[(c["database"], c["table_name"])] += c["operation"] == "delete"
    got = {(r.database, r.table_name): (r.changes, r.deletes) for r in P.cdc_table_fanout_write(spark, root).collect()}
    assert got == {k: (n, dels[k]) for k, n in exp.items()}
    snap = Counter((c["database"], c["table_name"]) for c in changes if c["snapshot"] in ("true", "last"))
    got = {(r.database, r.table_name): r.rows for r in P.cdc_snapshot_inventory(spark, root).collect()}
    assert got == dict(snap)


def test_initial_start_reuses_its_handover(spark, small, tmp_path):
    path = str(tmp_path / "handover")
    first = {r.seq for r in C.start_initial(P.changes(spark, small), path).collect()}
    stored = spark.read.parquet(path).collect()
    # A restart over a feed whose snapshot rows are gone keeps the stored position.
    later = P.changes(spark, small).where(~F.col("snapshot").isin(*C.SNAPSHOT_MARKERS))
    again = {r.seq for r in C.start_initial(later, path).collect()}
    assert spark.read.parquet(path).collect() == stored
    snapshot = {r.seq for r in P.changes(spark, small).where(F.col("snapshot").isin(*C.SNAPSHOT_MARKERS)).collect()}
    assert again == first - snapshot


def test_initial_start_takes_one_snapshot(spark, tmp_path):
    # A made-up feed: a snapshot, a change, a second snapshot and another change.
    rows = [(1, "true"), (2, "last"), (3, "false"), (4, "true"), (5, "last"), (6, "false")]
    feed = spark.createDataFrame([("srv", *r) for r in rows], "server STRING, seq BIGINT, snapshot STRING")
    path = str(tmp_path / "handover")
    assert sorted(r.seq for r in C.start_initial(feed, path).collect()) == [1, 2, 3, 6]
    assert sorted(r.seq for r in C.start_initial(feed, path).collect()) == [3, 6]


def test_envelope_path_does_not_shuffle_by_key(spark, small):
    for df in (P.cdc_envelope_full(spark, small), P.cdc_envelope_after(spark, small), P.cdc_filter(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_start_from_an_external_snapshot(spark, edge):
    # A made-up two-row table snapshot, as a JDBC read would return it.
    snap = spark.createDataFrame([("k-17", "garden tools"), ("2", None)], "id STRING, cate_title STRING")
    rows = C.snapshot_changes(snap, "srv", "test", "cate_info", seq=1)
    started = C.start_from_snapshot(rows, C.normalize_changes(edge), cut=3)
    got = sorted((r.seq, r.operation) for r in started.collect())
    assert got == [(1, "read"), (1, "read"), (4, "delete"), (5, "read"), (6, "create"), (7, "create")]
    images = {json.loads(r.value)["value"]["id"] for r in C.envelope_full(rows).collect()}
    assert images == {"k-17", "2"}
    typed = {(r.id, r.cate_title) for r in C.typed_images(rows, P.CATE_INFO).collect()}
    assert typed == {("k-17", "garden tools"), ("2", None)}


def test_table_query_repeats_rows_by_weight(spark, small):
    bag = {tuple(r[:5]): r.copies for r in P.cdc_table_query_bag(spark, small).collect()}
    rows = Counter(tuple(r) for r in P.cdc_table_query(spark, small).collect())
    assert rows == Counter(bag)


def test_expand_bag_in_chunks(spark):
    bag = spark.createDataFrame([("a", 7), ("b", 1), ("c", 10)], "k STRING, copies BIGINT")
    got = Counter(r.k for r in C.expand_bag(bag, chunk=3).collect())
    assert got == {"a": 7, "b": 1, "c": 10}


def test_table_filter_runs_before_the_parse(spark, small):
    for df in (P.cdc_table_query_keyed(spark, small), P.cdc_retract_stream(spark, small)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        parse = next(i for i, line in enumerate(lines) if "Generate" in line and "from_json" in line)
        table = next(i for i, line in enumerate(lines) if "Filter" in line and "= shop)" in line)
        assert table > parse  # lower in the tree: applied before the parse
