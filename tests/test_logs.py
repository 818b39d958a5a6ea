"""Log cleaning: hand-built edge cases, and every log job against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import brute_force as B
import pytest
from pyspark.sql import functions as F

from rivulet.operators import logs as L
from rivulet.plans import logs as P
from rivulet.sources.tables import RAW_APP_LOGS, read_table

# Made-up app-log lines for the test: each pins one rule.
EDGE_LINES = [
    (1, '{"common":{"mid":"a","is_new":"0"},"page":{"page_id":"home"},"ts":1}'),
    (2, '{"common":{"mid":"a","is_new":"1"},"start":{},"ts":9}'),
    (3, '{"common":{"mid":"a","is_new":"1"},"page":{"page_id":"list"},"displays":[{"item":"x"},{"item":"y"}],"extra":5,"ts":3}'),
    (4, '{"common":{"mid":"b","is_new":1},"start":{"t":1},"displays":[{"item":"x"}]}'),
    (5, '{"common":{"mid":"b","is_new":"1"},"start":"","displays":[],"extra":5}'),
    (6, '{"common":{"mid":"c"},"start":null}'),
    (7, '{"common":{"mid":"","is_new":"1"},"displays":[null]}'),
    (8, '{"common":{"is_new":"1"}}'),
    (9, "{}"),
    (10, "{bad"),
    (11, "[]"),
    (12, ""),
    (13, '{"common":{"mid":"d","is_new":"1"},"displays":{"item":"x"}}'),
    (14, '{"common":{"mid":"d","is_new":"1"}}'),
    (15, "{'common': {'mid': 'e', 'is_new': '1'}, 'page': {'page_id': 'q'}}"),
    (16, "   \n"),
    (17, '{"common":{"mid":5,"is_new":"1"}}'),
    (18, '{"common":"mid=x"}'),
    (19, "null"),
    (20, '{"common":{"mid":"a ","is_new":"1"},"displays":null}'),
]

# seq -> (route or reason, is_new after repair, output rows)
EXPECTED = {
    1: ("page", "0", 1), 2: ("start", "1", 1), 3: ("display", "0", 2), 4: ("start", "1", 1),
    5: ("page", "0", 1), 6: ("page", None, 1), 7: ("display", "1", 1), 8: ("missing_key", None, 1),
    9: ("missing_key", None, 1), 10: ("malformed", None, 1), 11: ("malformed", None, 1),
    12: ("empty", None, 1), 13: ("malformed", None, 1), 14: ("page", "1", 1), 15: ("page", "1", 1),
    16: ("empty", None, 1), 17: ("missing_key", None, 1), 18: ("missing_key", None, 1),
    19: ("malformed", None, 1), 20: ("page", "1", 1),
}


@pytest.fixture(scope="module")
def edge(spark):
    t0 = dt.datetime(2024, 6, 1, 23, 59, 59)
    rows = [(seq, value, t0 + dt.timedelta(seconds=seq)) for seq, value in EDGE_LINES]
    return spark.createDataFrame(rows, "seq BIGINT, value STRING, received_at TIMESTAMP")


def test_edge_routes_reasons_and_flags(edge):
    parsed = L.parse_logs(edge)
    got = {r.seq: r for r in L.repair_new_visitor(parsed).collect()}
    for seq, (outcome, flag, _) in EXPECTED.items():
        row = got[seq]
        assert (row.reason or row.route) == outcome, seq
        if row.reason is None:
            assert row.is_new == flag, seq


def test_edge_cleaned_rows(edge):
    out = L.cleaned_rows(L.parse_logs(edge)).collect()
    per_seq = Counter(r.seq for r in out)
    for seq, (_, _, n) in EXPECTED.items():
        assert per_seq[seq] == n, seq
    first = next(r for r in out if r.seq == 3 and r.pos == 1)
    assert first.topic == L.DISPLAY_TOPIC
    assert json.loads(first.value) == {
        "common": {"mid": "a", "is_new": "0"},
        "page": '{"page_id":"list"}',
        "ts": "3",
        "displays": {"item": "x"},
    }
    page5 = next(r for r in out if r.seq == 5)
    assert json.loads(page5.value)["extra"] == 5
    assert json.loads(page5.value)["common"]["is_new"] == "0"
    start4 = next(r for r in out if r.seq == 4)
    assert json.loads(start4.value)["common"]["is_new"] == 1
    blank = next(r for r in out if r.seq == 16)
    assert blank.topic == L.REJECT_TOPIC and blank.value == "   \n" and blank.mid is None
    quoted = next(r for r in out if r.seq == 15)
    assert json.loads(quoted.value) == {"common": {"mid": "e", "is_new": "1"}, "page": {"page_id": "q"}}


def test_repair_is_idempotent(edge):
    once = L.repair_new_visitor(L.valid_records(L.parse_logs(edge)))
    again = once.withColumn("is_new_in", F.col("is_new")).withColumn(
        "claim", F.coalesce(F.col("is_new") == F.lit("1"), F.lit(False))
    )
    twice = L.repair_new_visitor(again)
    assert sorted(r.is_new or "" for r in once.select("is_new").collect()) == sorted(
        r.is_new or "" for r in twice.select("is_new").collect()
    )


# ---------------------------------------------------------------------------------------
# Whole tables against the plain-Python rules


def _raw_rows(spark, root):
    rows = read_table(spark, root, RAW_APP_LOGS).select(
        "seq", "value", F.unix_micros("received_at").alias("us")
    ).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [(r.seq, r.value, epoch + dt.timedelta(microseconds=r.us)) for r in rows]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    items, claimed = B.clean(_raw_rows(spark, root))
    return root, items, claimed


def _inner_parsed(value):
    """Display values carry members as JSON text; compare that text parsed too."""
    out = dict(value)
    for name in ("actions", "page", "ts"):
        if isinstance(out.get(name), str):
            out[name] = B.load_json(out[name])[1]
    return out


def _valid(items):
    return [i for i in items if i["reason"] is None]


def test_log_parse(spark, case):
    root, items, _ = case
    got = {r.seq: r for r in P.log_parse(spark, root).collect()}
    valid = _valid(items)
    assert set(got) == {i["seq"] for i in valid}
    for i in valid:
        r = got[i["seq"]]
        assert (r.mid, r.is_new, r.n_displays) == (i["mid"], i["is_new_in"], i["n_displays"])
        for name in ("start", "page", "actions", "ts"):
            exp = B.text_of(i["rec"].get(name))
            if exp is None or isinstance(i["rec"].get(name), str):
                assert getattr(r, name) == exp, (i["seq"], name)
            else:
                assert json.loads(getattr(r, name)) == i["rec"][name], (i["seq"], name)


def test_log_dead_letter(spark, case):
    root, items, _ = case
    got = sorted((r.seq, r.value, r.reason) for r in P.log_dead_letter(spark, root).collect())
    assert got == sorted((i["seq"], i["value"], i["reason"]) for i in items if i["reason"])


def test_log_route_and_repair(spark, case):
    root, items, _ = case
    routes = {(r.seq, r.mid, r.route) for r in P.log_route(spark, root).collect()}
    assert routes == {(i["seq"], i["mid"], i["route"]) for i in _valid(items)}
    repaired = sorted(tuple(r) for r in P.new_visitor_repair(spark, root).collect())
    assert repaired == sorted((i["seq"], i["mid"], i["is_new_in"], i["is_new"]) for i in _valid(items))
    per_mid = Counter(r[1] for r in repaired if r[3] == "1")
    assert max(per_mid.values()) == 1


def test_log_start_and_page_values(spark, case):
    root, items, _ = case
    starts = {r.seq: r for r in P.log_start(spark, root).collect()}
    pages = {r.seq: r for r in P.log_page(spark, root).collect()}
    for i in _valid(items):
        if i["route"] == "display":
            assert i["seq"] not in starts and i["seq"] not in pages
            continue
        got = (starts if i["route"] == "start" else pages).pop(i["seq"])
        assert got.is_new == i["is_new"] and got.mid == i["mid"]
        assert B.drop_nulls(json.loads(got.value)) == B.drop_nulls(B.whole_record(i)), i["seq"]
        if i["route"] == "page":
            page = i["rec"].get("page")
            exp = B.text_of(page.get("page_id")) if isinstance(page, dict) else None
            assert got.page_id == exp
    assert not starts and not pages


def test_log_display_rows(spark, case):
    root, items, _ = case
    got = {(r.seq, r.pos): r for r in P.log_display(spark, root).collect()}
    n = 0
    for i in _valid(items):
        if i["route"] != "display":
            continue
        for pos, element, value in B.display_rows(i):
            n += 1
            r = got[(i["seq"], pos)]
            assert r.is_new == i["is_new"] and r.mid == i["mid"]
            assert (None if r.element is None else json.loads(r.element)) == element
            assert _inner_parsed(json.loads(r.value)) == _inner_parsed(value), (i["seq"], pos)
    assert n == len(got)


def test_typed_detail(spark, case):
    root, items, _ = case
    valid = {i["seq"]: i for i in _valid(items)}
    for r in P.log_start_typed(spark, root).collect():
        rec = valid[r.seq]["rec"]
        start = rec.get("start") if isinstance(rec.get("start"), dict) else {}
        assert r.channel == B.text_of(rec["common"].get("ch"))
        assert r.entry == B.text_of(start.get("entry"))
        lt = start.get("loading_time")
        assert r.loading_time == (int(lt) if isinstance(lt, (int, float)) and not isinstance(lt, bool) else r.loading_time)
    for r in P.log_page_typed(spark, root).collect():
        page = valid[r.seq]["rec"].get("page")
        page = page if isinstance(page, dict) else {}
        assert r.page_id == B.text_of(page.get("page_id"))
        assert r.item == B.text_of(page.get("item"))
    typed = P.log_display_typed(spark, root).collect()
    expected = sum(
        1 for i in _valid(items) if i["route"] == "display" for e in i["rec"]["displays"] if e is not None
    )
    assert len(typed) == expected


def test_cleaning_batch_matches_rules(spark, case):
    root, items, _ = case
    got = Counter((r.topic, r.seq, r.pos, r.mid, r.is_new, r.reason) for r in P.log_cleaning_batch(spark, root).collect())
    exp = Counter()
    for i in items:
        if i["reason"]:
            exp[(L.REJECT_TOPIC, i["seq"], 0, None, None, i["reason"])] += 1
        elif i["route"] == "display":
            for pos in range(1, i["n_displays"] + 1):
                exp[(L.DISPLAY_TOPIC, i["seq"], pos, i["mid"], i["is_new"], None)] += 1
        else:
            exp[(L.ROUTE_TOPICS[i["route"]], i["seq"], 0, i["mid"], i["is_new"], None)] += 1
    assert got == exp


def test_daily_reports(spark, case):
    root, items, claimed = case
    rejects = Counter((B.utc_day(i["received_at"]), i["reason"]) for i in items if i["reason"])
    got = {(r.day, r.reason): r.rejects for r in P.log_reject_counts_by_day(spark, root).collect()}
    assert got == dict(rejects)

    routes = defaultdict(lambda: [0, 0])
    for i in _valid(items):
        k = (B.utc_day(i["received_at"]), i["route"])
        routes[k][0] += 1
        routes[k][1] += i["n_displays"] if i["route"] == "display" else 1
    got = {(r.day, r.route): [r.records, r.out_rows] for r in P.log_route_counts_by_day(spark, root).collect()}
    assert got == dict(routes)

    new = Counter(B.utc_day(i["received_at"]) for i in _valid(items) if i["is_new"] == "1")
    assert {r.day: r.new_visitors for r in P.new_visitors_by_day(spark, root).collect()} == dict(new)

    devices = defaultdict(set)
    records = Counter()
    for i in _valid(items):
        devices[B.utc_day(i["received_at"])].add(i["mid"])
        records[B.utc_day(i["received_at"])] += 1
    got = {r.day: (r.devices, r.records) for r in P.active_devices_by_day(spark, root).collect()}
    assert got == {d: (len(m), records[d]) for d, m in devices.items()}
    for r in P.approx_active_devices_by_day(spark, root).collect():
        exact = len(devices[r.day])
        assert abs(r.devices - exact) <= 0.05 * exact


def test_claims_and_corrections(spark, case):
    root, items, claimed = case
    claims = Counter(i["mid"] for i in _valid(items) if i["claim"])
    got = {r.mid: (r.first_seq, r.claims) for r in P.visitor_claim_state(spark, root).collect()}
    assert got == {m: (claimed[m], claims[m]) for m in claimed}
    fixes = sorted(tuple(r) for r in P.new_visitor_corrections(spark, root).collect())
    assert fixes == sorted(
        (i["seq"], i["mid"], claimed[i["mid"]], i["route"]) for i in _valid(items) if i["repaired"]
    )


def test_top_items_and_quantiles(spark, case):
    root, items, _ = case
    counts = Counter()
    loading = defaultdict(list)
    for i in _valid(items):
        if i["route"] == "display":
            for e in i["rec"]["displays"]:
                if isinstance(e, dict) and B.text_of(e.get("item_type")) == P.SKU_ITEM_TYPE:
                    counts[B.text_of(e.get("item"))] += 1
        if i["route"] == "start" and isinstance(i["rec"].get("start"), dict):
            lt = i["rec"]["start"].get("loading_time")
            ch = B.text_of(i["rec"]["common"].get("ch"))
            if isinstance(lt, (int, float)) and not isinstance(lt, bool) and ch is not None:
                loading[ch].append(lt)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[: P.TOP_ITEMS]
    got = [(r.rank, r.item, r.impressions) for r in P.top_display_items(spark, root).orderBy("rank").collect()]
    assert got == [(n + 1, item, c) for n, (item, c) in enumerate(ranked)]
    for r in P.approx_start_loading_quantiles(spark, root).collect():
        values = sorted(loading[r.channel])
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = q * len(values)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_resend_duplicates(spark, case):
    root, items, _ = case
    groups = defaultdict(list)
    for i in items:
        groups[i["value"]].append(i["seq"])
    exp = sorted((min(s), len(s), max(s), len(v)) for v, s in groups.items() if len(s) >= 2)
    assert sorted(tuple(r) for r in P.log_resend_duplicates(spark, root).collect()) == exp


def test_partitioned_write(spark, small):
    rows = Counter((r.topic, r.day) for r in P.cleaning_output(spark, small).withColumn(
        "day", F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyy-MM-dd")
    ).collect())
    got = {(r.topic, r.day): r.rows for r in P.log_detail_partitioned_write(spark, small).collect()}
    assert got == dict(rows)


def test_partition_order_repair_keeps_one_claim(spark, small):
    rows = P.log_repair_partition_order(spark, small).collect()
    per_mid = Counter(r.mid for r in rows if r.is_new == "1")
    assert per_mid and max(per_mid.values()) == 1


def test_repair_paths_agree(spark, small):
    parsed = P.parsed_logs(spark, small)
    winners = P.claims(spark, small)
    valid = L.valid_records(parsed)
    cols = ["seq", "is_new", "repaired"]
    broadcast = L.repair_new_visitor(valid, winners).select(*cols)
    shuffled = L.repair_new_visitor(valid, winners, broadcast_limit=0).select(*cols)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    plan = broadcast._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_log_plan_has_no_python_and_keeps_the_parse_single(spark, small):
    df = P.cleaning_output(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = P.read_table(spark, small, "raw_app_logs")
    optimized = L.valid_records(L.parse_logs(scan))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)


def test_rerunning_a_day_replaces_only_that_day(spark, small, tmp_path):
    from rivulet.sources.sinks import write_partitioned

    rows = P.cleaning_output(spark, small).withColumn(
        "day", F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyy-MM-dd")
    ).drop("received_at")
    path = str(tmp_path / "detail")
    write_partitioned(rows, path, ["topic", "day"])
    before = Counter((r.topic, r.day) for r in spark.read.parquet(path).collect())
    day = sorted({d for _, d in before})[0]
    write_partitioned(rows.where((F.col("day") == day) & (F.col("topic") == L.PAGE_TOPIC)).limit(1), path, ["topic", "day"])
    after = Counter((r.topic, r.day) for r in spark.read.parquet(path).collect())
    assert after[(L.PAGE_TOPIC, day)] == 1
    assert {k: v for k, v in after.items() if k != (L.PAGE_TOPIC, day)} == {
        k: v for k, v in before.items() if k != (L.PAGE_TOPIC, day)
    }


def test_clock_skew_and_page_transitions(spark, case):
    root, items, _ = case
    skew = defaultdict(lambda: [0, 0, 0, 0, None])
    moves = Counter()
    for i in _valid(items):
        day = B.utc_day(i["received_at"])
        s = skew[day]
        s[0] += 1
        ts = i["rec"].get("ts")
        try:
            ts = int(ts) if not isinstance(ts, bool) and ts is not None and float(ts).is_integer() else None
        except (TypeError, ValueError):
            ts = None
        if ts is None:
            s[3] += 1
        else:
            lag = int(i["received_at"].timestamp() * 1000) - ts
            s[1] += lag < 0
            s[2] += lag > P.BUFFERED_AFTER_MS
            s[4] = lag if s[4] is None else max(s[4], lag)
        page = i["rec"].get("page")
        if isinstance(page, dict) and page.get("page_id") is not None:
            moves[(day, B.text_of(page.get("last_page_id")), B.text_of(page.get("page_id")))] += 1
    got = {r.day: [r.records, r.ahead, r.buffered, r.no_ts, r.max_behind_ms] for r in P.device_clock_skew_by_day(spark, root).collect()}
    assert got == {d: v for d, v in skew.items()}
    got = {(r.day, r.last_page_id, r.page_id): r.moves for r in P.page_transitions_by_day(spark, root).collect()}
    assert got == dict(moves)


def test_claim_pass_parses_only_what_decides_claims(spark, small):
    plan = P.claims(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(common" in plan and "StructField(displays" in plan
    for member in ("start", "page", "actions"):
        assert f"StructField({member}," not in plan


def test_a_line_is_one_whole_object(spark):
    # Made-up lines with text before or after the object.
    good = '{"common":{"mid":"a"}}'
    lines = [good, f" {good}\n", good + " trailing", good + good, f"{good},{good}", good + "]", "x" + good, f"[{good}]", good[:-1]]
    df = spark.createDataFrame(list(enumerate(lines)), "seq BIGINT, value STRING")
    got = {r.seq: r.reason for r in L.parse_logs(df).select("seq", "reason").collect()}
    assert got == {0: None, 1: None, **dict.fromkeys(range(2, 9), "malformed")}


def test_typed_detail_takes_no_fields_from_text(spark, tmp_path):
    # Log lines made up for this test: members that are objects, and text that looks like one.
    start, page = '{"entry":"icon","loading_time":12}', '{"page_id":"home","during_time":7}'
    lines = [f'"start":{start}', f'"start":{json.dumps(start)}', f'"page":{page}', f'"page":{json.dumps(page)}']
    rows = [(i, dt.datetime(2024, 6, 1), f'{{"common":{{"mid":"m","is_new":"1"}},{line},"ts":5}}') for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "seq BIGINT, received_at TIMESTAMP, value STRING").write.parquet(
        str(tmp_path / "raw_app_logs.parquet"))
    got = P.log_start_typed(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.entry, r.loading_time, r.ts) for r in got] == [(0, "icon", 12, 5), (1, None, None, 5)]
    got = P.log_page_typed(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.page_id, r.during_time, r.ts) for r in got] == [(2, "home", 7, 5), (3, None, None, 5)]


def test_partition_order_decides_the_claim(spark, tmp_path):
    # Claims made up for this test: device a's earliest delivery is not its lowest position.
    line = '{"common":{"mid":"%s","is_new":"1"},"page":{}}'
    rows = [(seq, dt.datetime(2024, 6, 1, 0, minute), partition, offset, line % mid) for seq, minute, partition, offset, mid in [
        (1, 5, 0, 0, "a"), (2, 1, 1, 9, "a"), (3, 1, 1, 8, "a"), (4, 2, 0, 1, "b"), (5, 3, 1, 10, "b")]]
    schema = "seq BIGINT, received_at TIMESTAMP, kafka_partition INT, kafka_offset BIGINT, value STRING"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "raw_app_logs.parquet"))
    got = P.log_repair_partition_order(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.is_new, r.agrees) for r in got] == [
        (1, "0", False), (2, "0", True), (3, "1", False), (4, "1", True), (5, "0", True)]


def test_repeated_keys_keep_route_flag_and_value(spark):
    # Made-up lines whose objects repeat a key; the last value counts.
    lines = ['{"common":{"mid":"x","mid":"a","is_new":"1"},"page":{"page_id":"p","page_id":"q"}}',
             '{"common":{"mid":"a","is_new":"1","os":"i","os":"j"},"page":{"page_id":"r"},"k":1,"k":2}',
             '{"common":{"mid":"b"},"displays":[{"item":"1","item":"2"}]}',
             '{"common":{"mid":"x"},"common":{"mid":"a","is_new":"1"},"start":{"entry":"icon"}}']
    raw = spark.createDataFrame(list(enumerate(lines)), "seq BIGINT, value STRING")
    got = sorted(L.cleaned_rows(L.parse_logs(raw)).collect(), key=lambda r: r.seq)
    assert [(r.topic, r.mid, r.is_new, r.reason) for r in got] == [
        (L.PAGE_TOPIC, "a", "1", None), (L.PAGE_TOPIC, "a", "0", None), (L.DISPLAY_TOPIC, "b", None, None), (L.START_TOPIC, "a", "0", None)]
    assert [json.loads(r.value) for r in got[1:]] == [
        {"common": {"mid": "a", "is_new": "0", "os": "j"}, "page": {"page_id": "r"}, "k": 2},
        {"common": {"mid": "b"}, "displays": {"item": "2"}}, {"common": {"mid": "a", "is_new": "0"}, "start": {"entry": "icon"}}]


def test_no_line_closes_the_parse_by_itself(spark):
    line = '{"common":{"mid":"a"}},{"_end":"1"}] x'  # made up to look like the end that the parse adds
    raw = spark.createDataFrame([(1, line)], "seq BIGINT, value STRING")
    assert L.parse_logs(raw).first().reason == "malformed"


def test_each_line_is_parsed_once(spark, small):
    plan = P.log_parse(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_page_ids_and_items_come_from_objects(spark, tmp_path):
    # Made-up records: a page given as text that holds JSON, and elements without an item.
    common = '"common":{"mid":"m"}'
    lines = [f'{{{common},"page":"{{\\"page_id\\":\\"no\\"}}"}}', f'{{{common},"page":{{"page_id":"yes"}}}}',
             f'{{{common},"displays":[{{"item_type":"sku_id"}},{{"item_type":"sku_id","item":"7"}}],"page":"{{\\"page_id\\":\\"no\\"}}"}}']
    spark.createDataFrame([(i, dt.datetime(2024, 6, 1), x) for i, x in enumerate(lines)], "seq BIGINT, received_at TIMESTAMP, value STRING").write.parquet(
        str(tmp_path / "raw_app_logs.parquet"))
    root = str(tmp_path)
    assert {r.seq: r.page_id for r in P.log_page(spark, root).collect()} == {0: None, 1: "yes"}
    assert {r.page_id for r in P.log_display_typed(spark, root).collect()} == {None}
    assert [(r.page_id, r.moves) for r in P.page_transitions_by_day(spark, root).collect()] == [("yes", 1)]
    assert [(r.rank, r.item) for r in P.top_display_items(spark, root).collect()] == [(1, "7")]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_only_repeated_texts_are_grouped(spark, broadcast_limit):
    # Made-up texts: 500 that occur once, one that is sent again 300 times, and a few missing ones.
    texts = [("a", f"text {n}") for n in range(500)] + [("a", "resent")] * 300 + [("b", "resent"), ("a", None), ("b", None), ("b", None), ("b", "")]
    counted = L.count_texts(spark.createDataFrame(texts, "topic STRING, value STRING"), broadcast_limit)
    rows = [tuple(r) for r in counted.collect()]
    assert len(rows) == len(set(texts)) and {(topic, value): n for topic, value, n in rows} == Counter(texts)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    single, grouped = plan.split("LeftAnti")[0], plan.split("LeftAnti")[1]
    assert "Aggregate" not in single and grouped.index("Aggregate [topic") < grouped.index("LeftSemi")
