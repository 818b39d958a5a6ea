"""Property test: random, partly malformed app-log lines follow the plain-Python rules."""

from __future__ import annotations

import json

import brute_force as B
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import logs as L

# Made-up log members of every JSON type, to exercise the validity and routing rules.
scalars = st.one_of(st.none(), st.booleans(), st.integers(-3, 3), st.sampled_from(["", "0", "1", "a", " 1", "é"]))
small_objects = st.dictionaries(st.sampled_from(["item", "page_id", "x"]), scalars, max_size=2)
values = st.one_of(scalars, small_objects, st.lists(st.one_of(scalars, small_objects), max_size=3))
mids = st.one_of(st.sampled_from(["a", "b", "", "a "]), st.none(), st.integers(0, 2))
flags = st.one_of(st.sampled_from(["1", "0", "", "2"]), st.integers(0, 1), st.none())


@st.composite
def records(draw):
    rec = {}
    shape = draw(st.sampled_from(["object", "object", "object", "string", "missing"]))
    if shape == "object":
        common = {}
        if draw(st.integers(0, 4)) > 0:
            common["mid"] = draw(mids)
        if draw(st.booleans()):
            common["is_new"] = draw(flags)
        rec["common"] = common
    elif shape == "string":
        rec["common"] = "mid=a"
    for name in ("start", "displays", "page", "actions", "ts"):
        if draw(st.booleans()):
            rec[name] = draw(values)
    return rec


@st.composite
def lines(draw):
    rec = draw(records())
    text = json.dumps(rec, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none"] * 6 + ["truncate", "blank", "array", "quotes"]))
    if damage == "truncate":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif damage == "blank":
        text = draw(st.sampled_from(["", " ", "\t\n"]))
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "quotes" and "'" not in text:
        text = text.replace('"', "'")
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(lines(), min_size=20, max_size=60))
def test_random_lines_follow_the_rules(spark, batch):
    rows = [(seq, text, None) for seq, text in enumerate(batch)]
    items, _ = B.clean(rows)
    df = spark.createDataFrame([(s, t) for s, t, _ in rows], "seq BIGINT, value STRING")
    parsed = L.parse_logs(df)
    got = {r.seq: r for r in L.repair_new_visitor(parsed, L.first_claims(df)).collect()}
    for item in items:
        r = got[item["seq"]]
        assert r.reason == item["reason"], (item["value"], r.reason)
        if item["reason"] is None:
            assert (r.mid, r.route, r.is_new_in, r.is_new) == (
                item["mid"], item["route"], item["is_new_in"], item["is_new"]
            ), item["value"]
