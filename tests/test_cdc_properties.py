"""Property test: random change messages follow the plain-Python change rules."""

from __future__ import annotations

import datetime as dt
import json

import brute_force as B
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators import cdc as C

# Made-up change messages of every shape, to exercise normalization and envelopes.
cells = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from(["", "12.30", "x", "é"]), st.booleans())
images = st.one_of(st.none(), st.dictionaries(st.sampled_from(["id", "name", "price", "t"]), cells, max_size=4))
topics = st.sampled_from(["s.db.t", "s.db.other", "s.x.t", "short", "a.b", "a.b.c.d", "s..t", "s.db.t."])
ops = st.one_of(st.sampled_from(["c", "u", "d", "r", "t", "x", ""]), st.none(), st.integers(0, 1))


@st.composite
def messages(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(topics), None
    body = {"before": draw(images), "after": draw(images), "source": {"snapshot": draw(st.sampled_from(["true", "false", "last"]))}}
    op = draw(ops)
    if op is not None or draw(st.booleans()):
        body["op"] = op
    return draw(topics), json.dumps(body, ensure_ascii=draw(st.booleans()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(messages(), min_size=20, max_size=60))
def test_random_messages_follow_the_rules(spark, batch):
    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(seq, topic, None, value, t0) for seq, (topic, value) in enumerate(batch)]
    changes, rejects = B.normalize(rows)
    df = spark.createDataFrame(
        [(s, t, k, v) for s, t, k, v, _ in rows], "seq BIGINT, topic STRING, msg_key STRING, value STRING"
    )
    assert sorted(tuple(r) for r in C.change_rejects(df).select("seq", "topic", "reason").collect()) == sorted(rejects)
    normalized = C.normalize_changes(df)
    full = {r.seq: json.loads(r.value) for r in C.envelope_full(normalized).collect()}
    after = {r.seq: json.loads(r.value) for r in C.envelope_after(normalized).collect()}
    assert set(full) == {c["seq"] for c in changes}
    for c in changes:
        before_img = B.image_without_nulls(c["before"]) or {}
        after_img = B.image_without_nulls(c["after"]) or {}
        assert full[c["seq"]] == {
            "dataBases": c["database"], "tableName": c["table_name"], "operation": c["operation"],
            "beforeData": before_img, "value": after_img,
        }
        assert after[c["seq"]]["operation"] == c["operation"].upper() and after[c["seq"]]["value"] == after_img
