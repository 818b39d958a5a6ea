"""Jobs on top of logs and changes against plain Python, on whole small tables."""

from __future__ import annotations

import datetime as dt
import json
import random
import unicodedata

import brute_force as B
import pytest

from rivulet.operators import timeline
from rivulet.plans import streams as S
from rivulet.plans.cdc import feed
from rivulet.sources.tables import read_table

IDLE = dt.timedelta(minutes=30)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def records(spark, root):
    """Valid records in order of arrival position."""
    facts, _ = B.clean((r.seq, r.value, r.received_at) for r in read_table(spark, root, "raw_app_logs").collect())
    return [f for f in facts if f["reason"] is None]


def captured(spark, root):
    return sorted(B.normalize((r.seq, r.topic, r.msg_key, r.value, r.captured_at) for r in feed(spark, root).collect())[0], key=lambda c: c["seq"])


def member(record, part, name):
    part = record["rec"].get(part)
    return B.text_of(part.get(name)) if isinstance(part, dict) else None


def number(value, kind=int):
    try:
        return None if value is None else kind(value)
    except (ValueError, ArithmeticError):
        return None


def current(changes, table):
    rows = {}
    for c in changes:
        if (c["database"], c["table_name"]) == ("shop", table):
            image = (c["before"] if c["operation"] == "delete" else c["after"]) or {}
            rows.pop(image.get("id"), None)
            if c["operation"] != "delete" and image.get("id") is not None:
                rows[image["id"]] = image
    return rows


def first_arrivals(spark, root):
    seen, found = set(), []
    for c in captured(spark, root):
        if (c["topic"], c["value"]) not in seen:
            seen.add((c["topic"], c["value"]))
            found.append(c)
    return found


def test_change_routing(spark, root):
    expected, current_rows = {}, {}
    for c in captured(spark, root):
        for route in S.ROUTES:
            image = (c["before"] if c["operation"] == "delete" else c["after"]) or {}
            if route.table != f"{c['database']}.{c['table_name']}" or (route.operations and c["operation"] not in route.operations):
                continue
            row = {k: v for k, v in (c["after"] or {}).items() if k in route.columns and v is not None}
            if route.dimension and image.get("id") is not None:
                current_rows[route.sink, image["id"]] = None if c["operation"] == "delete" else (c["seq"], row)
            elif not route.dimension and (route.since is None or c["captured_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) >= route.since):
                expected[route.sink, c["seq"]] = row
    expected |= {(sink, row[0]): row[1] for (sink, _), row in current_rows.items() if row}
    rows = S.change_routing_job(spark, root).collect()
    assert len(rows) == len(expected) and {(r.sink, r.seq): json.loads(r.row_json) for r in rows} == expected


def test_next_and_latest_over_the_borders_of_spans(spark):
    rng = random.Random(3)  # one key has most rows, and many events share a time
    rows = [(rng.choice([None, "a", "b", "c", *["hot"] * 8]), at, str(at)) for at in rng.sample(range(900), 300)]
    events = [(rng.choice([None, "a", "d", *["hot"] * 8]), rng.randrange(0, 900, 7), i) for i in range(300)]
    left = spark.createDataFrame(rows, "k STRING, at BIGINT, v STRING").repartition(4)
    right = spark.createDataFrame(events, "k STRING, at BIGINT, n INT").repartition(4)
    got = {(r.k, r.at): (r.following, r.latest and tuple(r.latest)) for r in timeline.with_latest(
        timeline.with_next(left, ["k"], "at", "v", 50, "following"), right, ["k"], "at", 50).collect()}
    for k, at, _ in rows:
        if k is not None:
            after = [a for o, a, _ in rows if o == k and a > at]
            before = [(a, n) for o, a, n in events if o == k and a <= at]
            assert got[k, at] == (str(min(after)) if after else None, max(before, default=None))
        else:
            assert got[k, at][1] is None
    assert len(got) == len(rows)
