"""Plain-Python versions of the log and change rules, row by row, for comparison with Spark.

They are deliberately naive: they hold everything in memory and follow the rules as
written, sharing no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict


def load_json(text):
    """Parse JSON; objects written with single quotes are accepted too."""
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        pass
    if text is not None and '"' not in text and "'" in text:
        try:
            return True, json.loads(text.replace("'", '"'))
        except ValueError:
            pass
    return False, None


def text_of(value):
    """Text of a JSON member: strings as themselves, others as JSON, None for null."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def classify(value):
    """(reason, record): reason is None for a valid record."""
    if value is None or value.strip() == "":
        return "empty", None
    ok, rec = load_json(value)
    if not ok or not isinstance(rec, dict):
        return "malformed", None
    if "displays" in rec and rec["displays"] is not None and not isinstance(rec["displays"], list):
        return "malformed", None
    common = rec.get("common")
    if not isinstance(common, dict) or not isinstance(common.get("mid"), str):
        return "missing_key", None
    return None, rec


def route_of(rec):
    start = text_of(rec.get("start"))
    if start is not None and len(start) > 0:
        return "start"
    if len(rec.get("displays") or []) > 0:
        return "display"
    return "page"


def utc_day(ts: dt.datetime) -> str:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%d")


def clean(rows):
    """rows: iterable of (seq, value, received_at). Returns per-record facts in seq order."""
    out = []
    claimed = {}
    for seq, value, received_at in sorted(rows, key=lambda r: r[0]):
        reason, rec = classify(value)
        item = {"seq": seq, "value": value, "reason": reason, "received_at": received_at}
        if rec is not None:
            common = rec["common"]
            is_new_in = text_of(common.get("is_new"))
            mid = common["mid"]
            claim = is_new_in == "1"
            is_new = is_new_in
            if claim:
                if mid in claimed:
                    is_new = "0"
                else:
                    claimed[mid] = seq
            item.update(
                rec=rec, mid=mid, is_new_in=is_new_in, is_new=is_new, claim=claim,
                repaired=claim and is_new == "0", route=route_of(rec),
                n_displays=len(rec.get("displays") or []),
            )
        out.append(item)
    return out, claimed


def whole_record(item):
    """The record with the repaired flag, for start and page rows."""
    rec = json.loads(json.dumps(item["rec"]))
    if item["repaired"]:
        rec["common"]["is_new"] = "0"
    return rec


def display_rows(item):
    """(pos, element, value dict) for each element of a display record."""
    common = json.loads(json.dumps(item["rec"]["common"]))
    if item["repaired"]:
        common["is_new"] = "0"
    rows = []
    for i, element in enumerate(item["rec"]["displays"], start=1):
        value = {"common": common}
        for name in ("actions", "page", "ts"):
            text = text_of(item["rec"].get(name))
            if text is not None:
                value[name] = text
        if element is not None:
            value["displays"] = element
        rows.append((i, element, value))
    return rows


def drop_nulls(obj):
    """Remove null-valued members at top level and inside ``common``."""
    obj = {k: v for k, v in obj.items() if v is not None}
    if isinstance(obj.get("common"), dict):
        obj["common"] = {k: v for k, v in obj["common"].items() if v is not None}
    return obj


# ----------------------------------------------------------------------------------------
# Change capture

OPERATIONS = {"c": "create", "u": "update", "d": "delete", "r": "read"}


def normalize(rows):
    """rows: (seq, topic, msg_key, value, captured_at). Returns (changes, rejects)."""
    changes, rejects = [], []
    for seq, topic, msg_key, value, captured_at in rows:
        if value is None:
            continue
        parts = topic.split(".")
        ok, msg = load_json(value)
        msg = msg if ok and isinstance(msg, dict) else {}
        op = msg.get("op")
        op = text_of(op) if op is not None else None
        if len(parts) < 3:
            rejects.append((seq, topic, "short_topic"))
            continue
        if op not in OPERATIONS:
            rejects.append((seq, topic, "unknown_op"))
            continue
        source = msg.get("source") if isinstance(msg.get("source"), dict) else {}
        changes.append(
            {
                "seq": seq, "topic": topic, "msg_key": msg_key, "value": value, "captured_at": captured_at,
                "server": parts[0], "database": parts[1], "table_name": parts[2],
                "operation": OPERATIONS[op], "snapshot": text_of(source.get("snapshot")),
                "before": msg.get("before"), "after": msg.get("after"),
            }
        )
    return changes, rejects


def image_without_nulls(image):
    if not isinstance(image, dict):
        return None
    return {k: v for k, v in image.items() if v is not None}


def latest_by_key(changes, key):
    best = {}
    for c in changes:
        k = key(c)
        if k is None:
            continue
        if k not in best or c["seq"] > best[k]["seq"]:
            best[k] = c
    return best


def bag(changes, columns):
    weights = defaultdict(int)
    for c in changes:
        op = c["operation"]
        if op in ("update", "delete") and isinstance(c["before"], dict):
            weights[tuple(c["before"].get(col) for col in columns)] -= 1
        if op in ("create", "read", "update") and isinstance(c["after"], dict):
            weights[tuple(c["after"].get(col) for col in columns)] += 1
    return {k: w for k, w in weights.items() if w > 0}
