"""Rebuild conversations from messages that quote each other.

Lines that begin with one or more ``>`` quote an earlier message, one level for each mark. The
lines of a level are one passage. Passages are normalised and hashed, each alone and together
with the deeper levels below it, which is what a mail program copies from a message and its own
quotes. The parent of a reply is the latest earlier message of its channel that

1. reads like the whole quotation, deeper levels included, as far as they go,
2. or else wrote the first level's passage,
3. or else wrote most of its lines, for replies that quote in part.

Where no such message is there, deeper levels lead to the nearest ancestor. Parents are always
older, so replies form trees. The latest message comes from an ordered search over times (see
:mod:`rivulet.operators.timeline`), not from pairs, so that common phrases cost no more than rare
ones.

Each message comes back with its conversation (the first message of its tree), its depth,
which orders replies after what they answer, and its text without quotes.

Messages with the same id are one message, the earliest. Null and empty texts quote nothing. A
null channel is a channel of its own. Messages without id or position are left out. An empty
table gives an empty result.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.timeline import with_latest
from rivulet.workspace import stored

MARKS = re.compile(r"^((?:\s*>)*)\s?(.*)$", re.DOTALL)
INTRODUCTION = re.compile(r"^.{0,200}\b(wrote|writes|said|schrieb|a écrit|escribió)\s*:\s*$")
# What a key stands for, from the weakest to the strongest evidence.
LINE, PASSAGE, WHOLE = range(3)
SPANS = 1000  # parts of the whole time in which the messages of a key are ordered


def passages(text: str | None) -> tuple[str, list[list[str]]]:
    """The text without quotes and their introductions, and the normalised lines of each quote level."""
    own, levels = [], [[]]
    for line in (text or "").split("\n"):
        marks, rest = MARKS.match(line).groups()
        level = marks.count(">")
        levels += [[] for _ in range(level + 1 - len(levels))]
        # The line that announces a quotation stands one level above it.
        if level and levels[level - 1] and INTRODUCTION.match(levels[level - 1][-1]):
            levels[level - 1].pop()
            if level == 1:
                own.pop()
        if not level:
            own.append(line)
        if plain := " ".join(rest.lower().split()):
            levels[level].append(plain)
    return "\n".join(own).strip("\n"), levels


def _keys(levels: list[list[str]]) -> tuple[list[dict], list[dict]]:
    """What a message can be quoted by, and what it quotes: (kind, level, text)."""
    joined = ["\n".join(lines) for lines in levels]
    written = [{"kind": LINE, "level": 0, "text": line} for line in set(levels[0])]
    written += [{"kind": WHOLE, "level": 0, "text": "\n>".join(joined[:depth])} for depth in range(1, len(joined) + 1) if joined[0]]
    quoted = []
    for level in range(1, len(joined)):
        if joined[level]:
            quoted += [{"kind": LINE, "level": level, "text": line} for line in levels[level]]
            quoted += [{"kind": PASSAGE, "level": level, "text": joined[level]}, {"kind": WHOLE, "level": level, "text": "\n>".join(joined[level:])}]
    return written, quoted


def _parse(texts: pd.Series) -> pd.DataFrame:
    found = (passages(text) for text in texts)
    return pd.DataFrame([(own, *_keys(levels)) for own, levels in found], columns=["own", "written", "quoted"])


READ = "own string, written array<struct<kind:int,level:int,text:string>>, quoted array<struct<kind:int,level:int,text:string>>"


def parents(read: DataFrame) -> DataFrame:
    """``message_id, parent`` of replies, from messages (message_id, channel, sent) as ``_read``."""
    # A passage is looked for among whole messages, a line among lines.
    key = F.md5(F.concat((F.col("k.kind") == LINE).cast("string"), F.coalesce(F.concat(F.lit("c"), F.col("channel").cast("string")), F.lit("")),
                         F.lit("\n"), F.col("k.text")))
    at = F.col("sent").cast("long")
    written = read.select("channel", "message_id", at.alias("at"), F.explode("_read.written").alias("k")).select(key.alias("key"), "at", "message_id")
    quoted = read.select("channel", "message_id", (at - 1).alias("at"), F.explode("_read.quoted").alias("k")).select(
        key.alias("key"), "at", F.col("message_id").alias("reply"), "k.kind", "k.level")
    first, last = read.agg(F.min(at), F.max(at)).first()
    met = with_latest(quoted, written, ["key"], "at", max(1, ((last or 0) - (first or 0)) // SPANS), "wrote").where("wrote is not null")
    votes = met.groupBy("reply", "level", "kind", "wrote").count()
    best = F.max_by("wrote.message_id", F.struct(-F.col("level"), "kind", "count", "wrote"))
    return votes.groupBy(F.col("reply").alias("message_id")).agg(best.alias("parent"))


def linked(messages: DataFrame) -> DataFrame:
    """``messages`` (message_id, channel, sent, text, ...) with conversation, parent, depth and own text."""
    known = messages.where("message_id is not null and sent is not null")
    rest = [c for c in messages.columns if c != "message_id"]
    single = known.groupBy("message_id").agg(F.min_by(F.struct(*rest), F.struct("sent", "channel", "text")).alias("row")).select("message_id", "row.*")
    read = stored(single.withColumn("_read", F.pandas_udf(_parse, READ)("text")), "read-messages")
    tree = stored(read.select("message_id").join(parents(read), "message_id", "left"), "replies")

    # Each round doubles how far up every message sees, until all see their first message.
    above = tree.select("message_id", F.coalesce("parent", "message_id").alias("top"),
                        F.col("parent").isNotNull().cast("long").alias("depth"))
    while True:
        step = above.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        above = stored(above.join(step, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moved")), "conversation-tops")
        if above.where("moved").isEmpty():
            break
    found = above.join(tree, "message_id").select(
        "message_id", F.col("top").alias("_conversation"), F.col("parent").alias("_parent"), F.col("depth").alias("_depth"))
    return read.withColumn("_own", F.col("_read.own")).drop("_read").join(found, "message_id")
