"""Remove every byte that lies in a long string found more than once in the corpus.

Strings of ``LENGTH`` bytes are compared by a collection Burrows-Wheeler transform built
column by column: each round puts one more symbol before the suffix of every text, sorts the
suffixes by it, stably, and updates how much each has in common with its neighbour. A suffix
that shares ``LENGTH`` symbols with a neighbour begins a repeated string.

Built over whole documents that takes as many rounds as the longest one has bytes. So the
columns are first lined up. Each window of ``LENGTH`` bytes is anchored at the least hash
among its substrings of ``ANCHOR`` bytes: equal windows have equal anchors at equal places.
Runs of windows with one anchor become one row, and only anchors found twice matter. Runs
that read the same throughout are equal, and count as one text; the others of an anchor are
the texts whose columns the transform works through, aligned at the anchor, in a bounded
number of rounds.

An anchor with more than ``MOST`` different runs (a passage in very many documents) is not
held in one task: its windows are counted by their hashes instead, which combine before the
shuffle.

Null text is empty. Texts are UTF-8, and strings never cross documents. Repeated rows, with
equal ids too, count as documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.hashing import mixed, powers, prefix_sums, span_hashes
from rivulet.workspace import stored

LENGTH = 200
ANCHOR = 64
PIECE = 1 << 19
MOST = 50_000

VALUES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
REACH = LENGTH - ANCHOR  # windows start up to this far before their anchor

RUN = "doc_id long, text_hash long, start long, lead int, size int, anchor long, run long"


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of bytes, and where each begins and ends."""
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: first window, size, lead, anchor hash, run hash.

    ``lead`` is the distance from the first window's start to the anchor. Texts lie one after
    another in ``data``, parted at ``bounds``.
    """
    for first in range(int(bounds[0]), int(bounds[-1]) - LENGTH + 1, PIECE):
        part = data[first: min(first + PIECE + LENGTH - 1, bounds[-1])]
        sums = prefix_sums(VALUES.take(part))
        n = len(part) - LENGTH + 1
        keys = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(sums))[1][: len(sums) - ANCHOR]
        # The place in the low bits finds the least hash again, the leftmost of equal ones.
        low = np.uint64((1 << 20) - 1)
        least, width = (keys & ~low) | np.arange(len(keys), dtype=np.uint64), 1
        while 2 * width <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        least = np.minimum(least[: n], least[rest: rest + n])
        at = (least & low).astype(np.int64)
        inner = bounds[np.searchsorted(bounds, first, "right"): np.searchsorted(bounds, first + len(part))] - first
        for bound in inner:
            at[max(0, bound - LENGTH + 1): bound] = -1  # windows across two texts
        edges = np.flatnonzero(np.diff(at, prepend=-2, append=-2))
        starts, ends = edges[:-1], edges[1:]
        starts, ends = starts[at[starts] >= 0], ends[at[starts] >= 0]
        lead = at[starts] - starts
        runs = mixed(span_hashes(sums, starts, ends + LENGTH - 1) + lead.astype(np.uint64))
        yield starts + first, ends - starts, lead, keys[at[starts]].view(np.int64), runs.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "start", "lead", "size", "anchor", "run"]
    for batch in batches:
        data, bounds = _bytes(batch.column("text"))
        for starts, sizes, leads, anchors, runs in anchored_runs(data, bounds):
            row = np.searchsorted(bounds, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), batch.column("text_hash").take(pa.array(row)),
                pa.array(starts - bounds[row]), pa.array(leads.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                pa.array(anchors), pa.array(runs)], names)


def repeated_windows(texts: list[bytes], leads: np.ndarray) -> list[np.ndarray]:
    """For each text, aligned ``leads`` bytes into it: which windows another text has as well.

    The collection transform, column by column from the last: ``order`` sorts the texts by
    their suffixes from the current column on, and ``shared`` holds the column where each
    suffix stops being equal to the one before it.
    """
    width = REACH + LENGTH
    symbols = np.full((width, len(texts)), -1, np.int16)
    for number, text in enumerate(texts):
        first = REACH - leads[number]
        symbols[first: first + len(text), number] = np.frombuffer(text, np.uint8)
    order, shared = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int64)
    found = np.zeros((REACH + 1, len(texts)), bool)
    shared[:] = width
    for column in range(width - 1, -1, -1):
        inserted = symbols[column][order]
        moved = np.argsort(inserted, kind="stable")
        inserted, order = inserted[moved], order[moved]
        # What two suffixes share is the least that lies between their places before.
        until = np.minimum.reduceat(shared, moved + 1) if len(moved) else shared[:0]
        following = (inserted[1:] == inserted[:-1]) & (inserted[1:] >= 0)
        shared[1:-1] = np.where(following, until[:-1], column)
        shared[0] = shared[-1] = column
        if column <= REACH:
            same = shared[1:-1] - column >= LENGTH
            found[column, order[1:][same]] = found[column, order[:-1][same]] = True
    return [found[REACH - lead: REACH - lead + len(text) - LENGTH + 1, number]
            for number, (text, lead) in enumerate(zip(texts, leads))]


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of repeated windows in the runs of each anchor; rows come sorted by anchor."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(list(rows["part"]), rows["lead"].to_numpy())
        out = [(run, anchor, first, last) for run, anchor, flags in zip(rows["run"], rows["anchor"], found)
               for first, last in zip(*_stretches(flags))]
        return pd.DataFrame(out, columns=["run", "anchor", "first", "last"])

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        whole = (held["anchor"] != held["anchor"].iloc[-1]).to_numpy() if len(held) else []
        if sum(whole) >= 4000:
            yield compare(held[whole])
            held = held[~whole]
    if held is not None and len(held):
        yield compare(held)


def _counted_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash of every window of runs whose anchor has too many for one task."""
    for batch in batches:
        for run, anchor, part in zip(batch["run"], batch["anchor"], batch["part"]):
            sums = prefix_sums(VALUES.take(np.frombuffer(part, np.uint8)))
            starts = np.arange(len(part) - LENGTH + 1)
            yield pd.DataFrame({"run": run, "anchor": anchor, "first": starts,
                                "window": span_hashes(sums, starts, starts + LENGTH).view(np.int64)})


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, runs in zip(batch["text"], batch["runs"]):
            raw = text.encode("utf-8")
            out += [(r["anchor"], r["run"], r["lead"], r["many"], raw[r["start"]: r["start"] + r["size"] + LENGTH - 1])
                    for r in runs]
        yield pd.DataFrame(out, columns=["anchor", "run", "lead", "many", "part"])


def repeated_stretches(docs: DataFrame, most: int = MOST) -> DataFrame:
    """``doc_id, text_hash, first, last``: windows of ``docs`` that begin repeated strings.

    ``docs`` holds doc_id, text_hash and text; rows equal in the first two have one text.
    """
    runs = docs.mapInArrow(_runs, RUN)
    repeated = stored(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    places = stored(runs.join(repeated, "anchor"), "repeated-runs")
    # Equal runs are repeated throughout; one of each stands for them among the others.
    distinct = places.groupBy("anchor", "run").agg(
        F.count("*").alias("n"), F.min_by(F.struct("doc_id", "text_hash", "start", "lead", "size"), "start").alias("one"))
    distinct = stored(distinct, "distinct-runs")
    mixed_runs = distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchor")
    wanted = mixed_runs.select(
        F.col("one.doc_id"), F.col("one.text_hash"), F.struct(
            "anchor", "run", "one.lead", "one.start", "one.size", (F.col("kinds") > most).alias("many")).alias("r"))
    by_text = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list("r").alias("runs"))
    texts = docs.dropDuplicates(["doc_id", "text_hash"]).join(by_text, ["doc_id", "text_hash"]).select("text", "runs")
    parts = stored(texts.mapInPandas(_parts, "anchor long, run long, lead int, many boolean, part binary"), "run-parts")

    stretch = "run long, anchor long, first long, last long"
    compared = parts.where("not many").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compared, stretch)
    windows = parts.where("many").mapInPandas(_counted_windows, "run long, anchor long, first long, window long")
    often = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = windows.join(often, ["anchor", "window"]).select("run", "anchor", "first", (F.col("first") + 1).alias("last"))
    equal = distinct.where("n > 1").select("run", "anchor", F.lit(0).cast("long").alias("first"),
                                           F.col("one.size").cast("long").alias("last"))
    found = equal.union(compared).union(counted)
    return places.join(found, ["anchor", "run"]).select(
        "doc_id", "text_hash", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, stretches in zip(batch["doc_id"], batch["text"], batch["stretches"]):
            raw, kept, end, spans = text.encode("utf-8"), [], 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in (stretches if stretches is not None else ())):
                if first > end or not spans:
                    kept.append(raw[end:first])
                    spans += 1
                end = max(end, last + LENGTH - 1)
            left = b"".join([*kept, raw[end:]])
            out.append((doc_id, len(raw), len(raw) - len(left), spans, left))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_spans(docs: DataFrame, most: int = MOST) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what is left of each text, as bytes."""
    named = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Null ids are told apart by their texts alone.
    named = named.withColumn("doc_id", F.coalesce("id", F.lit(-1))).withColumn("text_hash", F.xxhash64("text"))
    stretches = repeated_stretches(named.drop("id"), most).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("stretches"))
    joined = named.join(stretches, ["doc_id", "text_hash"], "left")
    return joined.select(F.col("id").alias("doc_id"), "text", "stretches").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
