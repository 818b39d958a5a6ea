"""Align the tokens that two tokenizers make of the same texts.

Equal texts are one text: documents are shuffled by their full text, and each distinct text is
encoded once, with a space before it. Where tokens of both kinds end at the same byte, a *group*
ends. Two tokens that share a byte are a *link*; links are counted by their pair of ids over the
whole corpus, each as often as documents hold its text. What was measured for a text is then
joined to the documents.

Texts are kept as blocks of token ids, from which their places follow. The counts of all pairs
are sent to the blocks ``PAIRS`` at a time, so that no token is ever shuffled. A corpus needs
several such passes only if it has more pairs; their number grows far slower than its texts.

Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros, and empty
groups. Repeated rows are measured each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.vocabularies import Vocabulary, byte_level, pieces
from rivulet.workspace import run_folder, stored

BLOCK = 2 << 20  # characters
PAIRS = 4_000_000
COMMON = 1000

# One row for each block of texts, and rows that hold only pairs and how many links have them.
BLOCKS = ("text_ids array<string>, copies array<long>, n_a array<long>, n_b array<long>, a binary, b binary,"
          "pairs array<long>, links array<long>")
ALIGNED = "text_id string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string"
COUNTED = "text_id string, n_best long, count_sum long"


class Alignment:
    """Links and groups of a run of texts, given as token ids, one text after another."""

    def __init__(self, one: Vocabulary, two: Vocabulary, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray):
        self.a, self.b, self.n_a, self.n_b = a, b, n_a, n_b
        self.end_a, self.end_b = np.cumsum(one.sizes[a]), np.cumsum(two.sizes[b])
        cuts = np.sort(np.concatenate([self.end_a, self.end_b]), kind="stable")
        ends = np.append(cuts[1:] != cuts[:-1], True)[:len(cuts)]
        both = np.append(False, cuts[1:] == cuts[:-1])[:len(cuts)][ends]
        self.cuts = cuts[ends]
        self.common = self.cuts[both]
        self.linked_b = b[np.searchsorted(self.end_b, self.cuts)].astype(np.int64)
        self.pairs = a[np.searchsorted(self.end_a, self.cuts)].astype(np.int64) << 32 | self.linked_b
        text_ends = np.append(0, self.end_a)[np.cumsum(n_a)]
        self.link_ends = np.searchsorted(self.cuts, text_ends, "right")
        self.group_ends = np.searchsorted(self.common, text_ends, "right")

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over the links of each text."""
        return np.diff(np.append(0, np.cumsum(values))[np.append(0, self.link_ends)])

    def groups(self) -> Iterator[str]:
        """Groups of each text: ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(self.common, self.end_a), np.searchsorted(self.common, self.end_b)
        cells = np.zeros(len(self.a) + len(self.b), "S11")
        for ids, own, other, side, close in ((self.a, group_a, group_b, "left", "|"), (self.b, group_b, group_a, "right", ";")):
            names = np.array([[f"{i}," for i in range(ids.max(initial=0) + 1)], [f"{i}{close}" for i in range(ids.max(initial=0) + 1)]], cells.dtype)
            last = np.append(own[1:] != own[:-1], True)[:len(own)].astype(int)
            cells[np.arange(len(ids)) + np.searchsorted(other, own, side)] = names[last, ids]
        start = 0
        for end in np.cumsum(self.n_a + self.n_b):
            yield cells[start:end].tobytes().translate(None, b"\0")[:-1].decode()
            start = end


def _counted(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``pairs`` once, with the sum of its ``links``."""
    order = np.argsort(pairs)
    first = np.flatnonzero(np.append(True, np.diff(pairs[order]) != 0)[:len(pairs)])
    return pairs[order][first], np.add.reduceat(links[order], first) if len(first) else links


def _encoder(path_a: str, path_b: str):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, two = byte_level(path_a), pieces(path_b)
        rows, size, met = [], 0, []

        def packed() -> pd.DataFrame:
            text_ids, copies, a, b = zip(*rows)
            copies, n_a, n_b = np.array(copies), np.array([len(x) for x in a]), np.array([len(x) for x in b])
            a, b = np.concatenate(a), np.concatenate(b)
            found = Alignment(one, two, a, b, n_a, n_b)
            met.append(np.unique(found.pairs, return_counts=True))
            more = np.repeat(copies, np.diff(np.append(0, found.link_ends))) - 1
            met.append((found.pairs[more > 0], more[more > 0]))
            if sum(len(x) for x, _ in met) > PAIRS:
                met[:] = [_counted(*map(np.concatenate, zip(*met)))]
            return row(text_ids, copies, n_a, n_b, *(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (a, b)), [], [])

        for batch in batches:
            for text_id, text, copies in zip(batch["text_id"], batch["text"], batch["copies"]):
                a, b = one.encode(text), two.encode(text)
                if a is None or b is None:
                    a, b = [], []
                rows.append((text_id, copies, np.array(a, one.kind), np.array(b, two.kind)))
                size += len(text)
                if size >= BLOCK:
                    yield packed()
                    rows, size = [], 0
        if rows:
            yield packed()
        if met:
            yield row(None, None, None, None, None, None, *_counted(*map(np.concatenate, zip(*met))))

    def row(*values) -> pd.DataFrame:
        return pd.DataFrame([values], columns=[field.split()[0] for field in BLOCKS.split(",")])

    return encode


def _alignments(blocks: Iterator[pd.DataFrame], path_a: str, path_b: str) -> Iterator[tuple[pd.Series, Alignment]]:
    one, two = byte_level(path_a), pieces(path_b)
    for batch in blocks:
        for _, row in batch.iterrows():
            n = [np.asarray(row[name]) for name in ("n_a", "n_b")]
            sizes = [int(x.sum()) * np.dtype(v.kind).itemsize for x, v in zip(n, (one, two))]
            a, b = (np.frombuffer(pa.decompress(row[name], size, "zstd", asbytes=True), v.kind)
                    for name, size, v in zip("ab", sizes, (one, two)))
            yield row, Alignment(one, two, a, b, *n)


def token_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The tokens of every distinct text of ``docs`` that isn't empty.

    ``path_a`` is a byte-level vocabulary and ``path_b`` a piece model; all tasks read both.
    """
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    named = texts.select(F.md5("text").alias("text_id"), "text", "copies")
    return stored(named.mapInPandas(_encoder(path_a, path_b), BLOCKS), "token-blocks")


def aligned_texts(blocks: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Numbers of tokens, groups and links of each text, and its groups of token ids."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, found in _alignments(batches, path_a, path_b):
            yield pd.DataFrame({
                "text_id": row["text_ids"], "copies": row["copies"], "n_a": row["n_a"], "n_b": row["n_b"],
                "n_groups": np.diff(np.append(0, found.group_ends)), "n_links": np.diff(np.append(0, found.link_ends)),
                "groups": list(found.groups())})

    return blocks.where("a is not null").drop("pairs", "links").mapInPandas(measure, ALIGNED)


def counted_texts(blocks: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """For each text, how many of its links are the commonest of their second id, and the sum of all their counts."""
    spark = blocks.sparkSession
    linked = blocks.select(F.inline(F.arrays_zip("pairs", "links")))
    counts = stored(linked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("links").alias("total")), "token-pairs")
    highest = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("total").alias("most")).toPandas()
    best = np.zeros(highest["b"].max() + 1 if len(highest) else 1, np.int64)  # one for each id of the vocabulary
    best[highest["b"]] = highest["most"]

    def counter(part: pd.DataFrame):
        pairs, totals = part["pair"].to_numpy(), part["total"].to_numpy()

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row, found in _alignments(batches, path_a, path_b):
                at = np.minimum(np.searchsorted(pairs, found.pairs), len(pairs) - 1)
                total = np.where(pairs[at] == found.pairs, totals[at], 0) if len(pairs) else found.pairs
                yield pd.DataFrame({"text_id": row["text_ids"], "n_best": found.by_text((total > 0) & (total == best[found.linked_b])),
                                    "count_sum": found.by_text(total)})

        return count

    parts = max(1, -(-counts.count() // PAIRS))
    folder = run_folder(spark, "token-counts")
    for part in range(parts):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toPandas().sort_values("pair")
        blocks.where("a is not null").drop("pairs", "links").mapInPandas(counter(rows), COUNTED).write.mode("append").parquet(folder)
    found = spark.read.schema(COUNTED).parquet(folder)
    return found.groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def with_measures(docs: DataFrame, measures: DataFrame) -> DataFrame:
    """``docs`` with ``_tokens``, a struct of the columns of ``measures``; null where a text has none.

    ``measures`` holds text_id and copies. A text that more than one in ``COMMON`` documents hold
    is sent to them, as there are no more than ``COMMON`` such texts; only the others are joined
    by a shuffle.
    """
    total = measures.agg(F.sum("copies")).first()[0] or 0
    found = measures.select(F.col("text_id").alias("_text_id"), F.struct(*measures.columns).alias("_tokens"))
    common = F.broadcast(found.where(F.col("_tokens.copies") * COMMON > total))
    empty = F.concat(F.lit("empty "), F.xxhash64(F.monotonically_increasing_id()))  # spread over all tasks
    keyed = docs.drop("_tokens").withColumn("_text_id", F.when(F.col("text") != "", F.md5("text")).otherwise(empty))
    rest = keyed.join(common, "_text_id", "left_anti").join(found, "_text_id", "left")
    return keyed.join(common, "_text_id").unionByName(rest).drop("_text_id")
