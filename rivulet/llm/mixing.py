"""Mix sources to target weights.

Capped water-filling sets how many words each source gives: sources share the budget by
weight, a source that would repeat more than ``max_epochs`` times is held at that, and what
it cannot take is shared by weight among the others until no source is above its cap.

Documents then repeat whole: each one as often as its source's whole number of epochs, and
a seeded part of them more often, so that the source's words meet its target. A document that
alone has more words than are missing is not in that part; the others may then be taken several
times, up to ``max_epochs`` in all. Which part is set by a hash of the document and a per-source
histogram of hash buckets, so no source is ever sorted or held in one task, and reruns choose the
same documents.

Null text has no words. Null sources form one source of their own. Sources without words get a target of
0. An empty table gives an empty mix. Columns of the input pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rivulet.llm.text import words
from rivulet.workspace import stored

# Hash buckets per source; a source misses its target by half a bucket's words at most.
BUCKETS = 4096


def ranked(keys: DataFrame, *order: Column) -> DataFrame:
    """``keys`` with ``rank`` 0, 1, ... in ``order``, numbered without gathering them in one task."""
    placed = stored(keys.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("_at", 33)
    # One row for each partition of the sort.
    before = placed.groupBy(part.alias("_part")).count().select(
        "_part", (F.sum("count").over(W.orderBy("_part")) - F.col("count")).alias("_before"))
    return (placed.withColumn("_part", part).join(before, "_part")
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_before"))


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give ``sources`` (source, ...) the weights of ``cycle`` in turn, by code point, null last."""
    numbered = ranked(sources, F.col("source").asc_nulls_last())
    place = F.array(*[F.lit(float(w)) for w in cycle])
    return numbered.withColumn("weight", place[(F.col("rank") % len(cycle)).cast("int")]).drop("rank")


def water_filled(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, size, weight): words that each source gives.

    The budget is the sum of all sizes. Each round is one aggregate over the sources, whose
    single row sets the level (words for each unit of weight) of the next.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        held = F.col("weight") * level > cap
        free, rest = sources.agg(
            F.sum(F.when(~held, F.col("weight"))),
            F.sum("size") - F.coalesce(F.sum(F.when(held, cap)), F.lit(0.0)),
        ).first()
        new = rest / free if free else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def repetition_plan(histogram: DataFrame, targets: DataFrame, max_epochs: float) -> DataFrame:
    """Add to ``targets`` (source, whole, missing, ...) how often documents repeat beyond ``whole`` times.

    ``histogram`` (source, _bucket, words) counts the documents that are small enough for what is
    missing. They all come ``more`` times again, and once more up to bucket ``last``.
    """
    by_source = W.partitionBy("source")
    pool, upto = F.sum("words").over(by_source), F.sum("words").over(by_source.orderBy("_bucket"))
    known = histogram.join(targets.select(F.col("source").alias("_s"), "whole", "missing"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    placed = known.withColumns({"pool": pool, "middle": upto - F.col("words") / 2})
    room = F.lit(float(max_epochs)) - F.col("whole")
    placed = placed.withColumn("more", F.least(F.floor(F.col("missing") / F.col("pool")), room))
    rest = F.when(F.col("more") < room, F.col("missing") - F.col("more") * F.col("pool")).otherwise(0.0)
    return placed.groupBy("source").agg(F.max("more").alias("more"), F.coalesce(
        F.max(F.when(F.col("middle") <= rest, F.col("_bucket"))), F.lit(-1)).alias("last"))


def mixed(docs: DataFrame, n_words: Column, text_hash: Column, cycle: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3.0,
          seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, source, ...) with ``_source_size``, ``_target`` and ``_repeats``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_hash), F.lit(BUCKETS)).cast("int")
    placed = docs.withColumns({"_bucket": bucket, "_words": n_words})
    sizes = stored(placed.groupBy("source").agg(F.sum("_words").alias("size")), "mix-sizes")
    filled = water_filled(stored(cycled_weights(sizes, cycle), "mix-sources"), max_epochs)
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    targets = stored(filled.withColumn("whole", F.floor(epochs)).withColumn("missing", F.col("target") - F.col("whole") * F.col("size")), "mix-targets")

    plan = targets.select(F.col("source").alias("_s"), F.col("size").alias("_source_size"), F.col("target").alias("_target"),
                          F.col("whole").alias("_whole"), F.col("missing").alias("_missing"))
    known = placed.join(plan, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    fits = (F.col("_words") > 0) & (F.col("_words") <= F.col("_missing"))
    histogram = stored(known.where(fits).groupBy("source", "_bucket").agg(F.sum("_words").alias("words")), "mix-histogram")
    further = stored(repetition_plan(histogram, targets, max_epochs), "mix-plan").select(
        F.col("source").alias("_s"), F.col("more").alias("_more"), F.col("last").alias("_last"))
    again = F.when(fits, F.coalesce("_more", F.lit(0)) + (F.col("_bucket") <= F.coalesce("_last", F.lit(-1))).cast("int")).otherwise(0)
    return (known.join(further, F.col("source").eqNullSafe(F.col("_s")), "left")
            .withColumn("_repeats", (F.col("_whole") + again).cast("long"))
            .drop("_s", "_bucket", "_words", "_whole", "_missing", "_more", "_last"))


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken."""
    narrow = docs.select("doc_id", "source", F.xxhash64("text").alias("hash"),
                         F.size(words(F.col("text"))).cast("long").alias("size"))
    return mixed(stored(narrow, "mix-sizes"), F.col("size"), F.col("hash"), **settings).select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * F.col("_repeats")).cast("long").alias("taken"), "source", F.col("_repeats").alias("repeats"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered by ``repetition``."""
    taken = mixed(docs, F.size(words(F.col("text"))).cast("long"), F.xxhash64("text"), **settings).where("_repeats > 0")
    times = F.sequence(F.lit(1), F.col("_repeats").cast("int"))
    return taken.withColumn("repetition", F.explode(times)).drop("_source_size", "_target", "_repeats")
