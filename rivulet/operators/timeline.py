"""What came before or after a row of the same key, where one key may hold a third of all rows.

A window over all rows of such a key would be the work of one task. Here time (or any whole
number that orders the rows) is cut into spans. Windows over rows stay within one key and span;
what lies beyond a span's borders comes from one row for each key and span, built by aggregates
that Spark combines before the shuffle. Nothing pairs the rows of a key with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def _span(at: str, span: int) -> Column:
    return F.floor(F.col(at) / span).cast("bigint").alias("_span")


def with_next(rows: DataFrame, keys: Sequence[str], at: str, value: str, span: int, name: str = "next", ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the next row of the same ``keys`` by ``at``, null for the last.

    ``at``, together with the columns ``ties``, is unique within a key. Rows with a null key
    follow no other row.
    """
    placed = rows.withColumn("_span", _span(at, span))
    first = F.min(F.struct(at, *ties, F.col(value).alias("_value"))).alias("_first")
    borders = placed.groupBy(*keys, "_span").agg(first).select(
        *keys, "_span", F.lead("_first._value").over(W.partitionBy(*keys).orderBy("_span")).alias("_beyond"))
    inside = W.partitionBy(*keys, "_span").orderBy(at, *ties)
    last = F.lead(F.lit(True)).over(inside).isNull()
    found = placed.withColumns({"_last": last, "_inside": F.lead(value).over(inside)}).join(borders, [*keys, "_span"], "left")
    return found.select(*rows.columns, F.when(F.col("_last"), F.col("_beyond")).otherwise(F.col("_inside")).alias(name))


def with_latest(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, span: int, name: str = "latest") -> DataFrame:
    """``rows`` with ``name``: the latest of ``events`` with the same ``keys`` that is not after the row.

    ``name`` is a struct of ``at`` and the other columns of ``events`` in their order, by which
    ties in ``at`` go to the greatest. It is null where no event came before.
    """
    where = [*keys, "_span"]
    others = [c for c in events.columns if c not in (*keys, at)]
    known = events.dropna(subset=[*keys, at]).select(*keys, at, _span(at, span), F.struct(at, *others).alias("_event"))
    asked = rows.select(*keys, _span(at, span)).distinct()
    # The last event of each span, carried on to the spans that have rows.
    latest = known.groupBy(*where).agg(F.max("_event").alias("_last")).join(asked.withColumn("_asked", F.lit(True)), where, "full")
    earlier = W.partitionBy(*keys).orderBy("_span").rowsBetween(W.unboundedPreceding, -1)
    carried = latest.withColumn("_carried", F.max("_last").over(earlier)).where("_asked").select(*where, "_carried")
    # Events of the same span as a row are ordered together with the rows.
    near = known.join(asked, where, "left_semi").withColumn("_row", F.lit(None))
    placed = rows.select(*keys, at, _span(at, span), F.struct(*rows.columns).alias("_row")).withColumn("_event", F.lit(None))
    until = W.partitionBy(*where).orderBy(at, F.col("_row").isNotNull()).rowsBetween(W.unboundedPreceding, W.currentRow)
    found = placed.unionByName(near).withColumn("_event", F.max("_event").over(until)).where("_row is not null")
    return found.join(carried, where, "left").select("_row.*", F.coalesce("_event", "_carried").alias(name))
