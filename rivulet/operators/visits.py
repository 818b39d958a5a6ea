"""Visits and sessions of devices, from parsed log records.

A device may send a third of all records, so no step sorts or windows the records of a device.
They are first reduced to one row for each device and ``SPAN`` of time, which Spark combines
before the shuffle. As a span is shorter than ``IDLE``, only its first and last record can border
on a pause. Windows then run over the spans of a device, whose number depends on the time alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rivulet.functions.json import object_member_text, variant_is_object
from rivulet.operators.logs import valid_records

# A pause longer than this ends a visit or session.
IDLE = dt.timedelta(minutes=30)
SPAN = dt.timedelta(minutes=10)


def _span() -> Column:
    return F.floor(F.unix_seconds("received_at") / int(SPAN.total_seconds())).alias("span")


def page_views(parsed: DataFrame) -> DataFrame:
    """``seq, mid, received_at, page_id, entry`` of every valid record whose page is an object.

    ``entry`` tells that the view came from no other page.
    """
    page = F.col("page_v")
    return valid_records(parsed).where(variant_is_object(page)).select(
        "seq", "mid", "received_at", object_member_text(page, "page_id").alias("page_id"),
        (F.coalesce(object_member_text(page, "last_page_id"), F.lit("")) == "").alias("entry"))


def view_spans(views: DataFrame) -> DataFrame:
    """``mid, span, first_at, last``: the first time and the last view of each device and span."""
    return views.groupBy("mid", _span()).agg(
        F.min("received_at").alias("first_at"), F.max(F.struct("received_at", "seq", "entry", "page_id")).alias("last"))


def merged_spans(spans: DataFrame) -> DataFrame:
    """Spans that were built in parts, each as one."""
    return spans.groupBy("mid", "span").agg(F.min("first_at").alias("first_at"), F.max("last").alias("last"))


def decided(horizon: Column) -> Column:
    """Whether all views within ``IDLE`` of a span's last one are known, given all up to ``horizon``."""
    return F.col("last.received_at") < horizon - F.lit(IDLE)


def bounces(spans: DataFrame, horizon: Column) -> DataFrame:
    """Decided entry views that no view of their device follows within ``IDLE``: ``seq, mid, received_at, page_id``."""
    following = F.lead("first_at").over(W.partitionBy("mid").orderBy("span"))
    last = spans.withColumn("following", following).where(decided(horizon) & F.col("last.entry"))
    alone = F.col("following").isNull() | (F.col("following") > F.col("last.received_at") + F.lit(IDLE))
    return last.where(alone).select("last.seq", "mid", "last.received_at", "last.page_id")


def sessions(parsed: DataFrame) -> DataFrame:
    """Sessions of each device: records that follow each other within ``IDLE``.

    ``mid, started_at, ended_at, records, entry_page, exit_page``; the pages are those of the
    first and last record that has one.
    """
    page_id = object_member_text(F.col("page_v"), "page_id")
    rows = valid_records(parsed).select("mid", "received_at", F.when(page_id.isNotNull(), F.struct("received_at", "seq", page_id.alias("page_id"))).alias("page"))

    def totals(at: str, until: str, first: str, last: str, records: Column) -> list[Column]:
        return [F.min(at).alias("started_at"), F.max(until).alias("ended_at"), records.alias("records"),
                F.min(first).alias("first_page"), F.max(last).alias("last_page")]

    spans = rows.groupBy("mid", _span()).agg(*totals("received_at", "received_at", "page", "page", F.count("*")))
    by_device = W.partitionBy("mid").orderBy("span")
    pause = F.col("started_at") > F.lag("ended_at").over(by_device) + F.lit(IDLE)
    numbered = spans.withColumn("pause", F.coalesce(pause, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("pause").over(by_device))
    whole = numbered.groupBy("mid", "session").agg(*totals("started_at", "ended_at", "first_page", "last_page", F.sum("records")))
    return whole.select("mid", "started_at", "ended_at", "records", F.col("first_page.page_id").alias("entry_page"),
                        F.col("last_page.page_id").alias("exit_page"))
