"""Column helpers: UTC days and hours, epoch conversion, URL params, JSON text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions.json import PERMISSIVE, json_object_text, variant_text
from rivulet.functions.time import epoch_millis_to_utc_ntz, utc_day, utc_hour
from rivulet.functions.urls import applog_param, request_outcome


def test_epoch_millis_cut_to_seconds(spark):
    rows = spark.createDataFrame([(1650703844999,), (0,), (-1,), (None,)], "ms BIGINT")
    got = [r.t for r in rows.select(epoch_millis_to_utc_ntz(F.col("ms")).alias("t")).collect()]
    assert got == [
        dt.datetime(2022, 4, 23, 8, 50, 44), dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59), None
    ]


def test_utc_day_and_hour_near_midnight(spark):
    df = spark.createDataFrame([(1717199999,), (1717200000,)], "s BIGINT").select(
        F.timestamp_seconds("s").alias("ts")
    )
    got = df.select(utc_day(F.col("ts")).alias("d"), F.unix_seconds(utc_hour(F.col("ts"))).alias("h")).collect()
    assert [(r.d, r.h) for r in got] == [("2024-05-31", 1717196400), ("2024-06-01", 1717200000)]


def test_applog_param_and_outcome(spark):
    urls = [
        ("/applog?param=a+b%20c", "a b c", "logged"),
        ("/applog?x=1&param=&y=2", "", "logged"),
        ("/applog?param", "", "logged"),
        ("/applog?params=1", None, "no_param"),
        ("/applog?param=%E4%BD%A0", "你", "logged"),
        ("/applog?param=%E4%B", None, "bad_escape"),
        ("/applog/?param=a", None, "other_path"),
        ("/APPLOG?param=a", None, "other_path"),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in urls], "url STRING")
    got = df.select(applog_param(F.col("url")).alias("v"), request_outcome(F.col("url")).alias("o")).collect()
    assert [(r.v, r.o) for r in got] == [(v, o) for _, v, o in urls]


def test_variant_text_and_object_text(spark):
    lines = ['{"a":"x","b":1,"c":{"d":null,"e":[1]},"f":null,"g":true}']
    df = spark.createDataFrame([(v,) for v in lines], "value STRING").select(
        F.from_json("value", "a VARIANT, b VARIANT, c VARIANT, f VARIANT, g VARIANT, h VARIANT", PERMISSIVE).alias("r")
    )
    r = df.select(
        *[variant_text(F.col(f"r.{k}")).alias(k) for k in "abcfgh"], json_object_text(F.col("r.c")).alias("obj")
    ).first()
    assert (r.a, r.b, r.f, r.g, r.h) == ("x", "1", None, "true", None)
    assert r.c == '{"d":null,"e":[1]}'
    assert r.obj == '{"e":[1]}'


def test_kafka_positions_are_unique_and_ordered_per_partition(spark):
    from rivulet.sources.topics import kafka_seq

    df = spark.createDataFrame([(p, o) for p in range(3) for o in (0, 1, 5, 1 << 40)], "partition INT, offset BIGINT")
    rows = df.select("partition", "offset", kafka_seq(F.col("partition"), F.col("offset"))).collect()
    assert len({r.seq for r in rows}) == len(rows)
    for p in range(3):
        mine = sorted((r.offset, r.seq) for r in rows if r.partition == p)
        assert [s for _, s in mine] == sorted(s for _, s in mine)


def test_kafka_positions_never_collide(spark):
    from rivulet.sources.topics import kafka_seq

    df = spark.createDataFrame([(1024, 5), (0, 6)], "partition INT, offset BIGINT")
    assert df.select(kafka_seq(F.col("partition"), F.col("offset"))).distinct().count() == 2
    beyond = spark.createDataFrame([(1 << 16, 1)], "partition INT, offset BIGINT")
    with pytest.raises(Exception, match="out of range"):
        beyond.select(kafka_seq(F.col("partition"), F.col("offset"))).collect()


def test_files_are_ordered_by_number(spark):
    from rivulet.sources.tables import file_number

    names = ["part-99999-a.parquet", "part-100000-a.parquet", "other.parquet"]
    df = spark.createDataFrame([(n,) for n in names], "name STRING").select(file_number(F.col("name")).alias("n"))
    assert [r.n for r in df.collect()] == [99999, 100000, 0]


def test_stored_values_survive_a_restart(spark, tmp_path):
    from rivulet.workspace import read_if_present, read_or_store

    path = str(tmp_path / "start_moment")
    assert read_if_present(spark, path) is None
    first = read_or_store(spark, path, lambda: spark.range(1).select(F.lit(1).alias("moment")))
    again = read_or_store(spark, path, lambda: spark.range(1).select(F.lit(2).alias("moment")))
    assert first.first().moment == again.first().moment == 1
