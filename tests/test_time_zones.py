"""Day, hour and timestamp results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.plans import cdc, collector, logs

JOBS = [
    (logs.new_visitors_by_day, None),
    (logs.log_reject_counts_by_day, None),
    (collector.request_outcomes_by_day, None),
    (cdc.cdc_change_counts_by_hour, "hour"),
    (cdc.cdc_typed_table, "create_time"),
    (cdc.cdc_start_latest, None),
    (cdc.cdc_point_in_time_table, None),
]


def _rows(df, ts_col):
    if ts_col == "hour":
        df = df.withColumn("hour", F.unix_seconds("hour"))
    elif ts_col:
        df = df.withColumn(ts_col, F.col(ts_col).cast("string"))
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,ts_col", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_result_in_any_session_zone(spark, small, job, ts_col):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(job(spark, small), ts_col)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _rows(job(spark, small), ts_col)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == shifted
