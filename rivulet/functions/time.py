"""Time helpers that give UTC results whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant as ``yyyy-MM-dd`` text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd")


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, as a TIMESTAMP."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def epoch_millis_to_utc_ntz(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP_NTZ holding the UTC wall time, cut to whole seconds.

    Integer arithmetic on a TIMESTAMP_NTZ origin keeps the result exact and independent
    of the session time zone; times before 1970 round down to the earlier second.
    """
    millis = ms.cast("bigint")
    secs = F.floor(millis / F.lit(1000))
    return F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_moment(moment) -> Column:
    """A ``datetime`` read as UTC wall time, as a TIMESTAMP instant."""
    text = moment.strftime("%Y-%m-%d %H:%M:%S") + "+00:00"
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ssXXX")
