"""Helpers for the log collector's request URLs.

The app sends each log line URL-encoded in the ``param`` query argument of ``/applog``.
These helpers split a request target into path and query with string functions (the
target is relative, so URI parsers are of no use) and decode the argument with
``try_url_decode``, which yields NULL on a broken percent escape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collector's endpoint for app logs and the name of the argument that carries a line.
APPLOG_PATH = "/applog"
PARAM_NAME = "param"

# First `param` argument of a query string; a bare `param` without `=` is an empty value.
_PARAM_PRESENT = rf"(^|&){PARAM_NAME}(=|&|$)"
_PARAM_VALUE = rf"(?:^|&){PARAM_NAME}=([^&]*)"


def url_path(url: Column) -> Column:
    """Path of a request target: everything before the first ``?``."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """Query string of a request target, NULL when there is no ``?``."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, F.substr(url, pos + 1))


def _raw_param(url: Column) -> Column:
    query = url_query(url)
    return F.when(
        F.coalesce(query.rlike(_PARAM_PRESENT), F.lit(False)),
        F.regexp_extract(query, _PARAM_VALUE, 1),
    )


def applog_param(url: Column) -> Column:
    """The decoded log line carried by an ``/applog`` request, else NULL.

    NULL for other paths (the match is exact and case-sensitive), for requests without a
    ``param`` argument and for arguments with a broken percent escape. ``+`` and ``%20``
    decode to spaces; bytes decode as UTF-8.
    """
    return F.when(url_path(url) == F.lit(APPLOG_PATH), F.try_url_decode(_raw_param(url)))


def request_outcome(url: Column) -> Column:
    """What ingest makes of a request: logged, bad_escape, no_param or other_path."""
    raw = _raw_param(url)
    return (
        F.when(url_path(url) != F.lit(APPLOG_PATH), F.lit("other_path"))
        .when(raw.isNull(), F.lit("no_param"))
        .when(F.try_url_decode(raw).isNull(), F.lit("bad_escape"))
        .otherwise(F.lit("logged"))
    )
