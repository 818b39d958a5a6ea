"""Remove a site's boilerplate lines.

A line is boilerplate on a site if more than ``max_ratio`` of the site's pages hold it, and
``min_pages`` of them at least, as a line on one or two pages is no pattern yet. Lines are
compared without white space at their ends; blank lines never count. Pages with the same
lines count as one, so that copies of a page do not turn its own lines into boilerplate.

Null text stays null and counts as a page without lines. Null sites form a site of their
own. An empty table gives an empty result. Columns of the input pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text import lines
from rivulet.workspace import stored

MAX_RATIO = 0.1
MIN_PAGES = 3

# Elements that hold no text of their own, and elements that end a line.
HIDDEN = "(?is)<(script|style|head)\\b.*?</\\1\\s*>|<!--.*?-->"
BREAKS = "(?i)<(/?(p|div|li|ul|ol|nav|article|section|header|footer|h[1-6]|table|tr|title|body)|br)\\b[^>]*>"


def _trimmed_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def host(url: Column) -> Column:
    """The host name of an absolute URL in lower case; null if it has none."""
    name = F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", name)


def html_lines(html: Column) -> Column:
    """Visible text of a page, one line for each block element."""
    broken = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(broken, "<[^>]*>", ""), "\\s*\n\\s*", "\n"))


def boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``_site, _drop``: hashes of each site's boilerplate lines; ``pages`` holds _site and _text.

    A site has at most (its mean number of lines a page) / ``max_ratio`` of them.
    """
    held = F.array_remove(F.array_distinct(F.transform(lines(F.col("_text")), _trimmed_hash)), F.xxhash64(F.lit("")))
    different = stored(pages.select("_site", held.alias("_held")).distinct(), "site-pages")
    total = different.groupBy("_site").agg(F.count("*").alias("_pages"))
    counted = different.select("_site", F.explode("_held").alias("_line")).groupBy("_site", "_line").agg(F.count("*").alias("_n"))
    return (counted.where(F.col("_n") >= min_pages)
            .join(total.withColumnRenamed("_site", "_t"), F.col("_site").eqNullSafe(F.col("_t")))
            .where(F.col("_n") > max_ratio * F.col("_pages"))
            .groupBy("_site").agg(F.collect_list("_line").alias("_drop")))


def without_boilerplate(pages: DataFrame, site: Column, text: Column, max_ratio: float = MAX_RATIO,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with ``_kept`` (text without boilerplate lines), ``_lines`` and ``_removed`` counts."""
    named = pages.withColumn("_site", site).withColumn("_text", text)
    found = stored(boilerplate_lines(named.select("_site", "_text"), max_ratio, min_pages), "site-lines")
    # Stored, so that the planner knows the size: it sends a small table to the pages, and
    # otherwise joins by site and splits large sites.
    joined = named.join(found.withColumnRenamed("_site", "_s"), F.col("_site").eqNullSafe(F.col("_s")), "left")
    kept = F.filter(lines(F.col("_text")), lambda x: ~F.array_contains("_drop", _trimmed_hash(x)))
    cut = joined.withColumn("_left", F.when(F.col("_drop").isNotNull() & F.col("_text").isNotNull(), kept))
    changed = F.col("_left").isNotNull()
    n_lines = F.when(F.col("_text").isNotNull(), F.size(lines(F.col("_text")))).otherwise(0).cast("long")
    return (cut.withColumn("_kept", F.when(changed, F.array_join("_left", "\n")).otherwise(F.col("_text")))
            .withColumn("_lines", n_lines)
            .withColumn("_removed", F.when(changed, n_lines - F.size("_left")).otherwise(0).cast("long"))
            .drop("_s", "_drop", "_left", "_site", "_text"))
