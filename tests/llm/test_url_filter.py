"""URL rules against a plain search through all rules."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb

from rivulet.llm import jobs, url_filter

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, host string, _rule string"


def expected(url, rules):
    """Host, path, rule and verdict of ``url``."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[3], max(fits)[2]
    return host, path, None, "block" if set(host.replace("-", ".").split(".")) & set(url_filter.UNWANTED) else "allow"


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "own column", "old") for i, u in enumerate(urls)], PAGES).repartition(3)
    rows = url_filter.with_verdicts(pages, spark.createDataFrame(rules, RULES)).collect()
    assert all(r.host == "own column" for r in rows)
    return sorted((r.page_id, (r._host, r._path, r._rule, r._verdict)) for r in rows)


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(1)

    def host():
        return ".".join(rng.choices(["a", "b", "c", "", "Com", "é"], k=rng.randrange(1, 5)))

    def path():
        return rng.choice(["", "/"]) + "".join(rng.choices("ab/", k=rng.randrange(4)))

    urls = [rng.choice(["http://", "://", "x"]) + host() + path() + rng.choice(["", "?q=/a", "#://a", "?a#b"]) for _ in range(1500)]
    urls += [None, "", "://", "http://free-bets.test/x", "http://alphabets.test/x", "http://a.b/" + "a" * 200_000, "http://a\n.b/a\nb"]
    rules = {(h.lower(), p): v for h, p, v in [(host(), path(), rng.choice(url_filter.VERDICTS)) for _ in range(60)] if h}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    assert judged(spark, urls, rules) == [(i, expected(u, rules)) for i, u in enumerate(urls)]


def test_ties_repeated_rows_and_empty_tables(spark):
    rules = [("a.b", "/", "allow"), ("a.b", "/", "block"), ("b", "/xy", "allow"), ("a.b", None, "allow"), (None, "/", "block"), ("a.b", "/x", "?")]
    urls = ["http://a.b/xyz"] * 3
    assert [v for _, v in judged(spark, urls, rules)] == [("a.b", "/xyz", "a.b/", "block")] * 3
    assert [v for _, v in judged(spark, urls, [])] == [("a.b", "/xyz", None, "allow")] * 3
    assert judged(spark, [], rules) == []


def test_pages_equal_the_reference_sql(spark, small, odd):
    for root in (small, odd):
        duckdb.sql(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM '{Path(root) / 'pages.parquet'}'")
        sql = duckdb.sql(jobs.reference_sql("page_url_verdicts")).fetchall()
        rows = jobs.page_url_verdicts(spark, root).select("page_id", "host", "path", "rule", "verdict").collect()
        assert sorted(map(str, map(tuple, rows))) == sorted(map(str, sql))
