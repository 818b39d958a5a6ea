"""Allow or block web pages by rules on hosts and path prefixes.

A rule ``(host, path, verdict)`` fits every URL on its host, or on a host below it, whose path
starts with the rule's path. Of several rules that fit, the longest (host and path together)
decides; of equally long ones, that with the longer host, and at last ``block``. Where no rule
fits, a page is blocked if a whole word of its host (``free-bets.example.net``) names unwanted
content, and allowed otherwise.

URLs are looked up like in public lists of unsafe sites. Each one is expanded into expressions
of a host suffix and a path prefix, one for each *shape* (labels in the host, characters in the
path) that any rule has, so that long hosts and paths cost no more than short ones. Expressions
meet rules by the first 32 bits of their SHA-256 digest, and the whole digest then confirms the
match. Spark sends a small rule table to all tasks and shuffles a large one; each rule is there
``SALTS`` times, so that an expression that most URLs have (``com/``) is not joined in one task.

The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case;
the path follows up to ``?`` or ``#``. A null URL, or one without ``://``, has an empty host and
path and fits no rule. Repeated rows are judged one by one and all stay. Rules without a host
or with an unknown verdict are an error of the caller and match nothing; a null path counts as
empty. Without rules, or without pages, the result has the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 8
VERDICTS = ("allow", "block")  # of equal rules, the later verdict here wins

# Words in the names of sites for adults, gambling, drug sales, advertising and spam.
UNWANTED = (
    "ads", "adult", "adserver", "bet", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling",
    "hentai", "jackpot", "lottery", "nude", "nudes", "pharma", "pills", "poker", "porn", "porno", "sex", "slots",
    "spam", "tracker", "viagra", "warez", "xxx",
)


def host(url: Column) -> Column:
    """Host of ``url`` with A-Z in lower case, or an empty text."""
    return _lower(F.regexp_extract(_known(url), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """Path of ``url`` without query and fragment, or an empty text."""
    return F.regexp_extract(_known(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _lower(name: Column) -> Column:
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def _known(url: Column) -> Column:
    return F.coalesce(url, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def with_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url",
                  unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``pages`` with ``_host``, ``_path``, ``_rule`` (host and path, or null) and ``_verdict``.

    ``rules`` has the columns host, path and verdict. ``unwanted`` holds the host words
    that block a page which no rule fits. Only columns that the caller goes on to use are
    shuffled; any that ``pages`` has under one of the four new names are replaced.
    """
    known = rules.where(F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")).select(
        _lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    # Compared from left to right.
    rank = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                    "verdict", F.concat("host", "path").alias("rule"))
    digest = _digest(F.col("host"), F.col("path"))
    lookup = known.select(_short(digest).alias("short"), digest.alias("rule_digest"), rank.alias("found"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    shape = F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size"))
    shapes = known.agg(F.collect_set(shape)).scalar()

    names = [c for c in pages.columns if c not in ("_host", "_path", "_rule", "_verdict")]
    inputs = {f"in_{i}": name for i, name in enumerate(names)}
    address = F.col(f"`{url}`")
    read = pages.select(*[F.col(f"`{name}`").alias(c) for c, name in inputs.items()], host(address).alias("host"),
                        path(address).alias("path"), F.monotonically_increasing_id().alias("row"), shapes.alias("shapes"))
    asked = read.select("*", F.explode_outer("shapes").alias("shape"), (F.col("row") % SALTS).cast("int").alias("salt"))
    asked = asked.withColumn("digest", _digest(F.expr("substring_index(host, '.', -shape.labels)"),
                                               F.expr("substring(path, 1, shape.size)")))
    met = asked.withColumn("short", _short(F.col("digest"))).join(lookup, ["short", "salt"], "left")
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found")))
    judged = met.groupBy("row").agg(*[F.first(c).alias(c) for c in (*inputs, "host", "path")], best.alias("best"))
    named = F.arrays_overlap(F.split("host", "[^a-z0-9]+"), F.array(*map(F.lit, unwanted)).cast("array<string>"))
    return judged.select(*[F.col(c).alias(name) for c, name in inputs.items()], F.col("host").alias("_host"),
                         F.col("path").alias("_path"), F.col("best.rule").alias("_rule"),
                         F.coalesce("best.verdict", F.when(named, "block").otherwise("allow")).alias("_verdict"))
