"""Find the licence of every file: from its own text, else from the nearest directory above.

Wherever a sentence or paragraph speaks of licences, as many words as a standard text has are
compared with it from there on, by the cosine of sparse TF-IDF vectors; document frequencies are
counted over all files. Thus a notice within a file and a whole licence file are both compared
with a text of their own length. A file takes the licence of its best match. "All rights
reserved" makes a file proprietary only if nothing matches. Other files inherit: every directory
takes the licence of the deepest directory at or above it that holds a licence file, found by
joining directories to their ancestors.

Null and empty texts have no licence of their own. Files with a null path inherit none.
Repeated rows get equal results. An empty table gives an empty result. Columns of the input
pass through unchanged.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.licence_texts import PROPRIETARY, RESERVED, TEXTS
from rivulet.workspace import stored

LEAST_COSINE = 0.6

CUES = re.compile(
    "licen[cs]|permission (?:is|to)|redistribution and use|free software|public domain|is provided .as.is|creative commons|mozilla public")
STARTS = re.compile(r"(?:^|[.!?:]\s|\n)[^\w\n]*(?=\w)|\n\W*\n\W*")
LICENCE_FILE = "(?i)^(un)?(licen[cs]e|copying|notice)([.-].*)?$"
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

_vocabulary = {w for texts in TEXTS.values() for t in texts for w in WORD.findall(t.lower())}


def openings(lower: str) -> list[list[str]]:
    """The words of a text in lower case from each sentence, line or paragraph on that speaks of licences."""
    cues = [m.start() for m in CUES.finditer(lower)]
    if not cues:
        return []
    starts = [m.end() for m in STARTS.finditer(lower)]
    paragraphs = [0, *(m.end() for m in re.finditer(r"\n\W*\n\W*", lower))]
    chosen = {of[bisect_right(of, cue) - 1] for of in (starts or [0], paragraphs) for cue in cues if bisect_right(of, cue)}
    return [[m[0] for m in islice(WORD.finditer(lower, start), LONGEST)] for start in sorted(chosen)]


LONGEST = max(len(WORD.findall(t.lower())) for texts in TEXTS.values() for t in texts)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(_vocabulary.intersection(WORD.findall((text or "").lower())))
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": object, "n": "int64"})


def _scorer(rare: dict[str, float], unseen: float) -> Column:
    """Best standard text for the column ``text``; words outside all of them weigh ``unseen``."""

    def vector(terms: list[str]) -> dict[str, float]:
        return {w: n * rare.get(w, unseen) for w, n in Counter(terms).items()}

    def length(of: dict[str, float]) -> float:
        return math.sqrt(sum(x * x for x in of.values()))

    known = [(name, len(WORD.findall(t.lower())), v, length(v)) for name, texts in TEXTS.items() for t in texts for v in [vector(WORD.findall(t.lower()))]]
    sizes = sorted({size for _, size, *_ in known})

    def best(text: str | None) -> tuple[str | None, float | None]:
        lower = (text or "").lower()
        top: tuple[float, str | None] = (LEAST_COSINE, None)
        for terms in openings(lower):
            parts = {size: vector(terms[:size]) for size in sizes}
            lengths = {size: length(part) for size, part in parts.items()}
            for name, size, standard, other in known:
                shared = sum(x * parts[size].get(w, 0.0) for w, x in standard.items())
                cosine = shared / (lengths[size] * other) if shared else 0.0
                if cosine > top[0]:
                    top = (cosine, name)
        if top[1]:
            return top[1], top[0]
        return (PROPRIETARY, 1.0) if RESERVED in lower else (None, None)

    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in texts], columns=["licence", "cosine"]).astype({"licence": object, "cosine": float})

    return F.pandas_udf(score, "licence string, cosine double")("text")


def with_licences(files: DataFrame) -> DataFrame:
    """``files`` (path, text, ...) with ``_licence``, ``_cosine`` and ``_from`` (text, a directory, or null)."""
    total = max(2, files.count())
    counted = files.select("text").mapInPandas(_frequencies, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rare = {r.word: 1 + math.log(total / r.n) for r in counted.collect()}  # words of the standard texts
    read = stored(files.withColumn("_own", _scorer(rare, 1 + math.log(total))), "read-licences")

    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    placed = read.withColumn("_folder", folder)
    granted = placed.where(name.rlike(LICENCE_FILE) & F.col("_own.licence").isNotNull()).groupBy("_folder").agg(
        F.max_by("_own.licence", F.struct("_own.cosine", "_own.licence")).alias("given"))
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = placed.select("_folder").where("_folder is not null").distinct()
    inherited = (folders.select("_folder", F.explode(F.array_distinct(above)).alias("from"))
                 .join(granted.withColumnRenamed("_folder", "from"), "from")
                 .groupBy("_folder").agg(F.max_by(F.struct("from", "given"), F.length("from")).alias("_up")))
    joined = placed.join(stored(inherited, "inherited-licences"), "_folder", "left")
    own = F.col("_own.licence").isNotNull()
    return (joined.withColumn("_licence", F.coalesce("_own.licence", "_up.given"))
            .withColumn("_cosine", F.col("_own.cosine"))
            .withColumn("_from", F.when(own, F.lit("text")).otherwise(F.col("_up.from")))
            .drop("_own", "_folder", "_up"))
