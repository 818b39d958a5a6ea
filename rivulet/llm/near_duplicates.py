"""Find near-duplicate documents by weighted sampling of TF-IDF shingles.

Shingles are five consecutive words, without case and punctuation, weighted by how often a
text holds them and, mildly, by how few documents do. Improved consistent weighted sampling
(Ioffe, 2010) draws samples that two texts share with a probability equal to their weighted
Jaccard similarity; bands of samples bring similar texts into common buckets, and every
candidate is verified on its whole text.

Exact copies are reduced to one text first. No bucket is expanded into pairs. A text is paired
with the leader of each of its buckets, likeliest first. Texts of buckets that still hold several
classes get ``FURTHER`` more samples and are sorted by them, in ``ORDERS`` orders that start at
different ones. In some of these orders, the texts that are most alike stand side by side, however
large their bucket is; each text is compared with its neighbour in every order.

A pair is read only if its samples allow the similarity: with a true one of 0.8, two texts share
too few of them about once in 2,000 pairs, and no band in 1 of 5,000. Texts found to be alike form
classes (connected components), and pairs within a class are never read.

Document frequencies are counted over all documents, in ``2 ** DF_BITS`` hashed buckets, so
the table sent to the tasks has a fixed size. Texts without words (null, empty) are in no
class. Repeated rows share a class. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rivulet.llm.hashing import BASE, mixed, prefix_sums, span_hashes
from rivulet.llm.text import SPACES
from rivulet.operators.graph import connected_components
from rivulet.workspace import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
LEAST_SHARED = 41  # of SAMPLES
FURTHER, ORDERS = 256, 64
LEAST_FURTHER = 184  # of FURTHER; as rarely missed as LEAST_SHARED
LIKELIEST = 4  # leaders that a text meets before all other partners
FOLLOWERS = 1000  # texts that are compared with one partner in one task
FILTER_BITS = 27
DF_BITS = 18
BLOCK = 1 << 20

# Letters count without case, punctuation not at all (0), and white space parts words.
SPACE = 32
_FOLDED = bytearray(bytes(range(256)).lower())
for _code in (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)):
    _FOLDED[_code] = 0
for _code in range(9, 14):
    _FOLDED[_code] = SPACE
_FOLDED = bytes(_FOLDED)

# Random numbers of the samples: two gamma variables by twelve bits each, one uniform.
_rng = np.random.default_rng(23)
_FACTORS = _rng.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_FURTHER_FACTORS = _rng.integers(0, 1 << 63, FURTHER, np.uint64) * np.uint64(2) + np.uint64(1)
_GAMMA = _rng.gamma(2, 1, 1 << 12).astype(np.float32)
_LOG_GAMMA = np.log(_rng.gamma(2, 1, 1 << 12)).astype(np.float32)


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word of ``text``."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_FOLDED), np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = raw != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    found, first = [np.zeros(0, np.uint64)], 0
    while first < len(starts):  # in blocks, so that long texts need little memory
        origin = starts[first]
        last = max(first + 1, np.searchsorted(ends, origin + BLOCK))
        sums = prefix_sums(raw[origin: ends[last - 1]].astype(np.uint64))
        found.append(span_hashes(sums, starts[first:last] - origin, ends[first:last] - origin))
        first = last
    return np.concatenate(found)


def windows(text: str | None) -> np.ndarray:
    """Hash of each run of ``SHINGLE`` words; a shorter text is one run."""
    terms = word_hashes(text or "")
    size = min(SHINGLE, len(terms))
    if not size:
        return terms
    total, terms = np.zeros(len(terms) - size + 1, np.uint64), mixed(terms)
    for place in range(size):
        total = total * np.uint64(BASE) + terms[place: place + len(total)]
    return mixed(total)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of ``text`` in order, and their counts."""
    return np.unique(windows(text), return_counts=True)


def _df_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, mask = np.zeros(1 << DF_BITS, np.int64), np.uint64((1 << DF_BITS) - 1)
    for batch in batches:
        for text in batch["text"]:
            counts[windows(text) & mask] += 1  # once for a text, however often it comes
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": used, "n": counts[used]})


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight, from 1 to 2, of the shingles in each hashed bucket: more for rare ones."""
    held = docs.select("text").mapInPandas(_df_counts, "bucket long, n long")
    counts = held.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # 2 ** DF_BITS rows at most
    found = np.ones(1 << DF_BITS)
    found[counts["bucket"]] = counts["n"]
    total = max(2, docs.count())
    return (1 + np.log(total / np.minimum(found, total)) / np.log(total)).astype(np.float32)


def weighted(text: str | None, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``text`` and their TF-IDF weights."""
    found, counts = shingles(text)
    return found, counts * rare[found & np.uint64((1 << DF_BITS) - 1)]


def sampled(found: np.ndarray, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A hash of the consistent weighted sample that each of ``factors`` draws."""
    best = np.full(len(factors), np.inf, np.float32)
    samples = np.zeros(len(factors), np.uint64)
    every = np.arange(len(factors))
    for first in range(0, len(found), 2048):
        part, log_weight = found[first: first + 2048], np.log(weights[first: first + 2048]).astype(np.float32)
        drawn = part[None, :] * factors[:, None]
        scale = _GAMMA.take((drawn >> np.uint64(52)).view(np.int64), mode="clip")
        shift = drawn.view(np.uint16)[:, 2::4] * np.float32(2**-16)
        level = np.floor(log_weight / scale + shift)
        rank = _LOG_GAMMA.take((drawn >> np.uint64(20)).view(np.int64) & 4095, mode="clip") - scale * (level - shift + 1)
        at = rank.argmin(axis=1)
        least = rank[every, at]
        sample = mixed(part[at] + level[every, at].astype(np.int64).astype(np.uint64))
        samples = np.where(least < best, sample, samples)
        best = np.minimum(best, least)
    return samples


def bands(found: np.ndarray, weights: np.ndarray) -> bytes:
    """Eight bytes for each band, a hash of its consistent weighted samples, then one for each sample."""
    samples = sampled(found, weights, _FACTORS)
    keys = np.zeros(BANDS, np.uint64)
    for row in samples.reshape(BANDS, ROWS).T:
        keys = mixed(keys + row)
    return keys.tobytes() + samples.astype(np.uint8).tobytes()


def similarity(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of distinct, sorted shingles with weights."""
    _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][i], two[1][j]).sum()
    total = one[1].sum() + two[1].sum() - shared
    return float(shared / total) if total else 0.0


def _signer(rare: np.ndarray) -> Column:
    def sign(texts: pd.Series) -> pd.Series:
        found = (weighted(t, rare) for t in texts)
        return pd.Series([bands(*x) if len(x[0]) else None for x in found], dtype=object)

    return F.pandas_udf(sign, "binary")("text")


def _further_signer(rare: np.ndarray) -> Column:
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([sampled(*weighted(t, rare), _FURTHER_FACTORS).astype(np.uint8).tobytes() for t in texts], dtype=object)

    return F.pandas_udf(sign, "binary")("text")


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbours of different classes among sorted rows (turn, samples, id, class) that share enough samples."""
    before = None
    for batch in batches:
        rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
        before = rows.tail(1)
        samples = np.frombuffer(b"".join(rows["samples"]), np.uint8).reshape(-1, FURTHER)
        turns, ids, classes = (rows[c].to_numpy() for c in ("turn", "id", "class"))
        shared = (samples[1:] == samples[:-1]).sum(axis=1)
        near = np.flatnonzero((turns[1:] == turns[:-1]) & (classes[1:] != classes[:-1]) & (shared >= LEAST_FURTHER))
        yield pd.DataFrame({"id": ids[near + 1], "partner": ids[near], "shared": shared[near]})


PAIRS = "id string, partner string, shared long"


def _sorted_pairs(signed: DataFrame) -> DataFrame:
    """Likely near duplicates among ``signed`` (id, class, further) of different classes."""
    turns = signed.select("*", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"))
    start = F.col("turn") * (FURTHER // ORDERS)
    rotated = F.concat(F.substring("further", start + 1, F.lit(FURTHER)), F.substring("further", F.lit(1), start))
    order = ["turn", "samples", "id"]
    placed = turns.select("turn", rotated.alias("samples"), "id", "class").repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.mapInPandas(_neighbours, PAIRS)


def _probably_in(ids: DataFrame) -> Column:
    """Whether the column ``id`` is one of ``ids``; some others pass, too.

    Eight bits or more for each id, ``2 ** FILTER_BITS`` at most, go to all tasks. They keep most
    other texts out of the shuffle of a join that follows.
    """
    bits = 1 << min(FILTER_BITS, max(10, int(8 * ids.count()).bit_length()))
    at = F.pmod(F.xxhash64("id"), F.lit(bits))
    marks = ids.select(at.alias("at")).groupBy(F.shiftright("at", 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 32).cast("int"))).alias("marks")).toPandas()
    words = np.zeros(bits >> 5, np.uint32)
    words[marks["word"]] = marks["marks"].astype(np.uint32)

    def known(places: pd.Series) -> pd.Series:
        places = places.to_numpy()
        return pd.Series(words[places >> 5] >> (places & 31).astype(np.uint32) & 1 == 1)

    return F.pandas_udf(known, "boolean")(at)


def _verifier(rare: np.ndarray) -> Column:
    def verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, partner = None, None
        for texts, partners in batches:
            found = []
            for text, other in zip(texts, partners):
                if other != last:  # rows of one partner follow each other
                    last, partner = other, weighted(other, rare)
                found.append(similarity(weighted(text, rare), partner))
            yield pd.Series(found, dtype=float)

    return F.pandas_udf(verify, "double")("text", "partner_text")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (id, partner) with ``text`` and ``partner_text`` from ``texts`` (id, text).

    A partner of very many texts is copied, so that they are not all compared in one task.
    """
    counted = pairs.groupBy("partner").agg((F.count("*") / FOLLOWERS).cast("int").alias("copies"))
    busy = stored(counted.where("copies > 0"), "near-busy")  # few; the planner sends them to all tasks
    copies = F.coalesce("copies", F.lit(0))
    partners = texts.select(F.col("id").alias("partner"), F.col("text").alias("partner_text")).join(busy, "partner", "left").select(
        "partner", "partner_text", F.explode(F.sequence(F.lit(0), copies)).alias("copy"))
    dealt = pairs.join(busy, "partner", "left").withColumn("copy", F.pmod(F.xxhash64("id"), copies + 1).cast("int")).drop("copies")
    return dealt.join(texts, "id").join(partners, ["partner", "copy"])


def _open_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (id, partner, shared) that part two classes, with their ``place``, likeliest first."""
    other = classes.select(F.col("id").alias("partner"), F.col("class").alias("other"))
    likeliest = W.partitionBy("id").orderBy(F.desc("shared"), "partner")
    open_ = pairs.join(classes, "id").join(other, "partner").where("class != other")
    return stored(open_.withColumn("place", F.row_number().over(likeliest)), "near-pairs")


def _joined(classes: DataFrame, pairs: DataFrame, texts: DataFrame, rare: np.ndarray) -> DataFrame:
    """``classes`` (id, class) after joining those of open ``pairs`` whose texts are similar."""
    verified = _with_texts(pairs, texts).select("class", "other", _verifier(rare).alias("s")).where(F.col("s") >= SIMILARITY)
    links = stored(verified.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct(), "near-links")
    if links.isEmpty():
        return classes
    joined = connected_components(links).select(F.col("id").alias("class"), "component")
    return stored(classes.join(joined, "class", "left").select("id", F.coalesce("component", "class").alias("class")), "near-classes")


def text_classes(docs: DataFrame) -> DataFrame:
    """``text_id, class`` of every distinct text of ``docs`` that has a near duplicate.

    A text's id is its MD5 digest, and a class is named by one of its texts.
    """
    rare = rarity(docs)
    signed = docs.select(F.md5("text").alias("id"), _signer(rare).alias("signs")).dropDuplicates(["id"])
    signed = stored(signed, "near-signs").where("signs is not null")
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("signs", 8 * i + 1, F.lit(8)))
    placed = signed.select("id", F.posexplode(keys).alias("band", "key"))
    # The smallest id leads a bucket.
    shared = placed.groupBy("band", "key").agg(F.count("*").alias("size"), F.min("id").alias("partner")).where("size > 1")
    members = stored(placed.join(shared, ["band", "key"]).drop("size"), "near-members")
    sketches = stored(members.select("id").distinct().join(signed, "id").select(
        "id", F.substring("signs", 8 * BANDS + 1, SAMPLES).alias("sketch")), "near-sketches")
    known = docs.select(F.md5("text").alias("id"), "text").where("id is not null")
    wanted = known.where(_probably_in(sketches.select("id"))).join(sketches.select("id"), "id")
    texts = stored(wanted.dropDuplicates(["id"]), "near-texts")

    # Written out for each sample: higher-order functions are many times slower here.
    equal = sum((_same(i + 1).cast("long") for i in range(SAMPLES)), F.lit(0))
    led = members.where("id != partner").select("id", "partner").distinct().join(sketches, "id").join(
        sketches.select(F.col("id").alias("partner"), F.col("sketch").alias("partner_sketch")), "partner")
    led = led.select("id", "partner", equal.alias("shared")).where(F.col("shared") >= LEAST_SHARED)
    classes = sketches.select("id", F.col("id").alias("class"))
    first = _open_pairs(led, classes)
    classes = _joined(classes, first.where(F.col("place") <= LIKELIEST), texts, rare)

    several = members.join(classes, "id").groupBy("band", "key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b")
    rest = members.join(several, ["band", "key"]).select("id").distinct().join(texts, "id")
    signed = stored(rest.select("id", _further_signer(rare).alias("further")), "near-further")
    more = _sorted_pairs(signed.join(classes, "id")).union(first.where(F.col("place") > LIKELIEST).select("id", "partner", "shared"))
    single = more.groupBy(F.greatest("id", "partner").alias("id"), F.least("id", "partner").alias("partner")).agg(F.max("shared").alias("shared"))
    return _joined(classes, _open_pairs(single, classes), texts, rare)


def _same(at: int) -> Column:
    """Whether a text and its partner have the same sample there."""
    return F.substring("sketch", F.lit(at), F.lit(1)) == F.substring("partner_sketch", F.lit(at), F.lit(1))


def _classed_texts(docs: DataFrame) -> DataFrame:
    """``_text_id, _least, class`` of every distinct text with words: its smallest doc_id and its class."""
    found = text_classes(docs).withColumnRenamed("id", "_text_id")
    ids = docs.where(~_wordless()).groupBy(F.md5("text").alias("_text_id")).agg(F.min("doc_id").alias("_least"))
    classed = ids.join(found, "_text_id", "left").withColumn("class", F.coalesce("class", "_text_id"))
    return stored(classed, "near-ids")


def _wordless() -> Column:
    return F.coalesce(F.btrim("text", F.lit(SPACES)), F.lit("")) == ""


def with_classes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text_id`` and ``_class``: the smallest doc_id of the near duplicates."""
    classed = _classed_texts(docs)
    least = classed.groupBy("class").agg(F.min("_least").alias("_class"))
    named = classed.join(least, "class").select("_text_id", "_class")
    return docs.withColumn("_text_id", F.md5("text")).join(named, "_text_id", "left")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id; texts without words all stay.

    A missing id comes after all others. Of repeated rows, one stays.
    """
    first = F.min(F.struct(F.col("_least").isNull(), "_least", "_text_id")).alias("first")
    # Joined by text and id, so that the copies of one text do not meet in one task.
    kept = _classed_texts(docs).groupBy("class").agg(first).select("first._text_id", _id_key("first._least"))
    keyed = docs.where(~_wordless()).select("*", F.md5("text").alias("_text_id"), _id_key("doc_id"))
    single = keyed.join(kept, ["_text_id", "_id_key"]).dropDuplicates(["_text_id", "_id_key"])
    return single.select(docs.columns).union(docs.where(_wordless()))


def _id_key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("_id_key")
