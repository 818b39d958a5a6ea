"""Mine hard negatives: vectors of other labels that an anchor nearly takes for its own.

For each anchor, its best other vectors of the same label are its positives. The hard negatives
of a positive are the best vectors of other labels whose score lies between two percentages of
the positive's score. Scores are inner products of vectors of whole numbers.

Every vector is stored with the signs of its randomly rotated components (one bit each), its
length and its *alignment*, the cosine between vector and code. For an anchor, bit counts give
the inner product with the code, and the Cauchy-Schwarz inequality bounds what the rest of the
vector can add. Vectors whose interval of possible scores can't reach the result are left out;
all others are scored exactly. The result is thus that of comparing everything.

Anchors are a stated set, searched ``BLOCK`` at a time against all vectors. Only the anchors of
one block and what was found for them pass through Spark's driver. A first search of one vector
in ``SEED`` finds scores that the result reaches at least, so that tasks report few rows.

Rows with a null id, label or vector, or with a null or non-finite component, take no part. Rows
that share an id count as one, the least by label and vector. Components are rounded down after
scaling, and end at plus and minus ``MOST``. Shorter vectors are filled up with zeros. Ties go to
the smaller id. No anchors, or no vectors, give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rivulet.workspace import run_folder, stored

SCALE = 256
MOST = 1 << 21  # scores of vectors with up to 2,048 components are then exact as doubles, too
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK, SEED = 4096, 16
PLANES = 6  # bits of a rotated anchor's components
TILE_ROWS, TILE_ANCHORS = 4096, 256

CODED = "vec_id long, label long, is_anchor boolean, vector binary, code binary, norm double, alignment double"
FOUND = "anchor int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` components."""
    return np.linalg.qr(np.random.default_rng(29).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as words of 64."""
    missing = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.packbits(np.pad(bits, missing), axis=-1).view(np.uint64)


def coded(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits, length and alignment of each row of ``vectors``."""
    rotated = vectors @ turn
    norm = np.sqrt((rotated**2).sum(axis=1))
    alignment = np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.where(norm > 0, norm, 1)
    return _packed(rotated > 0), norm, np.minimum(alignment, 1)


class Anchors:
    """A block of anchors, ready to be compared with codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        rotated = vectors @ rotation(vectors.shape[1])
        self.low = rotated.min(axis=1)
        self.step = np.maximum((rotated.max(axis=1) - self.low) / (2**PLANES - 1), 1e-9)
        levels = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_packed(levels >> p & 1 == 1) for p in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.total, self.square = rounded.sum(axis=1), (rounded**2).sum(axis=1)
        self.residual = np.sqrt(((rotated - rounded) ** 2).sum(axis=1))

    def intervals(self, part: slice, code: np.ndarray, norm: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each coded vector (row) with each anchor of ``part``."""
        counted = np.zeros((len(code), len(self.ids[part])))
        for p, plane in enumerate(self.planes):
            for word in range(code.shape[1]):
                counted += np.bitwise_count(code[:, word, None] & plane[None, part, word]) * float(1 << p)
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)[:, None]
        root = np.sqrt(self.vectors.shape[1])
        with_code = (2 * (self.low[part] * ones + self.step[part] * counted) - self.total[part]) / root
        beside = np.sqrt(np.maximum(self.square[part] - with_code**2, 0))
        middle = (norm * alignment)[:, None] * with_code
        most = (norm * np.sqrt(1 - alignment**2))[:, None] * beside + norm[:, None] * self.residual[part]
        most += 1e-6 * (1 + norm[:, None] * np.sqrt(self.square[part]))  # for rounding errors
        return middle - most, middle + most


def _encoder(size: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            lists = batch["embedding"]
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            numbers = np.zeros((len(lists), size))
            numbers[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            whole = np.isfinite(numbers).all(axis=1)
            vectors = np.clip(np.floor(SCALE * numbers[whole]), -MOST, MOST)
            code, norm, alignment = coded(vectors, turn)
            kept = batch.select(["vec_id", "label", "is_anchor"]).filter(pa.array(whole))
            binary = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (vectors.astype(np.int32), code)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *binary, pa.array(norm), pa.array(alignment)],
                                             ["vec_id", "label", "is_anchor", "vector", "code", "norm", "alignment"])

    return encode


def with_codes(vectors: DataFrame, is_anchor: Column, size: int) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) that take part, each id once, with their codes."""
    known = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col("embedding").cast("array<double>"))
    rows = known.dropna().mapInArrow(_encoder(size), CODED)
    rest = [c for c in rows.columns if c != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", *[c for c in rest if c not in ("label", "vector")]))
                                      .alias("row")).select("vec_id", *[f"row.{c}" for c in rest])


def _matrix(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _scanner(anchors: Anchors, bands: np.ndarray, floors: np.ndarray, most: int, same: bool):
    """Task that finds the ``most`` best vectors of each anchor in each of its bands.

    ``bands`` holds the least and greatest score (anchor, band, 2), ``floors`` a score that the
    result reaches at least (anchor, band).
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = np.maximum(bands[:, :, 0], floors)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in anchors.ids]
        for batch in batches:
            for first in range(0, len(batch), TILE_ROWS):
                tile = batch.iloc[first: first + TILE_ROWS]
                ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
                code, vectors = _matrix(tile["code"], np.uint64), _matrix(tile["vector"], np.int32).astype(np.int64)
                for start in range(0, len(anchors.ids), TILE_ANCHORS):
                    part = slice(start, start + TILE_ANCHORS)
                    low, high = anchors.intervals(part, code, tile["norm"].to_numpy(), tile["alignment"].to_numpy())
                    open_ = (high >= least[part].min(axis=1)) & (low <= bands[part, :, 1].max(axis=1))
                    open_ &= (labels[:, None] == anchors.labels[part]) == same
                    open_ &= ids[:, None] != anchors.ids[part]
                    for at in np.flatnonzero(open_.any(axis=0)):
                        rows, anchor = np.flatnonzero(open_[:, at]), start + at
                        scores = vectors[rows] @ anchors.vectors[anchor].astype(np.int64)
                        good = scores >= least[anchor].min()
                        if good.any():
                            found[anchor] = _best(found[anchor], scores[good], ids[rows[good]], bands[anchor], least[anchor], most)
        for anchor, (scores, ids) in enumerate(found):
            if len(ids):
                yield pd.DataFrame({"anchor": anchor, "vec_id": ids, "score": scores})

    return scan


def _best(before: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, bands: np.ndarray,
          least: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best of old and new vectors in each band; raises ``least`` to the scores needed from now on."""
    scores, ids = np.concatenate([before[0], scores]), np.concatenate([before[1], ids])
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    keep = np.zeros(len(ids), bool)
    for band, (low, high) in enumerate(bands):
        inside = np.flatnonzero((scores >= max(low, least[band])) & (scores <= high))[:most]
        keep[inside] = True
        if len(inside) == most:
            least[band] = scores[inside[-1]]
    return scores[keep], ids[keep]


def _ranked(found: DataFrame, bands: pd.DataFrame, most: int) -> DataFrame:
    """``anchor, band, rank, vec_id, score``: the ``most`` best vectors of each band."""
    known = F.broadcast(found.sparkSession.createDataFrame(bands, "anchor int, band int, low double, high double"))
    order = W.partitionBy("anchor", "band").orderBy(F.desc("score"), "vec_id")
    inside = found.join(known, "anchor").where(F.col("score").between(F.col("low"), F.col("high")))
    return inside.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("low", "high")


def _search(codes: DataFrame, anchors: Anchors, bands: np.ndarray, most: int, same: bool) -> pd.DataFrame:
    """The ``most`` best vectors of each anchor and band; ``most`` rows a band at most."""
    anchor, band = (x.ravel() for x in np.indices(bands.shape[:2]))
    table = pd.DataFrame({"anchor": anchor, "band": band, "low": bands[:, :, 0].ravel(), "high": bands[:, :, 1].ravel()})
    table = table[table["low"] <= table["high"]]
    floors = np.full(bands.shape[:2], -np.inf)
    if table.empty:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "band", "rank", "vec_id", "score")})
    seed = codes.where(F.pmod(F.xxhash64("vec_id"), F.lit(SEED)) == 0)
    for rows in (seed, codes):
        found = rows.mapInPandas(_scanner(anchors, bands, floors, most, same), FOUND)
        best = _ranked(found, table, most).toPandas()
        full = best[best["rank"] == most]
        floors[full["anchor"], full["band"]] = full["score"]
    return best


def _mined(codes: DataFrame, anchors: Anchors) -> pd.DataFrame:
    """Positives and hard negatives of one block of anchors."""
    everything = np.tile([-np.inf, np.inf], (len(anchors.ids), 1, 1))
    positives = _search(codes, anchors, everything, POSITIVES, True)
    positives["band"] = positives["rank"] - 1
    bands = np.tile([np.inf, -np.inf], (len(anchors.ids), POSITIVES, 1))  # no score lies in these
    score = positives["score"].to_numpy(np.int64)
    bands[positives["anchor"], positives["band"]] = np.stack(
        [-(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100], axis=1)
    found = _search(codes, anchors, bands, NEGATIVES, False).merge(positives, on=["anchor", "band"], suffixes=("", "_p"))
    return pd.DataFrame({
        "anchor_id": anchors.ids[found["anchor"].to_numpy(int)], "positive_id": found["vec_id_p"], "rank": found["rank"],
        "negative_id": found["vec_id"], "positive_score": found["score_p"], "negative_score": found["score"]})


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``is_anchor`` holds."""
    spark = vectors.sparkSession
    size = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    codes = stored(with_codes(vectors, is_anchor, size), "negative-codes")
    asked = codes.where("is_anchor").select("vec_id", "label", "vector")
    blocks = -(-asked.count() // BLOCK)
    folder = run_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toPandas()
        if len(rows):
            anchors = Anchors(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], np.int32).astype(float))
            spark.createDataFrame(_mined(codes, anchors), RESULT).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)
