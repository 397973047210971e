"""Quality classifier: a Bradley-Terry model of which of two texts is the better one.

Every pair of a good and a bad labelled text is a preference.  The model gives each text a strength, a weighted sum of
its features, and the chance that one text beats another is the logistic function of the difference of strengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.hashing import word_hashes
from bazaar.llm.tables import stored

#: Scores from here on mean a good text.
GOOD = 0.3
_CLASSES = np.zeros((256, 6))
_CLASSES[97:123, 0] = 1  # small letters
_CLASSES[65:91, 1] = 1  # capitals
_CLASSES[48:58, 2] = 1  # digits
_CLASSES[[9, 10, 13, 32], 3] = 1  # white space
_CLASSES[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63], 4] = 1  # punctuation of prose
_CLASSES[128:, 5] = 1  # other scripts and accents


def features(text: str | None) -> np.ndarray:
    """What the whole text looks like: kinds of characters, word lengths and repetition, whatever its language."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words = word_hashes(text)
    n, w = max(len(data), 1), max(len(words), 1)
    counts = np.bincount(data, minlength=256)
    small, capital, digit, space, prose, other = counts @ _CLASSES
    symbols = len(data) - small - capital - digit - space - prose - other
    repeated = np.count_nonzero(words[1:] == words[:-1])
    distinct = len(np.unique(words))
    letters = max(small + capital + other, 1)
    shares = np.array([capital / letters, digit / n, prose / w, symbols / w, counts[33] / w, repeated / w,
                       counts[124] / w, 1 - small / letters])
    length = np.log1p(len(words))
    return np.concatenate([shares, np.log(shares + 0.01), [
        length, np.log(letters / w), np.log(distinct / w + 0.01), np.log(distinct / w + 0.01) * length,
        float(len(words) == 0)]])


@dataclass(frozen=True)
class Preferences:
    """Feature weights, and the strength from which on a text counts as good."""

    weights: np.ndarray
    center: np.ndarray
    cut: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.center) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; GOOD exactly at the cut."""
        return 1 / (1 + np.exp(np.clip(self.cut - self.strength(rows), -500, 500)) * (1 - GOOD) / GOOD)


#: Texts of nearly equal strength share a bin, so that all pairs of texts are weighed as pairs of bins.
BINS, BIN_WIDTH = 129, 0.5
#: Tasks that add up the sums of all others, about a megabyte each, before they reach the driver.
SUMMING = 4


def _moments(rows: np.ndarray, good: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """For each bin of strengths, first of bad and then of good rows: their number, and the sums and products of features."""
    bins = np.clip(np.rint(strengths / BIN_WIDTH) + BINS // 2, 0, BINS - 1).astype(int) + BINS * good
    order = np.argsort(bins, kind="stable")
    rows = np.column_stack([np.ones(len(rows)), rows])[order]
    sums = np.zeros((2 * BINS, rows.shape[1], rows.shape[1]))
    used, starts = np.unique(bins[order], return_index=True)
    for found, part in zip(used, np.split(rows, starts[1:])):
        sums[found] = part.T @ part
    return sums


def _newton_step(moments: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The change of weights by the logistic loss of all pairs of a good and a bad row; the loss is convex."""
    (bad_n, bad_sum, bad_square), (good_n, good_sum, good_square) = (
        (part[:, 0, 0], part[:, 0, 1:], part[:, 1:, 1:]) for part in (
            half[half[:, 0, 0] > 0] for half in (moments[:BINS], moments[BINS:])))
    good_at, bad_at = good_sum @ weights / good_n, bad_sum @ weights / bad_n
    ahead = good_at[:, None] - bad_at[None, :]
    lost = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
    bend, pairs = lost * (1 - lost), good_n.sum() * bad_n.sum()
    slope = good_sum.T @ (lost @ bad_n) - bad_sum.T @ (lost.T @ good_n)
    # How far rows lie from the mean strength of their bin counts as well, to first order.
    slope -= (good_square @ weights - good_at[:, None] * good_sum).T @ (bend @ bad_n)
    slope -= (bad_square @ weights - bad_at[:, None] * bad_sum).T @ (bend.T @ good_n)
    mixed = good_sum.T @ bend @ bad_sum
    curve = np.tensordot(bend @ bad_n, good_square, 1) + np.tensordot(bend.T @ good_n, bad_square, 1) - mixed - mixed.T
    return np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope / pairs - penalty * weights)


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"good": [(batch["quality"].to_numpy() == 1).tobytes()],
                                "features": [np.array(batch["features"].tolist()).tobytes()]})


def _added(parts: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """One row with the sum of equally large arrays, none if there are none."""
    total = None
    for part in parts:
        total = part.copy() if total is None else np.add(total, part, out=total)
    if total is not None:
        yield pd.DataFrame({"sums": [total.tobytes()]})


def learn(docs: DataFrame, labels: DataFrame, steps: int = 25, penalty: float = 1e-4) -> Preferences:
    """Fit the model on all labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored).

    Every pair of a good and a bad document counts.  Each step sums up the documents where they are, and only these sums,
    whose size is fixed, reach the driver.  The cut is the quantile of the strengths at the share of bad documents.  Without
    documents of both kinds nothing is preferred, and every text gets the score GOOD.
    """
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    width = len(features(""))
    # Measured before the join, so that no text is shuffled.
    rows = docs.select("doc_id", measured("text").alias("features")).join(
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id").select("quality", "features")
    # Written before it is summed up: in one stage, every task would hold a Python worker for each of the two steps.
    blocks = stored(rows.mapInPandas(_packed, "good binary, features binary"), "quality-features")

    shape = (2 * BINS, width + 1, width + 1)

    def summed(center: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
        def moments(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
            for batch in batches:
                for good, found in zip(batch["good"], batch["features"]):
                    scaled = (np.frombuffer(found).reshape(-1, width) - center) / scale
                    yield _moments(scaled, np.frombuffer(good, bool), scaled @ weights)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from _added(moments(batches))

        def add_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from _added(np.frombuffer(sums) for batch in batches for sums in batch["sums"])

        # Data frames all the way: Spark would start other Python workers for an RDD, and keep both kinds for a while.
        parts = blocks.mapInPandas(add, "sums binary").repartition(SUMMING).mapInPandas(add_sums, "sums binary").collect()
        return sum((np.frombuffer(part["sums"]) for part in parts), np.zeros(np.prod(shape))).reshape(shape)

    weights = np.zeros(width)
    moments = summed(weights, np.ones(width), weights)
    bad, count = moments[:BINS, 0, 0].sum(), moments[:, 0, 0].sum()
    if bad in (0, count):
        return Preferences(weights, np.zeros(width), 0.0)
    total = moments.sum(0)
    center = total[0, 1:] / count
    scale = np.sqrt(np.maximum(np.diag(total)[1:] / count - center ** 2, 0)) + 1e-6
    for _ in range(steps):
        step = _newton_step(summed(center, scale, weights), weights, penalty)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    model = Preferences(weights / scale, center, 0.0)

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["features"]:
                yield pd.DataFrame({"strength": model.strength(np.frombuffer(block).reshape(-1, width))})

    # The two strengths around the quantile; their ranks are exact up to a million documents, then to a millionth.
    around = blocks.mapInPandas(strengths, "strength double").agg(F.percentile_approx(
        "strength", [float((bad - 0.5) / count), float((bad + 0.5) / count)], 1_000_000)).first()[0]
    return Preferences(model.weights, center, float(np.interp(1 - bad / count, [0, 1], around)))


def quality_score(text: Column, model: Preferences) -> Column:
    """The score of each whole text; null and empty texts have one too."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(text) for text in texts]).reshape(len(texts), -1)
            yield pd.Series(model.score(rows) if len(texts) else [], dtype=float)

    return score(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Documents whose labels are kept back for testing, a fixed fifth."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of all documents, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
