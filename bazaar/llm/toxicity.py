"""Toxicity: logistic regression learnt online over hashed words, word starts, word pairs and skip-pairs.

The learner is FTRL-proximal: every weight has its own falling rate of learning, and weights stay zero until there is enough
evidence for them.  Some hundred or thousand weights are left, which go to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.arrays import in_slices, starts_of, text_sizes
from bazaar.llm.hashing import scramble
from bazaar.llm.quality import held_out
from bazaar.llm.spans import LETTERS, split_words

#: Scores from here on mean a toxic text.
TOXIC = 0.5
#: Features are hashed to so many bits.
BITS = 20
#: Bytes of the word starts that count as features, so that endings matter less.
STARTS = (5, 7)
#: Text bytes to handle at once, about.
BLOCK = 1 << 20


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the feature of every occurrence, and the number of words of each text."""
    words = split_words(pc.utf8_lower(texts), LETTERS)
    whole, *starts = words.hashes(None, *STARTS)
    row, odd = words.row, np.uint64(0x9E3779B97F4A7C15)
    found = [(row, whole)] + [(row, scramble(start + np.uint64(k + 1))) for k, start in enumerate(starts)]
    for apart in (1, 2):
        near = row[apart:] == row[:-apart]
        found.append((row[apart:][near], scramble(whole[:-apart] * odd + whole[apart:] + np.uint64(apart))[near]))
    rows, hashes = (np.concatenate(parts) for parts in zip(*found))
    return rows, (hashes >> np.uint64(64 - BITS)).astype(np.int64), np.bincount(row, minlength=len(texts))


def _values(rows: np.ndarray, features: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features, with values that grow with their count and shrink with the length of the text."""
    keys, times = np.unique(rows << BITS | features, return_counts=True)
    rows = keys >> BITS
    return rows, keys & ((1 << BITS) - 1), np.log1p(times) * 5 / np.log(2 + n_words[rows])


class FtrlProximal:
    """The state of the learner; see McMahan et al., "Ad click prediction: a view from the trenches", 2013."""

    def __init__(self, size: int, rate: float, sparsity: float, smoothing: float = 1.0, penalty: float = 1.0):
        self.sums, self.squares = np.zeros(size), np.zeros(size)
        self.rate, self.sparsity, self.smoothing, self.penalty = rate, sparsity, smoothing, penalty

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums, speed = self.sums[at], (self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.penalty
        return -np.sign(sums) * np.maximum(np.abs(sums) - self.sparsity, 0) / speed

    def update(self, at: np.ndarray, slope: np.ndarray, weights: np.ndarray) -> None:
        before = self.squares[at]
        after = before + slope * slope
        self.sums[at] += slope - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after


@dataclass(frozen=True)
class Toxicity:
    """Non-zero weights by feature, and what a text without any of them has."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    base: float = -35.0

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BITS)
        table[self.features] = self.weights
        return table

    def scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic."""
        rows, features, n_words = _hashed_features(texts)
        weighed = table[features] != 0
        rows, features, values = _values(rows[weighed], features[weighed], n_words)
        total = self.base + np.bincount(rows, table[features] * values, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000, passes: int = 3, rate: float = 0.5,
          sparsity: float = 5.0) -> Toxicity:
    """Fit the model on labelled documents: ``labels`` has doc_id and toxic (1 or 0; others are ignored).

    The learner is one task that sees one text after another.  So at most ``most`` labelled rows are used, chosen by a hash of
    doc_id, each ``passes`` times, and only non-zero weights reach the driver.  Without labelled rows no text is toxic.
    """
    draw = F.xxhash64("doc_id")
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(draw, "doc_id").limit(most)
    # Bounded by ``most`` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("turn"), draw.alias("draw"), "text", "toxic")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last weight belongs to every text.
        size = 1 << BITS
        model, seen = FtrlProximal(size + 1, rate, sparsity), False
        for batch in batches:
            for part in in_slices(batch, text_sizes(batch), BLOCK):
                n = len(part)
                row, feature, value = _values(*_hashed_features(part["text"]))
                counts = np.bincount(row, minlength=n)
                for toxic, start, count in zip(part["toxic"].to_pylist(), starts_of(counts).tolist(), counts.tolist()):
                    at = np.r_[feature[start:start + count], size]
                    x = np.r_[value[start:start + count], 1.0]
                    weights = model.weights(at)
                    chance = 1 / (1 + np.exp(-np.clip(weights @ x, -35, 35)))
                    model.update(at, (chance - toxic) * x, weights)
                    seen = True
        if seen:
            weights = model.weights()
            at = np.r_[np.flatnonzero(weights[:-1]), size]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["feature", "weight"])

    ordered = rows.repartition(1).sortWithinPartitions("turn", "draw", "text")
    found = ordered.select("text", "toxic").mapInArrow(follow, "feature bigint, weight double").toPandas()
    if not len(found):
        return Toxicity()
    features, weights = found["feature"].to_numpy(), found["weight"].to_numpy()
    return Toxicity(features[:-1], weights[:-1], float(weights[-1]))


def toxicity_score(text: Column, model: Toxicity) -> Column:
    """The chance, from 0 to 1, that each whole text is toxic; null and empty texts have one too."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
            parts = [model.scores(part["text"], table) for part in in_slices(batch, text_sizes(batch), BLOCK)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of all documents, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
