"""Hard negatives: for an anchor and a row of its label, rows of other labels that are nearly as close to the anchor.

Scores of anchors against rows are worked out block by block.  Each block hands on only what can matter: its best rows of
the anchor's label, and later the best rows of other labels within each positive's window.  These scores are shuffled by
anchor and sorted by falling score, so that one pass over the rows opens a window at each positive and closes it once it is
full.  No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import stored

#: Rows and anchors of one block, and anchors to multiply at once.
ROWS, ANCHORS, AT_ONCE = 8192, 8192, 128
#: Components are multiplied by this and rounded down, so that scores are whole numbers and ties are exact.
SCALE = 256
#: Scaled components are cut off here, so that scores fit 64 bits.
LARGEST = 1 << 25
RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")


def whole_vectors(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Usable rows with their vectors in whole numbers: ``id``, ``label``, ``vector``, ``length``, ``asks``."""
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    vectors = rows.where(usable).select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("string").alias("label"),
        F.transform("embedding", lambda x: scaled(x).cast("int")).alias("vector"), is_anchor.alias("asks"))
    return vectors.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select(
        "id", "row.*", F.size("row.vector").alias("length"))


def _products(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each anchor its place and its scores against all rows, exact."""
    left, right = np.stack(anchors["vector"]), np.stack(rows["vector"])
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    # Doubles are faster, and exact below 2**53.
    kind = np.float64 if largest < 1 << 53 else np.int64
    left, right = left.astype(kind), right.astype(kind).T
    for start in range(0, len(left), AT_ONCE):
        for k, scores in enumerate((left[start:start + AT_ONCE] @ right).astype(np.int64)):
            yield start + k, scores


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.arange(len(scores))


def _in_blocks(anchors: DataFrame, rows: DataFrame, shared: list[str], n_anchors: int, n_rows: int) -> tuple:
    """Both sides grouped so that every anchor meets every row with the same ``shared`` columns once."""
    sides, blocks = -(-n_anchors // ANCHORS) or 1, -(-n_rows // ROWS) or 1
    place = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.withColumn("side", place(sides, 1)).withColumn("block", every(blocks))
    # New names keep the two sides of one table apart.
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns], place(blocks, 2).alias("block"), every(sides).alias("side"))
    keys = [*shared, "side", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def open_windows(batches: Iterator[pa.RecordBatch], positives: int, negatives: int, low: int,
                 high: int) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by anchor and falling score, and emit the first ``negatives`` rows within each positive's window.

    The open windows of one anchor, at most ``positives``, are all that is kept.
    """
    anchor, windows, seen = None, [], 0
    for batch in batches:
        out = []
        for owner, score, negative, row in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "id"))):
            if owner != anchor:
                anchor, windows, seen = owner, [], 0
            if not negative:
                if seen < positives:
                    windows.append([row, score, 0])
                seen += 1
                continue
            # A window that is full or lies above this score stays closed: scores only fall.
            windows = [w for w in windows if w[2] < negatives and low * w[1] <= 100 * score]
            for window in windows:
                if 100 * score <= high * window[1]:
                    window[2] += 1
                    out.append((owner, window[0], window[2], row, window[1], score))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), _KINDS)], names=_NAMES)


_NAMES = [column.split()[0] for column in RESULT.split(", ")]
_KINDS = [pa.int32() if name == "rank" else pa.int64() for name in _NAMES]


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` closest rows of the same label, the first ``negatives`` rows of other
    labels whose score is ``low`` to ``high`` per cent of the positive's.

    ``rows`` has vec_id, embedding and label.  A score is the inner product with the anchor of vectors scaled to whole
    numbers.  Higher scores come first, ties go to the smaller id, and ``rank`` counts from 1.  Rows with a null label, id or
    vector, or with a null or non-finite component, take no part.  Of repeated ids the smallest row counts.  Only vectors of one
    length are compared.  Anchors without a positive, and positives without a negative in their window, give no rows.
    """
    vectors = stored(whole_vectors(rows, is_anchor), "vectors")
    anchors = vectors.where("asks").select("id", "label", "vector", "length")
    n_rows, n_anchors = vectors.agg(F.count("*"), F.count_if("asks")).first()

    def closest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        ids, out = right["id"].to_numpy(), []
        if len(left) and len(right):
            for k, scores in _products(left, right):
                other = np.flatnonzero(ids != left["id"].iat[k])
                best = other[_first(scores[other], ids[other], positives)]
                out.append(pd.DataFrame({"anchor_id": left["id"].iat[k], "id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "id": [], "score": []})

    alike = _in_blocks(anchors, vectors.drop("asks"), ["length", "label"], n_anchors, n_rows).applyInPandas(
        closest, "anchor_id bigint, id bigint, score bigint")
    order = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    opening = stored(alike.withColumn("_place", order).where(F.col("_place") <= positives).drop("_place"), "positives")
    scores_of = opening.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))

    def within(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            for k, scores in _products(left, right):
                other = np.flatnonzero(labels != left["label"].iat[k])
                near, kept = scores[other], []
                for positive in set(left["scores"].iat[k]):
                    inside = other[(low * positive <= 100 * near) & (100 * near <= high * positive)]
                    kept.append(inside[_first(scores[inside], ids[inside], negatives)])
                best = np.unique(np.concatenate(kept))
                out.append(pd.DataFrame({"anchor_id": left["id"].iat[k], "id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "id": [], "score": []})

    unlike = _in_blocks(anchors.join(scores_of, "id"), vectors.drop("asks"), ["length"], n_anchors, n_rows).applyInPandas(
        within, "anchor_id bigint, id bigint, score bigint")
    scored = opening.withColumn("negative", F.lit(False)).unionByName(unlike.withColumn("negative", F.lit(True)))
    # At equal scores positives come first, so that their windows are open.
    ordered = scored.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(lambda batches: open_windows(batches, positives, negatives, low, high), RESULT)


def embedding_hard_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
