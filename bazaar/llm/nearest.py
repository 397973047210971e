"""Nearest neighbours by inner product: a set of query rows against all rows, block by block.

Rows are dealt out evenly by a hash of their id, whatever their vectors, so equal vectors do not gather.  Each task multiplies
one block of queries with one block of rows and keeps the best of each query; these few rows are merged afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows and queries of one block.
ROWS, QUERIES = 8192, 8192
#: Queries to multiply at once.
AT_ONCE = 256
RESULT = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null, not all zero, and no null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of the block for each query, ties to the smaller id, the query's own row left out."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(float)
    asked, wanted = queries["id"].to_numpy(), np.stack(queries["vector"]).astype(float)
    out = []
    for start in range(0, len(asked), AT_ONCE):
        about = wanted[start:start + AT_ONCE] @ vectors.T
        about[asked[start:start + AT_ONCE, None] == ids] = -np.inf
        least = np.partition(about, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(about), -np.inf)
        for query, vector, scores, floor in zip(asked[start:], wanted[start:], about, least):
            # The product's last digits depend on the place in the block; add up anew, alike for equal vectors.
            near = np.flatnonzero((scores >= floor - 1e-9 * (1 + abs(floor))) & (scores > -np.inf)) if (
                np.isfinite(floor)) else np.flatnonzero(scores > -np.inf)
            exact = (vectors[near] * vector).sum(axis=1)
            first = np.lexsort((ids[near], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][first], "score": exact[first]}))
    return pd.concat(out)


def nearest(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``rows`` has vec_id and embedding.  Near means a large inner product, in double precision; ties go to the smaller id.
    Rows whose vector is null, all zero or has a null or non-finite component take no part.  Only vectors of one length are
    compared.  A query with fewer other rows gets them all.  Repeated rows of one id count as that one row.
    """
    vectors = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).dropDuplicates(["vec_id"])
    vectors = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"),
                             F.size("embedding").alias("length"), is_query.alias("asks"))
    n, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    blocks, sides = -(-n // ROWS) or 1, -(-asking // QUERIES) or 1
    place = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.where("asks").select("id", "vector", "length", place(sides, 1).alias("side"), every(blocks).alias("block"))
    right = vectors.select("id", "vector", "length", place(blocks, 2).alias("block"), every(sides).alias("side"))
    keys = ("length", "side", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda a, b: best_of_block(a, b, k), RESULT)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
