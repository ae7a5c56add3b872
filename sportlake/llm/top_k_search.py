"""Exact top-k search by integer inner product, as tiled matrix products.

Queries and vectors are dealt into blocks of bounded size. Each pair of a query
block and a vector block is one tile: a matrix product and a partial selection.
The per-tile lists are merged in a tree, so no task sees all lists of a query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows in a block of queries and of vectors, and lists merged at once.
QUERY_BLOCK, VECTOR_BLOCK, FAN_IN = 2048, 8192, 32
_STRIP = 128


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows; exact, and held within the range of a long."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1).astype(np.int64)


def _best(k: int):
    def of_tile(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        vectors = vectors.sort_values("vec_id", kind="stable")
        sizes = [x.embedding.map(len).to_numpy() for x in (queries, vectors)]
        for size in np.intersect1d(*sizes):
            (asked, asking), (ids, known) = (
                (x.vec_id.to_numpy()[n == size], np.floor(256 * np.array(x.embedding[n == size].tolist(), dtype=np.float64).reshape(-1, size)))
                for x, n in zip((queries, vectors), sizes, strict=True)
            )
            for at in range(0, len(asked), _STRIP):
                for query, scores in zip(asked[at : at + _STRIP], _products(asking[at : at + _STRIP], known), strict=True):
                    others = min(k + int(np.count_nonzero(ids == query)), len(ids))
                    near = np.flatnonzero(scores >= np.partition(scores, len(ids) - others)[len(ids) - others])
                    near = near[ids[near] != query]
                    found += [(query, ids[i], scores[i]) for i in near[np.lexsort((ids[near], ~scores[near]))][:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64").assign(block=vectors.block.iloc[0] if len(vectors) else 0)

    return of_tile


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k best other vectors for each query: query_id, rank (from 1), vec_id, score.

    Both tables have `vec_id` (integer) and `embedding` (array of numbers); other
    columns are ignored. Each component x counts as floor(256 * x). Equal scores go
    by the smaller vec_id; a query's own id is no candidate. Rows whose id or vector
    is null, or whose vector holds a null or non-finite component, take no part, and
    vectors of different length are not compared. A query id that is repeated is
    asked once; a candidate row that is repeated counts each time.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
    )
    queries, vectors = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), usable(vectors)
    rows, columns = (max(1, math.ceil(df.count() / size)) for df, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    tiles = [
        df.select("vec_id", "embedding", own.alias(name), every(n).alias(other)).groupBy("row", "block")
        for df, own, name, n, other in ((queries, dealt(rows), "row", columns, "block"), (vectors, dealt(columns), "block", rows, "row"))
    ]
    lists = tiles[0].cogroup(tiles[1]).applyInPandas(_best(k), "query_id long, vec_id long, score long, block int")
    best_first = (F.desc("score"), F.asc("vec_id"))
    while columns > 1:
        columns = math.ceil(columns / FAN_IN)
        lists = lists.withColumn("block", (F.col("block") / FAN_IN).cast("int"))
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "block").orderBy(*best_first))).where(F.col("rank") <= k).drop("rank")
    ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first)))
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, its 5 best matches in the whole `embeddings` table."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
