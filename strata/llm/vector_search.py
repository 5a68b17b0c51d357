"""Exact top-k inner-product search with a vector-approximation file.

Every vector component is put into a coarse cell. The cells alone bound each inner product from
above, so for each query the candidates are visited in order of their bounds, their exact vectors
scored, and the visit ends when no remaining bound can reach the k-th best score. Queries and
vectors meet in bounded blocks, each pair of blocks yields at most k rows per query, and these are
merged; no task holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import table

CELL_WIDTH = 8
QUERY_BLOCK = 2_048
VECTOR_BLOCK = 16_384
VISIT = 64
LONG = np.iinfo(np.int64)


def inner_products(vectors: np.ndarray, query: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Exact products of integers; those beyond 64 bits become the nearest long. ``reach`` holds their largest sizes."""
    scores = vectors @ query  # wraps around, which is right for all results that fit
    wide = np.flatnonzero(reach >= 2.0**62)
    if len(wide):
        exact = vectors[wide].astype(object) @ query.astype(object)
        scores[wide] = [min(max(x, LONG.min), LONG.max) for x in exact]
    return scores


def top_of_block(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query row, id, score) of integer ``vectors`` for each query, ties to smaller ids.

    ``own`` holds each query's id, which is no candidate of its own.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    cells = np.floor_divide(vectors, CELL_WIDTH)
    # A component lies in [cell * width, cell * width + width - 1]; only positive query components
    # gain from the upper end.
    asked = queries.astype(np.float64)
    slack = (CELL_WIDTH - 1) * np.maximum(asked, 0).sum(axis=1)
    bounds = (asked @ cells.T.astype(np.float64)) * CELL_WIDTH + slack[:, None]
    length, asked_length = np.linalg.norm(vectors.astype(np.float64), axis=1), np.linalg.norm(asked, axis=1)
    room = CELL_WIDTH * vectors.shape[1] ** 0.5
    bounds += 1e-9 * asked_length[:, None] * (length + room) + 1  # rounding of large products
    np.maximum(bounds, float(LONG.min), out=bounds)
    rows, found, scores = [], [], []
    for q, bound in enumerate(bounds):
        bound[np.searchsorted(ids, own[q], "left") : np.searchsorted(ids, own[q], "right")] = -np.inf
        best_score, best_at = np.zeros(0, np.int64), np.zeros(0, np.int64)
        width, open_ = max(VISIT, 2 * k), np.isfinite(bound)
        while open_.any():
            left = np.flatnonzero(open_)
            if len(left) > width:
                left = left[np.argpartition(-bound[left], width)[:width]]
            open_[left] = False
            best_at = np.concatenate([best_at, left])
            best_score = np.concatenate([best_score, inner_products(vectors[left], queries[q], length[left] * asked_length[q])])
            best = np.lexsort((best_at, ~best_score))[:k]
            best_at, best_score = best_at[best], best_score[best]
            if len(best) == k:
                open_ &= bound >= best_score[-1]
            width *= 4
        rows.append(np.full(len(best_at), q))
        found.append(ids[best_at])
        scores.append(best_score)
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, <id_col>, score``.

    Components become ``floor(scale * x)``. Components and scores that no long can hold become the nearest
    long. Candidates are all rows but those with the query's own id; ties go to the smaller id. Vectors that are null, or hold null or
    non-finite components, and rows without an id take no part; shorter vectors count as padded
    with zeros. An empty table, or one without queries, gives an empty result.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    n, asking, size = kept.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    query_blocks, vector_blocks = -(-(asking or 0) // QUERY_BLOCK) or 1, -(-n // VECTOR_BLOCK) or 1

    def blocks(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = kept.where("asks").select("id", "v", blocks(query_blocks).alias("qb"), every(vector_blocks).alias("vb"))
    held = kept.select("id", "v", blocks(vector_blocks).alias("vb"), every(query_blocks).alias("qb"))

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), size or 0), np.int64)
        for i, v in enumerate(column):
            out[i, : len(v)] = v
        return out

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        own = left["id"].to_numpy()
        rows, ids, scores = top_of_block(matrix(left["v"]), matrix(right["v"]), right["id"].to_numpy(), own, k)
        return pd.DataFrame({"query_id": own[rows], "id": ids, "score": scores})

    best = asked.groupBy("qb", "vb").cogroup(held.groupBy("qb", "vb")).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, by id."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
