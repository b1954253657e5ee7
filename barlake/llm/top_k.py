"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into blocks. In a block each dimension has a list of the
candidates sorted by their value there. A query reads its lists from the side
that helps it most, all to the same depth, and scores every candidate it meets.
A candidate not met yet cannot score more than the values at that depth would,
so reading stops once this bound is below the k-th best score. Queries come in
blocks too; every pair of blocks is one task, and the best of each are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.sinks.saved import saved

#: Candidates and queries per block, and the depth first read in each list.
CANDIDATES, QUERIES, DEPTH = 8192, 1024, 64


def threshold_search(rows: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int):
    """The k best (id, score) for one query; ties go to the smaller id.

    ``order`` lists the candidates of each dimension by rising value.
    """
    used = np.flatnonzero(query)
    if not len(used):
        best = np.sort(ids[ids != own])[:k]
        return best, np.zeros(len(best))
    up = query[used] > 0
    met, depth, start = np.zeros(len(rows), bool), DEPTH, 0
    scores = np.full(len(rows), -np.inf)
    while True:
        end = min(depth, len(rows))
        from_top = order[len(rows) - end : len(rows) - start, used[up]]
        fresh = np.zeros(len(rows), bool)
        fresh[from_top] = fresh[order[start:end, used[~up]]] = True
        fresh &= ~met
        met |= fresh
        scores[fresh] = rows[fresh] @ query
        scores[ids == own] = -np.inf
        edge = np.where(up, order[len(rows) - end, used], order[end - 1, used])
        bound = rows[edge, used] @ query[used]
        if end == len(rows) or (len(rows) > k and np.partition(scores, -k)[-k] > bound):
            break
        start, depth = end, depth * 4
    found = np.flatnonzero(scores > -np.inf)
    best = found[np.lexsort((ids[found], -scores[found]))[:k]]
    return ids[best], scores[best]


def _search_block(k: int):
    def search(block: pd.DataFrame) -> pd.DataFrame:
        queries, candidates = block[block.is_query], block[~block.is_query]
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        rows, ids = np.array(list(candidates.vector), np.float64), candidates.vec_id.to_numpy()
        order, out = rows.argsort(axis=0, kind="stable"), []
        for own, vector in zip(queries.vec_id, queries.vector):
            best, scores = threshold_search(rows, ids, order, np.asarray(vector, np.float64), own, k)
            out.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores.astype(np.int64)}))
        return pd.concat(out)

    return search


def top_k(embeddings: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best other vectors.

    ``is_query`` is a condition on the rows; every row is a candidate. Vectors
    are turned into whole numbers, floor(scale * x), and scored by their inner
    product. Null and non-finite vectors take no part, and vectors of different
    lengths are not compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = embeddings.where(finite).select(
        "vec_id", F.size("embedding").alias("dims"), whole.alias("vector"), F.expr(is_query).alias("asks")
    )
    rows = saved(rows, "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, math.ceil(n / CANDIDATES)), max(1, math.ceil(n_queries / QUERIES))

    def dealt(part: DataFrame, query: bool) -> DataFrame:
        own, other = ("y", "x") if query else ("x", "y")
        n_own, n_other = (query_blocks, blocks) if query else (blocks, query_blocks)
        return part.select(
            "vec_id",
            "dims",
            "vector",
            F.lit(query).alias("is_query"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    pairs = dealt(rows.where("asks"), True).unionByName(dealt(rows, False)).groupBy("dims", "x", "y")
    found = pairs.applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
