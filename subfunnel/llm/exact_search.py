"""Exact search for the largest inner products, with an index of pivots and distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.vectors import ROWS_AT_ONCE, BestMatches, matrix, ranked_matches, search_in_cells, search_sides, usable_vectors

PIVOTS = 64


def _distances(points: np.ndarray, pivots: np.ndarray, radius: float, searched: bool) -> np.ndarray:
    """Distances to the pivots once every searched vector has got one more component that lifts it to norm ``radius``.

    A query's extra component is 0.  Then the largest inner product is the nearest neighbour.
    """
    lift = np.sqrt(np.maximum(radius**2 - (pivots**2).sum(axis=1), 0))
    own = np.sqrt(np.maximum(radius**2 - (points**2).sum(axis=1), 0)) if searched else np.zeros(len(points))
    norms = (points**2).sum(axis=1) + own**2
    return np.sqrt(np.maximum(norms[:, None] + radius**2 - 2 * (points @ pivots.T + own[:, None] * lift), 0))


def _search_annuli(data: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, radius: float, k: int) -> pd.DataFrame:
    """Matches of a cell.  Rings around the pivots are opened in the order of the best score that they can hold.

    By the triangle inequality, a vector in a ring is at least as far from a query as the ring's nearer edge is from the
    query's own distance to the pivot.  The search ends when no ring can reach any query's ``k``-th score.
    """
    ids, x, q = data["vec_id"].to_numpy(), matrix(data["vec"]), matrix(queries["vec"])
    if not len(x) or not len(q):
        return pd.DataFrame({"query": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})
    pivot, distance = data["pivot"].to_numpy(), data["distance"].to_numpy()
    order = np.lexsort((distance, pivot))
    ids, x, pivot, distance = ids[order], x[order], pivot[order], distance[order]
    edges = np.flatnonzero(np.diff(pivot, prepend=-1))
    starts = np.concatenate([np.arange(a, b, ROWS_AT_ONCE) for a, b in zip(edges, [*edges[1:], len(x)])])
    ends = np.append(starts[1:], len(x))
    to_pivot = _distances(q, pivots, radius, searched=False)[:, pivot[starts]]
    gap = np.maximum(0, np.maximum(to_pivot - distance[ends - 1], distance[starts] - to_pivot))
    bound = ((q**2).sum(axis=1)[:, None] + radius**2 - gap**2) / 2
    bound += 1e-9 * (1 + np.abs(bound))
    best = BestMatches(q, x, ids, k)
    for ring in np.argsort(-bound.max(axis=0), kind="stable"):
        if bound[:, ring].max() < best.threshold.min():
            break
        active = np.flatnonzero(bound[:, ring] >= best.threshold)
        if len(active):
            best.add(starts[ring], ends[ring], active)
    return best.result(queries["vec_id"].to_numpy())


def exact_top_k(vectors: DataFrame, is_query, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding",
                pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``.  All other rows are candidates, a query's own row is not; with fewer than
    ``k`` candidates all are returned.  Equal scores rank by the smaller id.  NULL vectors and those with NULL or
    non-finite components take no part.  Scores are exact for integer components while products stay below 2^53.  The
    pivots are a bounded sample; every vector is keyed by its nearest pivot and its distance.
    """
    clean = usable_vectors(vectors, id_column, vector_column)
    searched, queries, distinct = search_sides(clean, is_query, k)
    sample = [r["vec"] for r in searched.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    rows, norm = searched.agg(F.count(F.lit(1)), F.max(F.aggregate("vec", F.lit(0.0), lambda t, v: t + v * v))).first()
    centres, radius = np.array(sample or [[]], float), float(np.sqrt(norm or 0))

    @F.pandas_udf("pivot int, distance double")
    def index_key(vecs: pd.Series) -> pd.DataFrame:
        to_pivots = _distances(matrix(vecs), centres, radius, searched=True)
        return pd.DataFrame({"pivot": to_pivots.argmin(axis=1), "distance": to_pivots.min(axis=1)})

    indexed = searched.withColumn("key", index_key("vec")).select("vec_id", "vec", "key.*")
    matches = search_in_cells(indexed, distinct.select("vec_id", "vec"), [], (rows, distinct.count()),
                              lambda data, asked: _search_annuli(data, asked, centres, radius, k + 1))
    return ranked_matches(matches, queries, distinct, k)
