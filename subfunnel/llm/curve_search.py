"""Approximate search for the largest inner products along several space-filling curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.vectors import ROWS_AT_ONCE, BestMatches, matrix, ranked_matches, search_in_cells, search_sides, usable_vectors

CURVES, DIMENSIONS, BITS = 8, 4, 12
RANGES = 10
SEED = 11


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (row, dimension) with ``bits`` bits each.

    Skilling, "Programming the Hilbert curve": from the top bit down, undo the exchanges and inversions that each
    sub-cube applies to the next; the Gray-decoded coordinates then hold the position's bits in turn.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            inverted = (axes[i] >> bit) & 1 == 1
            exchange = np.where(inverted, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(inverted, axes[0] ^ below, axes[0] ^ exchange)
            if i:
                axes[i] = axes[i] ^ exchange
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    position = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = (position << 1) | (((axis ^ flips) >> bit) & 1)
    return position


def curve_positions(vectors: np.ndarray, norm: float, searched: bool) -> np.ndarray:
    """Position of each vector on each curve (row, curve).

    Searched vectors are scaled by the largest ``norm`` and lifted to the unit sphere by one more component, queries are
    normalised, so the largest inner product is the nearest point.  Each curve sees its own random projection, shifted at
    random.
    """
    own = np.full(len(vectors), norm) if searched else np.sqrt((vectors**2).sum(axis=1))
    scaled = vectors / np.maximum(own, 1e-300)[:, None]
    lift = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) if searched else np.zeros(len(vectors))
    points, rng, positions = np.column_stack([scaled, lift]), np.random.default_rng(SEED), []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(points.shape[1], min(DIMENSIONS, points.shape[1]))))[0]
        unit = np.clip((points @ axes + 1) / 2, 0, 1) / 2 + rng.random(axes.shape[1]) / 2
        positions.append(hilbert_positions((unit * ((1 << BITS) - 1)).astype(np.int64), BITS))
    return np.column_stack(positions)


def _search_range(data: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if data.empty or queries.empty:
        return pd.DataFrame({"query": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})
    best = BestMatches(matrix(queries["vec"]), matrix(data["vec"]), data["vec_id"].to_numpy(), k)
    for start in range(0, len(data), ROWS_AT_ONCE):
        best.add(start, min(start + ROWS_AT_ONCE, len(data)), np.arange(len(queries)))
    return best.result(queries["vec_id"].to_numpy())


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """About the ``k`` nearest rows by inner product for each query: ``query_id, rank, vec_id, score``.

    Every vector lies on 8 curves, each cut into 10 ranges of equal counts (fewer when the table is small).  A query is compared with the vectors of its
    own range and the two next to it on every curve; the matches of all curves are merged and ranked by their exact
    score, ties to the smaller id.  A query with fewer than ``k`` vectors in these ranges gets fewer rows.  NULL and zero
    vectors and those with NULL or non-finite components take no part; a query never finds its own row.
    """
    nonzero = F.exists("vec", lambda x: x != 0)
    clean = usable_vectors(vectors, id_column, vector_column).where(nonzero)
    searched, queries, distinct = search_sides(clean, is_query, k)
    rows, norm = searched.agg(F.count(F.lit(1)), F.max(F.aggregate("vec", F.lit(0.0), lambda t, v: t + v * v))).first()
    norm = float(np.sqrt(norm or 0))

    def placed(side: DataFrame, is_searched: bool) -> DataFrame:
        @F.pandas_udf("array<long>")
        def positions(vecs: pd.Series) -> pd.Series:
            return pd.Series(list(curve_positions(matrix(vecs), norm, is_searched)), dtype=object)

        return side.select("vec_id", "vec", F.posexplode(positions("vec")).alias("curve", "position"))

    curves = placed(searched, True)
    ranges = max(1, min(RANGES, rows // (4 * k)))  # a range can fill a result
    shares = [i / ranges for i in range(1, ranges)]
    edges = {r["curve"]: r["edges"] for r in curves.groupBy("curve").agg(
        F.percentile_approx("position", shares, 10_000).alias("edges")).collect()} if ranges > 1 else {}
    limits = F.array(*[F.array(*[F.lit(e).cast("long") for e in edges.get(c, [])]).cast("array<long>") for c in range(CURVES)])
    number = F.size(F.filter(F.get(limits, F.col("curve")), lambda edge: edge < F.col("position")))
    data = curves.select("curve", number.alias("range"), "vec_id", "vec")
    asked = placed(distinct, False).select("curve", F.explode(F.sequence(number - 1, number + 1)).alias("range"), "vec_id", "vec")
    matches = search_in_cells(data, asked, ["curve", "range"], (rows // ranges, 3 * distinct.count() // ranges),
                              lambda found, query: _search_range(found, query, k + 1))
    return ranked_matches(matches, queries, distinct, k)
