"""What exact and approximate vector search share: clean vectors, cells of bounded size and the best matches of a cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.llm.storage import stored

MATCH_SCHEMA = "query long, vec_id long, score double"
DATA_PER_CELL, QUERIES_PER_CELL = 1 << 15, 1 << 12
ROWS_AT_ONCE = 512


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, vec)`` as doubles, without NULL or empty vectors and those with a NULL or non-finite component.

    Vectors of another length than the commonest one cannot be compared and are left out too.
    """
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    clean = stored(vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.transform(vector_column, lambda x: x.cast("double") + 0.0).alias("vec"))
                   .where(F.col("vec_id").isNotNull() & (F.size("vec") > 0) & finite))
    length = clean.groupBy(F.size("vec").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return clean.where(F.size("vec") == length["length"]) if length else clean


def first_copies(vectors: DataFrame, copies: int) -> DataFrame:
    """Of equal vectors, the ``copies`` with the least ids: no search for fewer matches can need another."""
    order = Window.partitionBy("vec").orderBy("vec_id")
    return vectors.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= copies).drop("_copy")


class BestMatches:
    """The ``k`` highest inner products of each query with rows of ``data``, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.data, self.ids, self.k = queries, data, ids, k
        self.best = np.full((len(queries), k), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        # Products of equal vectors may differ in their last bits; the final order uses freshly added ones.
        self.slack = 1e-12 * float(np.abs(queries).max(initial=0) * np.abs(data).max(initial=0)) * max(1, queries.shape[1])

    @property
    def threshold(self) -> np.ndarray:
        return self.best[:, 0] - self.slack

    def add(self, start: int, end: int, active: np.ndarray) -> None:
        """Compare the queries numbered ``active`` with rows ``start`` to ``end``."""
        scores = self.queries[active] @ self.data[start:end].T
        query, row = np.nonzero(scores >= self.threshold[active, None])
        self.found.append((active[query], row + start))
        self.best[active] = np.partition(np.concatenate([self.best[active], scores], axis=1), -self.k, axis=1)[:, -self.k :]
        self.best[active] = np.sort(self.best[active], axis=1)

    def result(self, query_ids: np.ndarray) -> pd.DataFrame:
        query, row = (np.concatenate(x) for x in zip(*self.found)) if self.found else (np.zeros(0, int),) * 2
        scores = np.einsum("ij,ij->i", self.queries[query], self.data[row])
        near = scores >= self.threshold[query]
        query, row, scores = query[near], row[near], scores[near]
        order = np.lexsort((self.ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        return pd.DataFrame({"query": query_ids[query[keep]], "vec_id": self.ids[row[keep]], "score": scores[keep]})


def search_in_cells(data: DataFrame, queries: DataFrame, keys: Sequence[str], sizes: tuple[int, int],
                    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Run ``search(data, queries)`` for all data and queries that share ``keys``, in cells of bounded size.

    ``sizes``: about how many data rows and queries share a key value.  Both are dealt out evenly by id, and every part of
    the one meets every part of the other.
    """
    parts = [max(1, -(-size // limit)) for size, limit in zip(sizes, (DATA_PER_CELL, QUERIES_PER_CELL))]

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(parts[1 - own] - 1)))
        return rows.withColumn(f"cell_{own}", F.pmod(F.xxhash64("vec_id"), F.lit(parts[own])).cast("int")).withColumn(f"cell_{1 - own}", every)

    by = [*keys, "cell_0", "cell_1"]
    return dealt(data, 0).groupBy(*by).cogroup(dealt(queries, 1).groupBy(*by)).applyInPandas(search, MATCH_SCHEMA)


def ranked_matches(matches: DataFrame, queries: DataFrame, distinct: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the first ``k`` matches of each query, itself left out.

    ``matches`` are those of one query for each distinct vector (``distinct(vec_id, vec)``), ``k + 1`` of them at least.
    """
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = matches.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    same = queries.select(F.col("vec_id").alias("query_id"), "vec").join(distinct.select(F.col("vec_id").alias("query"), "vec"), "vec").select("query_id", "query")
    lists = merged.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("matches"))
    own = F.slice(F.filter("matches", lambda m: m["vec_id"] != F.col("query_id")), 1, k)
    return same.join(lists, "query").select("query_id", F.posexplode(own).alias("rank", "m")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "m.vec_id", "m.score")


def distinct_queries(queries: DataFrame) -> DataFrame:
    """One query, that with the least id, for each distinct vector."""
    return queries.groupBy("vec").agg(F.min("vec_id").alias("vec_id"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float)


def search_sides(vectors: DataFrame, is_query: Column, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Searched rows, all queries and distinct queries, stored for repeated use."""
    queries = vectors.where(is_query)
    return stored(first_copies(vectors, k + 1)), queries, stored(distinct_queries(queries))
