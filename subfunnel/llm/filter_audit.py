"""How quality filters overlap and interact, for every order in which they could run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.storage import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of one text, by filter letter.

    A: fewer than 100 words; B: distinct words under 80% of all; C: A-Z over 10% of the characters; D: one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text) * 10,
        "D": F.length(F.translate(text, "#$%&*|", "")) < F.length(text),
    }


def failure_facts(docs: DataFrame, failures: dict[str, Column], *, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "lang") -> DataFrame:
    """Per document its ``id``, ``part``, ``pattern`` of failed filters (bit i: the i-th fails) and the ``digest`` of its text.

    NULL texts are empty and NULL parts an empty string.  Texts are read once here; all that follows moves these small facts.
    """
    pattern = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    named = docs.select(F.col(id_column).alias("id"), F.coalesce(part_column, F.lit("")).alias("part"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    return named.select("id", "part", pattern.cast("int").alias("pattern"), F.sha2("text", 256).alias("digest"))


def failure_counts(facts: DataFrame, copy_bit: int, marks: Sequence[str] = ()) -> DataFrame:
    """Documents per ``part`` and ``pattern``, one row for each pattern that occurs; ``copy_bit`` is set on copies.

    A copy has the text of a smaller id in any part.  A row without an id comes after all others, and of rows that share an
    id and text one is the original.  ``documents`` counts rows, and each of the boolean columns ``marks`` (NULL: false) those
    where it holds.  A group of copies, however large, is a minimum that every task aggregates before the shuffle.
    """
    facts = stored(facts.select("part", "pattern", "digest", F.col("id").isNull().alias("unnamed"), "id",
                                *[F.coalesce(m, F.lit(False)).cast("bigint").alias(m) for m in marks]))
    measures = ["documents", *marks]

    def counted(rows: DataFrame, sign: int, copy: int) -> DataFrame:
        sums = rows.groupBy("part", "pattern").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(m).alias(m) for m in marks])
        return sums.select("part", (F.col("pattern") + copy).alias("pattern"), *[(F.col(m) * sign).alias(m) for m in measures])

    first = facts.groupBy("digest").agg(F.min(F.struct("unnamed", "id", "part", "pattern", *marks)).alias("first")).select("first.*")
    cells = counted(facts, 1, 1 << copy_bit).unionByName(counted(first, -1, 1 << copy_bit)).unionByName(counted(first, 1, 0))
    return cells.groupBy("part", "pattern").agg(*[F.sum(m).alias(m) for m in measures]).where("documents > 0")


def audit_orders(counts: DataFrame, filters: str, marks: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, per part of :func:`failure_counts`.

    A part's counts become a tensor with one axis of length two (pass, fail) for each filter.  Each figure is a contraction
    that selects pass, fail or both along every axis: the filters before a step pass, its own one fails, later ones are
    open.  Columns: ``part``, ``filter_order``, ``step`` (from 1), ``filter``; ``kept`` after the step; ``removed`` by it;
    ``redundant``, failing but removed before; ``unique_fails``, failing this filter only; ``shapley``, ``removed`` summed over
    all orders; and ``removed_<mark>`` for each mark.  An empty table has no parts, hence no rows.
    """
    n, measures = len(filters), ("documents", *marks)
    orders = list(permutations(range(n)))
    steps = [(order, k) for order in orders for k in range(n)]
    own = np.array([order[k] for order, k in steps])
    passed, failed, both = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])

    def selection(before: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """(steps, filters, 2): what each step selects along each filter's axis."""
        return np.array([[before if order.index(f) < k else at if order.index(f) == k else after for f in range(n)] for order, k in steps])

    removed_by, kept_by = selection(passed, failed, both), selection(passed, passed, both)
    only_by, all_by = selection(passed, failed, passed), selection(both, failed, both)

    def contract(tensor: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """(steps, measures): the tensor summed over what each step selects."""
        operands = [x for f in range(n) for x in (chosen[:, f], [n + 1, f])]
        return np.einsum(tensor, [*range(n), n], *operands, [n + 1, n], optimize="greedy")

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((2,) * n + (len(measures),), np.int64)
        for pattern, *values in cells[["pattern", *measures]].itertuples(index=False):
            tensor[tuple(pattern >> f & 1 for f in range(n))] += np.array(values, np.int64)
        removed, kept = contract(tensor, removed_by), contract(tensor, kept_by)[:, 0]
        return pd.DataFrame({
            "part": cells["part"].iloc[0], "filter_order": ["".join(filters[f] for f in order) for order, _ in steps],
            "step": [k + 1 for _, k in steps], "filter": [filters[f] for f in own], "kept": kept, "removed": removed[:, 0],
            "redundant": contract(tensor, all_by)[:, 0] - removed[:, 0], "unique_fails": contract(tensor, only_by)[:, 0],
            "shapley": np.bincount(own, removed[:, 0], n).astype(np.int64)[own],
        } | {f"removed_{mark}": removed[:, i] for i, mark in enumerate(marks, 1)})

    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *[f"removed_{m}" for m in marks]]
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"`{c}` bigint" for c in numbers)
    return counts.groupBy("part").applyInPandas(audit, schema)
