"""The prefix tree against a dictionary of all starts of all conversations."""

import hashlib
import random
from collections import defaultdict

from subfunnel.llm import prefix_tree, queries

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, block string"


def _brute_force(turns, ids):
    """Node rows from every conversation's turns in order."""
    rows = defaultdict(list)
    for c, turn, role, text, *_ in turns:
        if c is not None:
            rows[c].append((turn is not None, turn or 0, role or "", text or ""))
    starts, ends = defaultdict(list), defaultdict(list)
    for c in sorted(set(ids) | set(rows)):
        path = tuple(r[2:] for r in sorted(rows[c]))
        ends[path].append(c)
        for depth in range(len(path) + 1):
            starts[path[:depth]].append(c)
    children, totals, nodes = defaultdict(list), {}, set()
    for path in sorted(starts, key=len, reverse=True):
        below = [totals[p] for p in children[path]]
        saved = (len(starts[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(s for _, s in below)
        totals[path] = (sum(n for n, _ in below) or 1, saved)
        if path:
            children[path[:-1]].append(path)
        nodes.add((starts[path][0], len(path), starts[path[:-1]][0] if path else None, len(starts[path]), len(children[path]), *totals[path],
                   hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()))
    return nodes


def _tree(spark, turns, ids):
    rows = queries.conversation_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id bigint")).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def test_nodes_are_those_of_all_starts(spark):
    # Made-up turns of two words, so that conversations share many starts; some ids, turns, roles and texts are NULL.
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "user", None, ""]), rng.choice(["a", "a", "bb", None]), 1, "clash")
             for c in range(-3, 60) for t in range(rng.choice([0, 1, 3, 6]))]
    turns += [(5, None, "user", "first", 1, ""), (5, None, "user", "first", 1, ""), (None, 1, "user", "nobody's", 1, "")]
    ids = [*range(-3, 60), 1000, 1001]
    assert _tree(spark, turns, ids) == _brute_force(turns, ids)


def test_a_long_conversation_spreads_over_tasks(spark):
    # Made-up turns: two conversations part after 6000 common turns, a third one after 10.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = [(c, t, "user", f"{t}" if t < common else f"{c}-{t}", 0, "") for c, common in ((1, 9000), (2, 6000), (3, 10)) for t in range(common + 50)]
        numbered = prefix_tree.number_turns(spark.createDataFrame(turns, TURNS))
        assert numbered.where("conv_id = 1").select("block").distinct().count() > 1
        assert _tree(spark, turns, [1, 2, 3]) == _brute_force(turns, [1, 2, 3])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_without_turns_there_is_a_root_or_nothing(spark):
    assert _tree(spark, [], [4, 2]) == _brute_force([], [4, 2])
    assert _tree(spark, [], []) == set()
