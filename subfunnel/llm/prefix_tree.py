"""Prefix tree of conversations: which turns they share from the start, and totals over every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.llm.storage import stored

# Levels of one path that a round of compression handles together; each round multiplies it.
RUN_LEVELS = 4096
MOST_LEVELS = 1 << 62
SORT_PREFIX = 64
NODE = ["conv_id", "depth"]
TOTALS = ["n_leaves", "saved_tokens"]


@dataclass
class PrefixTree:
    """``nodes``: one row per node.  ``endings(conv_id, depth, member)``: the node at which each conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def number_turns(turns: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """``conv_id``, ``block`` and ``place`` (from 1) of every turn in its conversation, with the ``carried`` columns.

    Turns are ordered by ``turn`` (NULL first), then role and text.  They are range-partitioned by that order, so the turns of a
    very long conversation spread over several blocks, each of which only needs the number of turns before it.  Turns
    without a ``conv_id`` belong to no conversation and drop out.
    """
    carried = carried or {"role": F.col("role"), "text": F.col("text")}
    known = turns.where("conv_id IS NOT NULL").withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    ordered = known.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, SORT_PREFIX)).sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    # The id holds the partition in its upper and the position there in its lower 33 bits.
    rows = stored(ordered.select("conv_id", F.monotonically_increasing_id().alias("at"), *[c.alias(n) for n, c in carried.items()]))
    rows = rows.withColumn("block", F.shiftright("at", 33))
    blocks = rows.groupBy("conv_id", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("turns"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("conv_id", "block", (F.coalesce(F.sum("turns").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(shifts, ["conv_id", "block"]).select("conv_id", "block", (F.col("at") + F.col("shift")).alias("place"), *carried)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the identity of the prefix that it ends (``p0``, ``p1``) and of the one before (``u0``, ``u1``).

    A prefix is named by the exclusive or of hashes of its turns, each taken with its place.  These 128 bits combine in any
    grouping, so blocks of one conversation are hashed apart and joined by what precedes them.
    """
    numbered = number_turns(turns, {"h0": F.xxhash64(F.lit(0), "role", "text"), "h1": F.xxhash64(F.lit(1), "role", "text"),
                                    "chars": F.length("text").cast("bigint")})
    terms = numbered.select("conv_id", "block", "place", "chars", *[F.xxhash64("place", f"h{i}").alias(f"t{i}") for i in (0, 1)])
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    local = terms.withColumns({f"x{i}": F.bit_xor(f"t{i}").over(so_far) for i in (0, 1)})
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = terms.groupBy("conv_id", "block").agg(*[F.bit_xor(f"t{i}").alias(f"t{i}") for i in (0, 1)])
    # A partition border cuts one conversation at most, so there are fewer of these rows than partitions.
    carried = blocks.select("conv_id", "block", *[F.bit_xor(f"t{i}").over(earlier).alias(f"c{i}") for i in (0, 1)]).where("c0 IS NOT NULL")
    whole = local.join(F.broadcast(carried), ["conv_id", "block"], "left")
    ends = {f"p{i}": F.col(f"x{i}").bitwiseXOR(F.coalesce(f"c{i}", F.lit(0))) for i in (0, 1)}
    return whole.select("conv_id", F.col("place").alias("depth"), "chars", *[e.alias(n) for n, e in ends.items()],
                        *[ends[f"p{i}"].bitwiseXOR(F.col(f"t{i}")).alias(f"u{i}") for i in (0, 1)])


def _compress(live: DataFrame, levels: int) -> DataFrame:
    """``live`` with ``top``: the depth of the first node of the unary run that a node is merged into (its own: not merged).

    The top gets the totals of its run and the children of its last node; ``above_<total>`` is what the run holds above a node.
    Runs stay on one path (nodes named after one conversation) and inside ``levels`` levels.  Branching nodes are at most
    the square root of twice the number of turns on any path, since every branch is a conversation as long as the path so
    far; so no group is large.
    """
    group = ["conv_id", "run_block", "unary"]
    path = Window.partitionBy(*group).orderBy("depth")
    placed = live.withColumns({"run_block": F.floor(F.col("depth") / levels), "unary": F.col("open") <= 1})
    follows = F.col("unary") & (F.col("up_conv_id") == F.col("conv_id")) & (F.col("up_depth") == F.lag("depth").over(path))
    starts = placed.withColumn("start", F.when(~F.coalesce(follows, F.lit(False)), F.col("depth")))
    topped = starts.withColumn("top", F.last("start", ignorenulls=True).over(path))
    run = Window.partitionBy(*group, "top")
    above = run.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return topped.select(
        *NODE, "up_conv_id", "up_depth", "top", F.min("open").over(run).alias("open"),
        *[F.coalesce(F.sum(t).over(above), F.lit(0)).alias(f"above_{t}") for t in TOTALS], *[F.sum(t).over(run).alias(t) for t in TOTALS])


def _without_merged(pressed: DataFrame) -> DataFrame:
    """The nodes that are left, with the children of a run's last node hanging on its top."""
    merged = pressed.where("top < depth").select(F.col("conv_id").alias("up_conv_id"), F.col("depth").alias("up_depth"), F.col("top").alias("up_top"))
    return pressed.where("top = depth").join(merged, ["up_conv_id", "up_depth"], "left").select(
        *NODE, "up_conv_id", F.coalesce("up_top", "up_depth").alias("up_depth"), "open", *TOTALS)


def _rake(live: DataFrame) -> DataFrame:
    """``live`` with ``raked`` set on leaves, whose totals their parents take over."""
    leaf = F.col("open") == 0
    given = live.where(leaf & F.col("up_conv_id").isNotNull()).groupBy(F.col("up_conv_id").alias("conv_id"), F.col("up_depth").alias("depth")).agg(
        F.count(F.lit(1)).alias("gone"), *[F.sum(t).alias(f"given_{t}") for t in TOTALS])
    return live.join(given, NODE, "left").select(
        *NODE, "up_conv_id", "up_depth", leaf.alias("raked"), (F.col("open") - F.coalesce("gone", F.lit(0))).alias("open"),
        *[(F.col(t) + F.coalesce(f"given_{t}", F.lit(0))).alias(t) for t in TOTALS])


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums of the columns :data:`TOTALS` over the subtree of every node, its top included, by parallel tree contraction.

    ``nodes`` has ``conv_id``, ``depth``, the parent's ``up_conv_id`` and ``up_depth`` (NULL for the root) and ``open``, the number of
    children.  Each round compresses unary runs into their first node and rakes all leaves into their parents, until no
    node is left; the number of rounds grows with the logarithm of the tree's size, not with its depth.  Then the rounds are
    undone from the last to the first: a raked node's total was complete when it left, and a merged one's is that of its run's
    top less what lies above it.
    """
    live, rounds, levels = nodes, [], RUN_LEVELS
    while True:
        pressed = stored(_compress(live, levels))
        raked = stored(_rake(_without_merged(pressed)))
        rounds.append((pressed, raked))
        live, levels = raked.where("NOT raked").drop("raked"), min(levels * RUN_LEVELS, MOST_LEVELS)
        if live.isEmpty():
            break
    known = None
    for pressed, raked in reversed(rounds):
        complete = raked.where("raked").select(*NODE, *TOTALS)
        known = complete if known is None else known.unionByName(complete)
        runs = pressed.select("conv_id", F.col("top").alias("depth"), F.col("depth").alias("own_depth"), *[f"above_{t}" for t in TOTALS])
        known = known.join(runs, NODE).select("conv_id", F.col("own_depth").alias("depth"), *[(F.col(t) - F.col(f"above_{t}")).alias(t) for t in TOTALS])
    return known


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all distinct starts of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations(conv_id)`` names those that count even without turns.  A
    node is one sequence of first turns (role and text); conversations starting with it are its members.  It is named by its
    least member and its ``depth``, so ``text`` and role of its last turn are found there.  Columns of the nodes: ``conv_id``,
    ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of its
    subtree) and ``saved_tokens``: the characters that storing shared turns once saves in its subtree.

    NULL roles and texts are empty, repeated turns are turns of their own, and rows without a ``conv_id`` drop out.  Without any
    conversation there is no node.
    """
    rows = stored(_prefixes(turns))
    everyone = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(
        conversations.select("conv_id").where("conv_id IS NOT NULL"))
    everyone = everyone.distinct()
    key = ["depth", "p0", "p1"]
    groups = rows.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                    *[F.first(c).alias(c) for c in ("chars", "u0", "u1")])
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    first = groups.where("depth = 1").join(F.broadcast(root.select(F.col("conv_id").alias("up_conv_id"))))
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("p0").alias("u0"), F.col("p1").alias("u1"), F.col("conv_id").alias("up_conv_id"))
    deeper = groups.where("depth > 1").join(parents, ["depth", "u0", "u1"])
    columns = [*NODE, "up_conv_id", "n_convs", "chars"]
    linked = stored(first.select(*columns).unionByName(deeper.select(*columns)).unionByName(root.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("up_conv_id"), "n_convs", F.lit(0).cast("bigint").alias("chars"))))

    children = linked.where("depth > 0").groupBy(F.col("up_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(linked.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    totals = subtree_totals(nodes.select(
        *NODE, "up_conv_id", F.when(F.col("up_conv_id").isNotNull(), F.col("depth") - 1).alias("up_depth"), F.col("n_children").alias("open"),
        (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")))

    last = rows.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct(*key)).alias("end")).select("member", "end.*")
    silent = everyone.join(last, F.col("conv_id") == F.col("member"), "left_anti").select(F.col("conv_id").alias("member"))
    endings = last.join(groups.select(*key, "conv_id"), key).select(*NODE, "member").unionByName(
        silent.join(F.broadcast(root.select("conv_id"))).select("conv_id", F.lit(0).cast("bigint").alias("depth"), "member"))
    named = nodes.withColumnRenamed("up_conv_id", "parent_conv_id").select(*NODE, "parent_conv_id", "n_convs", "n_children")
    return PrefixTree(named.join(totals, NODE), endings)


def _per_node(batches: Iterator[pd.DataFrame], start: Callable, add: Callable, end: Callable) -> Iterator[pd.DataFrame]:
    """Fold the runs of rows of one node, which may go on over several batches."""
    node, state = None, None
    for rows in batches:
        done = []
        for key, part in rows.groupby(NODE, sort=False):
            if key != node:
                if node is not None:
                    done.append((*node, end(state)))
                node, state = key, start()
            add(state, part)
        yield pd.DataFrame(done, columns=[*NODE, "digest"])
    if node is not None:
        yield pd.DataFrame([(*node, end(state))], columns=[*NODE, "digest"])


def digest_endings(endings: DataFrame) -> DataFrame:
    """``(conv_id, depth, digest)``: SHA-256 of the members ending at each node, as ascending decimal ids joined by commas.

    Ids are sorted over all tasks and joined to pieces where they lie; then one task per node hashes its pieces in order, holding
    one at a time.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = rows.groupby(NODE, sort=False)["member"]
            yield parts.agg(first="first", ids=lambda m: ",".join(map(str, m))).reset_index()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def add(state: list, part: pd.DataFrame) -> None:
            for ids in part["ids"]:
                state[0].update((("," if state[1] else "") + ids).encode())
                state[1] = True

        return _per_node(batches, lambda: [hashlib.sha256(), False], add, lambda state: state[0].hexdigest())

    ordered = stored(endings).repartitionByRange(*NODE, "member").sortWithinPartitions(*NODE, "member")
    joined = ordered.mapInPandas(pieces, "conv_id bigint, depth bigint, first bigint, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(digests, "conv_id bigint, depth bigint, digest string")
