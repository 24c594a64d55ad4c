"""Mixing sources to target weights, with Spark's own functions only.

Each source is a stream of its documents in a random order that depends on their ids alone, repeated as often as the
mix needs.  The stream is cut into blocks of equal word counts.  A splitting tree deals each source's blocks out to the
output shards: every node splits its quotas between its two halves as if the blocks had been shuffled and dealt, so each
shard is a fair sample of the mix and no block goes to two shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.llm.expressions import let
from subfunnel.llm.storage import stored
from subfunnel.operators.ranking import global_row_number
from subfunnel.workspace import shared_dir

BLOCK_WORDS = 256
SHARD_WORDS = 1 << 22
ORDER_GROUPS = 4096
SEED = 20240229


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and the control characters 9 to 13; 0 for NULL."""
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, r"[^ \t-\r]+", "w"), r"[ \t-\r]+", "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_ratio: float, max_repeats: float) -> DataFrame:
    """``(source, source_no, source_size, target)`` by source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``budget_ratio`` times all words by
    weight.  No target exceeds ``max_repeats`` times its source; what is cut off is shared again among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(global_row_number(totals, [F.asc_nulls_last("source")], "source_no").withColumn(
        "weight", F.get(cycle, (F.col("source_no") - 1) % len(weights))))
    full = F.col("source_size") * float(max_repeats)
    budget = (ranked.agg(F.sum("source_size")).first()[0] or 0) * budget_ratio
    share, filled = 0.0, -1
    while True:
        at_limit = full <= F.col("weight") * share
        count, taken, weight = ranked.agg(F.count_if(at_limit), F.sum(F.when(at_limit, full)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if count == filled or not weight:
            break
        filled, share = count, (budget - (taken or 0)) / weight
    return ranked.select("source", "source_no", "source_size", F.least(full, F.col("weight") * share).alias("target"))


def _hypergeometric(good: Column, population: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` draws without replacement are good, by inverting the distribution at ``uniform``.

    Probabilities follow from their ratios, summed within eight standard deviations of the mean.
    """
    n, k, d = (c.cast("double") for c in (population, good, draws))
    mean = d * k / F.greatest(n, F.lit(1.0))
    spread = 8 * F.sqrt(F.greatest(mean * (1 - k / F.greatest(n, F.lit(1.0))), F.lit(0.0))) + 1
    low = F.greatest(F.lit(0.0), d - (n - k), F.floor(mean - spread)).cast("bigint")
    high = F.least(k, d, F.ceil(mean + spread)).cast("bigint")

    def step(acc: Column, x: Column) -> Column:
        ratio = (k - x) * (d - x) / ((x + 1) * (n - k - d + x + 1))
        return F.struct((acc["weight"] * ratio).alias("weight"), (acc["total"] + acc["weight"]).alias("total"),
                        (acc["below"] + F.when(acc["total"] + acc["weight"] <= acc["limit"], 1).otherwise(0)).alias("below"), acc["limit"].alias("limit"))

    def walk(limit: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"), F.lit(0).alias("below"), limit.alias("limit"))
        return F.aggregate(F.sequence(low, high), start, step)

    return F.least(low + walk(uniform * walk(F.lit(-1.0))["total"])["below"], high)


def shard_quotas(targets: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """``(source_no, shard, quota)``: blocks of each source for each output shard, from the splitting tree.

    A node holds the quotas of all sources for a range of shards.  One row per source enters it, as many as the mix has
    weights.
    """
    blocks = F.ceil(F.col("target") / BLOCK_WORDS).cast("bigint")
    nodes = (
        targets.agg(F.array_sort(F.collect_list(F.struct("source_no", blocks.alias("quota")))).alias("quotas"))
        .withColumns({"low": F.lit(0), "high": F.lit(shards)})
        .withColumn("all_blocks", F.aggregate("quotas", F.lit(0).cast("bigint"), lambda t, q: t + q["quota"]))
    )

    def capacity(a: Column, b: Column) -> Column:
        edge = lambda shard: F.floor(F.col("all_blocks").cast("decimal(28,0)") * shard / shards).cast("bigint")
        return edge(b) - edge(a)

    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")

    def deal(acc: Column, q: Column) -> Column:
        uniform = F.pmod(F.xxhash64(F.lit(seed), F.col("low"), F.col("high"), q["source_no"]), F.lit(1 << 53)) / float(1 << 53)
        drawn = _hypergeometric(q["quota"], acc["left"], acc["need"], uniform)
        return let(drawn, lambda x: F.struct(
            (acc["left"] - q["quota"]).alias("left"), (acc["need"] - x).alias("need"),
            F.concat(acc["quotas"], F.array(F.struct(q["source_no"].alias("source_no"), x.alias("quota")))).alias("quotas")))

    for _ in range(max(0, (shards - 1).bit_length())):
        start = F.struct(capacity(F.col("low"), F.col("high")).alias("left"), capacity(F.col("low"), F.col("middle")).alias("need"),
                         F.slice("quotas", 1, 0).alias("quotas"))
        left = F.aggregate("quotas", start, deal)["quotas"]
        rest = F.zip_with("quotas", "first_half", lambda q, x: F.struct(q["source_no"].alias("source_no"), (q["quota"] - x["quota"]).alias("quota")))
        whole = F.array(F.struct("low", "high", "quotas"))
        halves = F.array(F.struct("low", F.col("middle").alias("high"), F.col("first_half").alias("quotas")),
                         F.struct(F.col("middle").alias("low"), "high", rest.alias("quotas")))
        nodes = (nodes.withColumn("middle", middle)
                 .withColumn("first_half", F.when(F.col("high") - F.col("low") > 1, left))
                 .select("all_blocks", F.inline(F.when(F.col("high") - F.col("low") > 1, halves).otherwise(whole))))
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas"))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget_ratio: float = 1.5, max_repeats: float = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = SEED) -> DataFrame:
    """The mix as one row per document copy: ``doc_id, size, source_size, target, copy, words, shard, place``.

    ``words`` of the copy belong to the mix, counted from its start: all of them but for the last copy of a source,
    which is cut where the target is reached.  A document outside the mix has one row with ``copy`` NULL and 0 words.
    ``shard`` and ``place`` are its output shard and its order there.  Draws depend on ids and ``seed`` only, and on the
    text where the id is NULL, so a rerun gives the same mix.  NULL sources form one source, texts without words have size
    0, repeated rows are drawn each by itself, and an empty table gives an empty mix.
    """
    return _draws(docs, F.monotonically_increasing_id(), weights, budget_ratio, max_repeats, id_column, text_column, source_column, seed).drop("row")


def _draws(docs: DataFrame, row: Column, weights: Sequence[float], budget_ratio: float, max_repeats: float,
           id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    """The mix as in ``mix_sources``, with the unique key ``row`` of the row that each copy is of."""
    name = F.when(F.col(id_column).isNull(), F.xxhash64(F.col(text_column)))
    sizes = stored(docs.select(row.alias("row"), F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_column), name).alias("turn")))
    targets = stored(source_targets(sizes, weights, budget_ratio, max_repeats))
    rows = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "doc_id", "size", "source_no", "source_size", "target", "turn").withColumn("bucket", F.pmod("turn", F.lit(ORDER_GROUPS)))

    # The position of a document in its source's stream: words in earlier groups, then words before it in its group.
    groups = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "bucket").orderBy("turn", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source_no", "bucket"]).withColumn(
        "start", F.col("start") + F.col("offset"))

    wanted = F.round("target").cast("bigint")
    laps = F.sequence(F.lit(0), F.ceil(F.lit(float(max_repeats))).cast("int"))
    starts = F.filter(F.transform(laps, lambda lap: lap * F.col("source_size") + F.col("start")), lambda at: at < wanted)
    copies = placed.select("row", "doc_id", "size", "source_no", "source_size", "target", "turn", F.posexplode_outer(starts).alias("copy", "at")).withColumns({
        "words": F.coalesce(F.least("size", wanted - F.col("at")), F.lit(0)), "block": F.floor(F.col("at") / BLOCK_WORDS)})

    shards = max(1, -(-int(targets.agg(F.sum("target")).first()[0] or 0) // SHARD_WORDS))
    quotas = shard_quotas(targets, shards, seed)
    upto = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    blocks = quotas.withColumn("end", upto).where("quota > 0").select(
        "source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("block"))
    # Both sides grow with the corpus, and Spark cannot tell how many blocks come out of the few quotas.
    return copies.join(blocks.hint("merge"), ["source_no", "block"], "left").select(
        "row", "doc_id", "size", "source_size", "target", (F.col("copy") + 1).alias("copy"), "words", "shard",
        F.xxhash64(F.lit(seed), "turn", "copy").alias("place"))


def first_words(text: Column, count: Column) -> Column:
    """The start of ``text`` up to and with its word number ``count``, white space as it is."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[ \t-\r]*[^ \t-\r]+"), F.lit(0)), F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget_ratio: float = 1.5, max_repeats: float = 2,
                    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated, left out or cut, each shard's rows together in random order.

    Options are those of ``mix_sources``.  Rows are first written to the shared folder with a unique key, by which they
    meet their draws; so ids may be NULL or repeated.
    """
    folder = f"{shared_dir(docs.sparkSession)}/mix-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    draws = _draws(rows, F.col("_row"), weights, budget_ratio, max_repeats, id_column, text_column, source_column, seed).where("copy IS NOT NULL").select(
        F.col("row").alias("_row"), F.col("size").alias("_size"), F.col("words").alias("_words"), F.col("shard").alias("_shard"), F.col("place").alias("_place"))
    text = F.col(text_column)
    return (
        rows.join(draws, "_row")
        .withColumn(text_column, F.when(F.col("_words") < F.col("_size"), first_words(text, F.col("_words"))).otherwise(text))
        .repartition("_shard").sortWithinPartitions("_shard", "_place")
        .select(*docs.columns)
    )
