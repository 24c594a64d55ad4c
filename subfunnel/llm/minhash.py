"""Near-duplicate documents by MinHash signatures of word shingles, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.llm.components import connected_components
from subfunnel.llm.storage import stored

BIN_BITS = 7
BINS = 1 << BIN_BITS
BAND_ROWS = 4
CENTRE_GROWTH = 8
PARITY_WORDS = 16
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_SHIFT = np.uint64(33)
# Per empty bin, the order in which it looks for a filled one to copy; all texts share it.
_DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    for factor in _MIX:
        x = (x ^ (x >> _SHIFT)) * factor
    return x ^ (x >> _SHIFT)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a whole text's shingles.

    A-Z are lower-cased and words split at ASCII white space.  A text shorter than one shingle is one; without words the
    set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(shingles)


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    """Keys of the signature's bands, for a sorted set that is not empty.

    One permutation: a hash's leading bits choose its bin, and a bin's value is its least hash.  An empty bin copies the first
    filled one in an order of its own (optimal densification), so two sets agree in every bin with a probability near their
    similarity, however small they are.
    """
    filled, first = np.unique(shingles >> np.uint64(64 - BIN_BITS), return_index=True)
    values, has_value = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[filled], has_value[filled] = shingles[first], True
    donors = np.where(has_value, np.arange(BINS), _DONORS[np.arange(BINS), has_value[_DONORS].argmax(axis=1)])
    rows = values[donors].reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = _mixed(keys + rows[:, i])
    return keys


def _signatures(text: Column, shingle_words: int) -> Column:
    """Size and digest of each text's shingle set, and its band keys."""
    @F.pandas_udf("n_shingles bigint, digest binary, bands array<bigint>")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, shingle_words) for t in texts]
            yield pd.DataFrame({
                "n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "bands": [signature_bands(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]})

    return signatures(text)


def shingle_parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_WORDS`` * 64 parts of the hash range, a bit: whether the set has an odd number of hashes there.

    A part whose bits differ holds at least one hash that only one of the two sets has.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_WORDS * 64)).astype(np.int64), minlength=PARITY_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingles(text: Column, shingle_words: int) -> Column:
    """Each text's full shingle set, and its parities."""
    @F.pandas_udf("shingles array<bigint>, parities array<bigint>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, shingle_words) for t in texts]
            yield pd.DataFrame({"shingles": [s.view(np.int64) for s in sets], "parities": [shingle_parities(s) for s in sets]})

    return shingles(text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose full shingle sets share ``percent`` of their union."""
    a, b = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(
        shared.cast("bigint") * 100 >= (F.size("set_a") + F.size("set_b") - shared).cast("bigint") * percent).select("a", "b")


def _may_link(percent: int, with_parities: bool) -> Column:
    """Whether a document and a ``centre`` may share ``percent`` of their union, by set sizes and, if given, parities.

    Rules out only pairs that surely share less.
    """
    both = F.col("size") + F.col("centre.size")
    differ = F.abs(F.col("size") - F.col("centre.size"))
    if with_parities:
        differ = F.greatest(differ, sum(
            F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("centre_parities")[i])) for i in range(PARITY_WORDS)))
    return differ * (100 + percent) <= both * (100 - percent)


def near_duplicate_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                          percent: int = 80) -> DataFrame:
    """Per document ``id_column``, its ``n_shingles`` (distinct) and ``component_id``.

    Two documents are linked if their shingle sets share at least ``percent`` of their union; ``component_id`` is the least id
    reachable over links, the own one included.  Texts without words link with nothing.  Repeated rows stay repeated; rows
    without an id keep n_shingles and belong to no component (NULL) unless an equal text with an id has one.

    Candidates are documents with an equal band of their signatures; at a similarity of 0.8 two documents share none of 32
    bands once in 20 million times.  Equal sets are collapsed first.  A bucket's pairs form stars: its least document meets
    all others, and the links found merge most buckets into one group each.  Only documents outside the largest group of a
    bucket become further centres, eight times as many in each round, until every pair of a bucket is either in one group or
    compared or ruled out by the parities of their sets.  So few pairs of a large bucket are compared on
    their full sets, also where most of its members are edited too much to be linked.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(rows.select("id", _signatures(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))
    sets = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    entries = sets.select("id", "size", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band")
    # Buckets of at least two different sets; ``grp`` is the group a document is known to belong to.
    buckets = stored(entries.join(shared, "band").select("band", "id", "size", F.col("id").alias("grp"), F.lit(False).alias("done")))
    # Full sets are kept only of documents that meet another one.
    candidates = stored(rows.join(buckets.select("id").distinct(), "id", "left_semi").select(
        "id", _shingles(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))
    full_sets, parities = candidates.select("id", "shingles"), candidates.select("id", "parities").distinct()
    first = buckets.groupBy("band").agg(F.min(F.struct("id", "size", "grp")).alias("centre")).select("band", "centre")

    groups, round_no = None, 0
    while True:
        # A former centre has met everyone in its bucket.
        members, met = buckets.where("NOT done"), first
        if round_no:
            members = members.join(parities, "id")
            met = first.join(parities.toDF("centre_id", "centre_parities"), F.col("centre.id") == F.col("centre_id"))
        pairs = stored(members.join(met, "band").where((F.col("grp") != F.col("centre.grp")) & _may_link(percent, round_no > 0)).select(
            F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())
        links = _confirmed(pairs, full_sets, percent)
        known = buckets.select("id", "grp").distinct()
        ga, gb = known.toDF("a", "grp_a"), known.toDF("b", "grp_b")
        merged = connected_components(links.join(ga, "a").join(gb, "b").select(F.col("grp_a").alias("a"), F.col("grp_b").alias("b")))
        groups = merged if groups is None else stored(
            groups.join(merged.toDF("component", "larger"), "component", "left").select(
                "node", F.coalesce("larger", "component").alias("component")).unionByName(
                merged.join(groups, "node", "left_anti")))
        centres = first.select("band", F.col("centre.id").alias("id"), F.lit(True).alias("was_centre"))
        moved = buckets.join(merged.toDF("grp", "larger"), "grp", "left").join(centres, ["band", "id"], "left").select(
            "band", "id", "size", F.coalesce("larger", "grp").alias("grp"), (F.col("done") | F.col("was_centre").isNotNull()).alias("done"))
        sizes = moved.groupBy("band", "grp").agg(F.count(F.lit(1)).alias("members"), F.count_if(~F.col("done")).alias("fresh"))
        largest = F.struct("members", "grp")
        left = sizes.groupBy("band").agg(F.max_by("grp", largest).alias("main"), (F.sum("fresh") - F.max_by("fresh", largest)).alias("outside"))
        buckets = stored(moved.join(left.where("outside > 0").select("band", "main"), "band"))
        if buckets.isEmpty():
            break
        round_no += 1
        turn = Window.partitionBy("band").orderBy("id")
        outside = buckets.where((F.col("grp") != F.col("main")) & ~F.col("done"))
        first = outside.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= CENTRE_GROWTH ** round_no).select(
            "band", F.struct("id", "size", "grp").alias("centre"))
        buckets = buckets.drop("main")

    named = sets.join(groups, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    grouped = signed.where("n_shingles > 0").join(named, "digest", "left")
    alone = signed.where("n_shingles = 0").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias(id_column), "n_shingles", "component_id"]
    return grouped.select(*columns).unionByName(alone.select(*columns))
