"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.components import connected_components
from subfunnel.llm.storage import stored

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a whole text: a bit is set when over half of the shingle hashes have it.

    A-Z are lower-cased and words split at ASCII white space.  A text shorter than one shingle counts as one; a text
    without words (or NULL) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle_words) + 1
    spans = list(zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for block in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[block : block + HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans)).view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _posting_masks(shared: int, width: int) -> list[int]:
    """Masks of ``width`` byte positions such that any ``shared`` equal positions of 8 contain one of them.

    Chosen greedily; for 5 shared positions and width 3 about ten suffice.
    """
    open_sets = set(combinations(range(8), shared))
    chosen = []
    while open_sets:
        best = max(combinations(range(8), width), key=lambda c: sum(set(c) <= set(s) for s in open_sets))
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
        chosen.append(best)
    return [int.from_bytes(bytes(255 * (i in c) for i in range(8)), "little", signed=True) for c in chosen]


def close_fingerprints(fingerprints: DataFrame, max_distance: int = 3, posting_bytes: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    An inverted index over byte positions finds them.  Two such fingerprints share at least ``8 - max_distance``
    positional bytes.  A posting holds the fingerprints that agree in ``posting_bytes`` chosen positions, so each pair
    meets in some posting; there the shared positional bytes are counted, pairs below the guaranteed minimum drop out,
    and the bit distance is verified.  Each pair comes from its first common posting only.  More posting bytes mean
    shorter postings and more of them, for corpora of billions of texts.
    """
    shared = 8 - max_distance
    masks = _posting_masks(shared, min(posting_bytes, shared))
    keys = F.array(*[F.struct(F.lit(i).alias("posting"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    index = fingerprints.select("fingerprint", F.inline(keys))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    same_bytes = sum(F.when(differing.bitwiseAND(F.lit(m)) == 0, 1).otherwise(0) for m in _posting_masks(1, 1))
    first_common = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return a.join(
        b,
        (F.col("a.posting") == F.col("b.posting")) & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (same_bytes >= shared)
        & (F.bit_count(differing) <= max_distance) & (first_common == F.col("a.posting")),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Per document ``id_column``, its ``fingerprint`` (bigint) and ``component_id``.

    Fingerprints at most ``max_distance`` bits apart are linked; ``component_id`` is the least document id reachable
    over links, a document's own id included.  Documents with equal fingerprints are collapsed before any pair forms,
    so thousands of copies cost one index entry.  Rows without words have fingerprint 0 and link like any other;
    repeated rows stay repeated; a row without an id has no component (NULL) unless its fingerprint belongs to one.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"),
                                fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    pairs = close_fingerprints(distinct.select("fingerprint"), max_distance)
    first_a = distinct.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a"))
    first_b = distinct.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b"))
    links = pairs.join(first_a, "a").join(first_b, "b").where("id_a IS NOT NULL AND id_b IS NOT NULL")
    members = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    named = distinct.join(members, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
