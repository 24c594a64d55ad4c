"""Near-duplicate groups against comparing all pairs of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from subfunnel.llm import minhash

DOCS = "doc_id bigint, text string, id string, band int"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _all_pairs(docs):
    sets = {i: _shingles(t) for i, t, *_ in docs}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def _groups(spark, docs):
    rows = minhash.near_duplicate_groups(spark.createDataFrame(docs, DOCS)).collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_groups_are_those_of_all_pairs(spark):
    # Made-up texts: copies of 12 originals with ever more words changed, so that some pairs lie just beside the limit.
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 6, 40, 200]))]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(len(words))] = f"v{rng.randrange(500)}"
            texts.append(" ".join(words))
    texts += [None, "", " \t", "One Two", "one two", "one two three", "É a b c d", "é a b c d", "x " * 5000, "x x x x"]
    docs = [(i * 3, t, "clash", 0) for i, t in enumerate(rng.sample(texts, len(texts)))]
    assert _groups(spark, docs) == _all_pairs(docs)


def test_links_between_members_that_the_first_centre_does_not_link(spark):
    # Made-up texts: the first shares under 0.8 with the two others, which are near copies of each other.
    base = [f"w{i}" for i in range(400)]
    docs = [(1, " ".join(base), "", 0)]
    other = base[:350] + [f"v{i}" for i in range(50)]
    docs += [(2, " ".join(other), "", 0), (3, " ".join(other[:-5]), "", 0)]
    want = _all_pairs(docs)
    assert [g for _, g in want.values()] == [1, 2, 2]
    assert _groups(spark, docs) == want


def test_copies_edited_too_much_are_ruled_out_before_full_sets_are_compared(spark, monkeypatch):
    # Made-up texts: copies of one text with about a tenth of its shingles changed in each, so that no two are linked.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(80):
        words = list(base)
        for at in rng.sample(range(4, 146, 4), 4):
            words[at] = f"v{i}-{at}"
        docs.append((i, " ".join(words), "", 0))
    compared, confirmed = [], minhash._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    assert _groups(spark, docs) == _all_pairs(docs)
    assert sum(compared[1:]) < len(docs)


@pytest.mark.parametrize("size", [5, 150, 5000])
def test_parities_differ_at_most_as_often_as_the_sets(size):
    rng = np.random.default_rng(size)
    for own in (0, 1, size // 8, size):
        both, a, b = (rng.integers(0, 2**64, n, np.uint64) for n in (size, own, own))
        sets = [np.unique(np.concatenate([both, x])) for x in (a, b)]
        differ = np.bitwise_count(np.bitwise_xor(*map(minhash.shingle_parities, sets)).view(np.uint64)).sum()
        assert differ <= len(np.setxor1d(*sets))
        assert own == 0 or differ > 0


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "", 0), (4, "a b c d e", "", 0), (None, "lonely", "", 0), (5, None, "", 0), (4, "a b c d e", "", 0)], DOCS)
    rows = minhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [(0, 1, 0), (0, 2, 4), (4, 2, 4), (4, 2, 4), (5, 0, 5)]
    assert _groups(spark, []) == {}


@pytest.mark.parametrize("size", [2, 10, 100, 3000])
def test_signature_bins_agree_as_often_as_the_sets(size):
    rng, agree = np.random.default_rng(size), []
    for _ in range(200):
        both, a, b = (np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (size * 8, size, size))
        bands = [minhash.signature_bands(np.sort(np.concatenate([both, own]))) for own in (a, b)]
        agree.append(np.mean(bands[0] == bands[1]))
    assert np.mean(agree) == pytest.approx(0.8 ** minhash.BAND_ROWS, abs=0.05)
