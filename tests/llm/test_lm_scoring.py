import math
import random
from collections import Counter

import numpy as np
import pytest

from subfunnel.llm import lm_scoring
from subfunnel.llm.bloom_counts import BloomCounts

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("share", [2.0**-22, 0.004])
def test_scores(spark, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", share)
    monkeypatch.setattr(lm_scoring, "PAIR_SHARE", share)
    rng = random.Random(6)
    half = lambda k: [f"{k}{min(int(rng.paretovariate(0.7)), 400)}" for _ in range(rng.randint(1, 80))]
    texts = [" ".join(half(rng.choice("AÉ"))) for _ in range(400)] + [None, "", "never seen", "a1\ta1 a2"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    train, docs = spark.createDataFrame(rows[:300], SCHEMA), spark.createDataFrame(rows, SCHEMA)
    words = lm_scoring.count_words(train)
    model = lm_scoring.fit_pair_model(train, words)
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, words, model).collect()}
    count = Counter(t for _, text, _ in rows[:300] for t in tokens(text))
    n, v = sum(count.values()), len(count)
    assert (words.tokens, words.distinct, len(got)) == (n, v, len(rows))
    for i, text, _ in rows:
        own = tokens(text)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(t in count for t in own))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own))
        assert got[i]["score"] < 0
    # Words of one text share their first letter, which pairs tell and single words do not.
    held_out = range(300, 400)
    assert sum(got[i]["score"] for i in held_out) > sum(got[i]["base_score"] for i in held_out)


@pytest.mark.parametrize("word_share", [2.0**-22, 0.01])
def test_rare_pairs_count(spark, monkeypatch, word_share):
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", word_share)
    monkeypatch.setattr(lm_scoring, "PAIR_SHARE", 2.0)
    monkeypatch.setattr(lm_scoring, "PART_TOKENS", 300)
    rng = random.Random(7)
    texts = [" ".join(f"w{min(int(rng.paretovariate(0.7)), 90)}" for _ in range(rng.randint(0, 60))) for _ in range(100)] + ["new w1 new"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    words = lm_scoring.count_words(docs.where("doc_id < 80"))
    model = lm_scoring.fit_pair_model(docs.where("doc_id < 80"), words)
    one, two = Counter(), Counter()
    for t in texts[:80]:
        one.update(tokens(t))
        two.update(zip([b"", *tokens(t)], tokens(t)))
    m, size = model.prior_weight, sum(one.values()) + len(one) + 1
    # Counts are kept in steps of half a doubling.
    two = {pair: 2.0 ** (round(2 * math.log2(c)) / 2) for pair, c in two.items()}
    rows = lm_scoring.score_documents(docs, words, model).collect()
    assert model.n_parts > 1 and len(rows) == len(texts)
    close = 0
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        expected = sum(math.log10((two.get((v, w), 0) + m * (one[w] + 1) / size) / (one[v] + m)) for v, w in zip([b"", *own], own))
        # A filter takes about one pair in a hundred for one that it holds, or for a more frequent one.
        assert expected - 0.01 * len(own) <= r["score"] <= expected + 3
        close += abs(r["score"] - expected) < 0.002 * len(own) + 0.01
    assert close > 0.7 * len(rows)


def test_prior_weight_is_the_best_for_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", 0.02)
    monkeypatch.setattr(lm_scoring, "PART_TOKENS", 500)
    rng = random.Random(8)
    # Frequent words come in any order, rare ones always in the same pairs.
    texts = [" ".join(rng.choice("abcde") if rng.random() < 0.4 else f"x{k} y{k}" for k in rng.choices(range(150), k=20)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    one = Counter(w for t in texts for w in tokens(t))
    two = Counter(pair for t in texts for pair in zip([b"", *tokens(t)], tokens(t)))
    size = sum(one.values()) + len(one) + 1
    likelihood = lambda m: sum(c * math.log((c - 1 + m * (one[w] + 1) / size) / (one[v] - 1 + m)) for (v, w), c in two.items())
    assert lm_scoring.fit_pair_model(docs, lm_scoring.count_words(docs)).prior_weight == max(lm_scoring.PRIOR_WEIGHTS, key=likelihood)


def test_empty_corpus(spark):
    none = spark.createDataFrame([], SCHEMA)
    words = lm_scoring.count_words(none)
    model = lm_scoring.fit_pair_model(none, words)
    assert lm_scoring.score_documents(none, words, model).count() == 0
    row = lm_scoring.score_documents(spark.createDataFrame([(1, "a", "x")], SCHEMA), words, model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (2, 0, 0)


def test_odd_rows(spark):
    rows = [(None, None, "x"), (None, "a b", None), (1, "a b", "x"), (1, "a b", "x"), (2, "", "x"), (3, "long " * 300_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    words = lm_scoring.count_words(docs)
    got = lm_scoring.score_documents(docs, words, lm_scoring.fit_pair_model(docs, words)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in got) == [
        (0, 1, 1), (0, 3, 3), (1, 3, 3), (1, 3, 3), (2, 1, 1), (3, 300_001, 300_001)]
    assert len({r["score"] for r in got if r["n_tokens"] == 3}) == 1


def test_tokens_are_hashed_once_for_several_texts():
    distinct, order, lengths = lm_scoring._token_hashes(["a B a", None, "b"])
    assert len(distinct) == 3 and order.tolist() == [0, 1, 0, 2, 2, 1, 2] and lengths.tolist() == [4, 1, 2]
    assert [len(x) for x in lm_scoring._token_hashes([])] == [0, 0, 0]


def test_bloom_counts():
    rng = np.random.default_rng(1)
    keys = rng.choice(2**62, 40_000, replace=False).astype(np.uint64)
    counts = np.ceil(rng.pareto(0.8, 20_000) + 0.001)
    bloom = BloomCounts.build(keys[:20_000], counts)
    stored = bloom.counts(keys[:20_000])
    assert (stored >= counts / 1.2).all() and np.mean(stored <= counts * 1.2) > 0.99
    assert np.mean(bloom.counts(keys[20_000:]) == 0) > 0.99
