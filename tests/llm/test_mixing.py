import random

import pytest
from pyspark.sql import functions as F

from subfunnel.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["b"] * 150 + ["a"] * 40 + ["é"] * 20 + [None] * 30 + ["empty"] * 3
    rows = [(i, None if i % 29 == 0 else "" if s == "empty" else "word " * rng.randint(0, 900), s, "x") for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def plain_targets(sizes, weights=(3, 1, 2), ratio=1.5, limit=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    fixed, left = {}, ratio * sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > limit * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = limit * sizes[s]
            left -= fixed[s]


def test_mix_meets_targets(spark, docs):
    draws = mixing.mix_sources(docs).collect()
    source = {r["doc_id"]: (r["source"], len((r["text"] or "").split())) for r in docs.collect()}
    assert {r["doc_id"] for r in draws} == set(source)
    sizes, taken, by_doc = {}, {}, {}
    for s, n in source.values():
        sizes[s] = sizes.get(s, 0) + n
    want = plain_targets(sizes)
    for r in draws:
        s, n = source[r["doc_id"]]
        assert r["size"] == n and r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
        taken[s] = taken.get(s, 0) + r["words"]
        by_doc[r["doc_id"]] = by_doc.get(r["doc_id"], 0) + r["words"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert all(n <= 2 * source[i][1] for i, n in by_doc.items())
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, draws))


def test_splitting_tree_deals_out_every_block(spark):
    targets = spark.createDataFrame([(i, float(t)) for i, t in enumerate((256_000, 7_000, 0, 1_000_000))], "source_no int, target double")
    for shards in (1, 2, 7, 32):
        rows = mixing.shard_quotas(targets, shards).collect()
        by_source, by_shard = {}, {}
        for r in rows:
            assert r["quota"] >= 0
            by_source[r["source_no"]] = by_source.get(r["source_no"], 0) + r["quota"]
            by_shard[r["shard"]] = by_shard.get(r["shard"], 0) + r["quota"]
        assert by_source == {0: 1000, 1: 28, 2: 0, 3: 3907}
        assert len(by_shard) == shards and max(by_shard.values()) - min(by_shard.values()) <= 1


def test_draws_are_hypergeometric(spark):
    drawn = spark.range(4000).select(mixing._hypergeometric(F.lit(30), F.lit(100), F.lit(20), (F.col("id") + 0.5) / 4000).alias("x"))
    mean, variance, low, high = drawn.agg(F.avg("x"), F.var_pop("x"), F.min("x"), F.max("x")).first()
    assert mean == pytest.approx(6, abs=0.01) and variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, abs=0.05) and 0 <= low < high <= 20


def test_mixed_documents_are_cut_at_words(spark, docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == mixing.mix_sources(docs).agg(F.sum("words")).first()[0]
    text = spark.createDataFrame([("  one\n\ntwo\tthree ",)], "t string")
    assert [text.select(mixing.first_words(F.col("t"), F.lit(n))).first()[0] for n in (0, 2, 3)] == ["", "  one\n\ntwo", "  one\n\ntwo\tthree"]


def test_documents_without_an_id_or_with_the_same_one_do_not_multiply(spark):
    rows = [(None if i % 3 else 7, f"t{i} " * (i + 1), "ab"[i % 2], "x") for i in range(60)]
    mixed = [r["text"].split() for r in mixing.mixed_documents(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sum(map(len, mixed)) == pytest.approx(sum(plain_targets({s: sum(i + 1 for i in range(60) if "ab"[i % 2] == s) for s in "ab"}).values()), abs=2)
    taken = [words[0] for words in mixed if words]
    assert max(map(taken.count, taken)) <= 2
    assert sum(len(words) != int(words[0][1:]) + 1 for words in mixed if words) <= 2


def test_empty_table(spark):
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
