import random

import numpy as np

from subfunnel.llm import quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int, text string"


def invented(rng, good):
    words = ["".join(rng.choices("the and ing er on st".split(), k=rng.randint(1, 3))) for _ in range(rng.randint(20, 300))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(("###", "$$$", "!!")) for w in words)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    truth = {i: int(rng.random() < 0.8) for i in range(500)}
    docs = [(i, invented(rng, good), "x") for i, good in truth.items()] + [(900, None, "x"), (901, "", "x"), (902, "the and " * 40_000, "x")]
    labels = [(i, q, "x") for i, q in truth.items() if i < 350] + [(900, 0, "x"), (901, 1, "x"), (5, None, "x"), (None, 1, "x"), (7777, 0, "x")]
    docs = spark.createDataFrame(docs, DOCS)
    model = quality.train_quality_model(docs, spark.createDataFrame(labels, LABELS))
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == truth[i] for i in range(350, 500)]) > 0.95
    assert len(got) == 503 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]


def test_one_or_no_label(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "x")], DOCS)
    for labels, score in (([], 0.5), ([(1, 1, "x")], 0.999), ([(1, 0, "x")], 0.001)):
        model = quality.train_quality_model(docs, spark.createDataFrame(labels, LABELS))
        assert [round(r["score"], 6) for r in quality.score_quality(docs, model).collect()] == [score, score]
    assert quality.score_quality(docs.limit(0), model).count() == 0
