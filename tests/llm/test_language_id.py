import random

import numpy as np

from subfunnel.llm import byte_gru, language_id

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "the and ing tion er".split(), "bb": "que eau ment oi è".split(), "cc": "ß sch ung ü keit".split()}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, lang, rng.randint(3, 200)), lang, "x") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    odd = [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "12 + 3 = 15 !", "cc", "x"), (1003, "the " * 60_000, None, "x")]
    model = language_id.train_language_model(spark.createDataFrame(rows[:400] + odd, SCHEMA), steps=120)
    assert model.labels == list(SYLLABLES)
    got = {r["doc_id"]: r for r in language_id.identify_languages(spark.createDataFrame(rows[400:] + odd, SCHEMA), model).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang, _ in rows[400:]]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_id.train_language_model(empty)
    assert language_id.identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    assert language_id.identify_languages(one, model).first()["lang_pred"] == "und"


def test_fractions_and_numerals_are_no_letters():
    network = byte_gru.new_network(4, 2, 1)
    labels, scores = language_id.predict(language_id.LanguageModel(["en", "fr"], network), ["½ ² ①", "½ a", None])
    assert labels[0] == labels[2] == "und" != labels[1]
    assert scores[0] == scores[2] == 0


def test_backpropagation_matches_numeric_gradients():
    rng = np.random.default_rng(0)
    x, net = rng.integers(1, 5, (6, 3)), byte_gru.new_network(4, 2, 1)
    table, weights = (p.astype(np.float64) for p in (net.table[0], net.state[0]))
    upstream = rng.normal(size=(6, 4, 3))
    value = lambda: float((byte_gru._states(table, weights, x).astype(np.float64) * upstream).sum())
    steps = []
    byte_gru._states(table, weights, x, steps)
    d_table, d_weights = byte_gru._state_gradients(table, weights, steps, upstream)
    for array, gradient, at in ((table, d_table, (1, 2)), (table, d_table, (9, 3)), (weights, d_weights, (5, 1)), (weights, d_weights, (10, 2))):
        kept, step = array[at], 1e-2
        array[at] = kept + step
        above = value()
        array[at] = kept - step
        slope = (above - value()) / (2 * step)
        array[at] = kept
        assert abs(slope - gradient[at]) < 0.02 * (1 + abs(slope))
