from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_different_texts_under_one_id_stay(spark):
    one, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, one, "en"), (1, other, "en"), (1, other, "en"), (2, one, "en"), (None, other, None), (None, other, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (0, 1, 4, 5)], docs.schema).collect()))


def test_documents_become_packed_pieces(spark, tmp_path):
    # Made-up documents: two languages, two sources, copies and texts without words.
    word = {"en": "the river runs under", "fr": "la rivière coule sous"}
    rows = [(i, " ".join(f"{word[lang]} {i * 7 + j}" for j in range(40)), lang, f"s{i % 2}") for i in range(30) for lang in [("en", "fr")[i % 3 == 0]]]
    rows += [(100, rows[1][1], "en", "s0"), (101, "12 34", "en", "s0"), (102, None, None, None), (103, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The copy's one line is gone, so only its end token is packed.
    kept = {p["doc_id"] for p in pieces if p["doc_tokens"] > 1}
    assert kept and kept <= {r[0] for r in rows[:30]}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 4096
