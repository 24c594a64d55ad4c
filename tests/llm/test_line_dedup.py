import random

from subfunnel.llm import line_dedup


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(8)
    line = lambda n=9: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, long_line, short = [line() for _ in range(14)], line(60), "Read more here"
    rows = []
    for i in range(30):
        own = [line() for _ in range(10)]
        rows.append((i, own, "\n".join(own[:4] + (passage if i % 3 == 0 else []) + [short] + own[4:] + ([long_line] if i % 2 else [])), "x"))
    rows.append((30, [], rows[4][2], "x"))
    schema = "doc_id long, text string, removed_lines string"
    odd = [(40, None, "x"), (41, "", "x"), (42, "\n\n\n", "x"), (43, "\n\n\n", "x"), (None, rows[0][2], "x")]
    docs = spark.createDataFrame([(i, t, x) for i, _, t, x in rows] + odd, schema)
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert len(got) == 36
    for i, own, text, _ in rows[:30]:
        left = got[i]["text"].split("\n")
        assert [x for x in left if x in own] == own and (short in left or i % 3 == 0)
        assert (long_line in left) == (i == 1)
        assert len(set(left) & set(passage)) == 14 if i == 0 else not set(left) & set(passage)
        assert got[i]["removed_lines"] == text.count("\n") + 1 - len(left)
    assert got[30]["text"] == ""
    assert [got[i]["text"] for i in (40, 41, 42, 43, None)] == [None, "", "\n\n\n", "\n\n\n", rows[0][2]]


def test_passage_twice_in_one_document_and_repeated_rows(spark):
    text = "\n".join(f"this is line number {i} of a passage" for i in range(12))
    schema = "doc_id long, text string"
    once = line_dedup.drop_repeated_passages(spark.createDataFrame([(1, text), (1, text)], schema)).collect()
    assert [r["text"] for r in once] == [text, text]
    long = " ".join(f"w{i}" for i in range(70))
    twice = line_dedup.drop_repeated_passages(spark.createDataFrame([(1, f"{long}\na\n{long}\nb")], schema)).first()
    assert twice["text"] == f"{long}\na\nb" and twice["removed_lines"] == 1
    assert line_dedup.drop_repeated_passages(spark.createDataFrame([], schema)).count() == 0


def test_every_passage_of_whole_lines_with_50_words_goes(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    lines = lambda total, count: [line(total // count + (i < total % count)) for i in range(count)]
    passages = [lines(words, count) for words in (50, 63, 120) for count in (1, 2, 3, 4, 5, 8, 25)] + [[line(3), line(48), line(2)], [line(1), line(70), line(1)]]
    own = [[line(12) for _ in range(6)] for _ in range(2 * len(passages))]
    text = lambda i: "\n".join(own[i][:3] + passages[i % len(passages)] + own[i][3:])
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_passages(
        spark.createDataFrame([(i, text(i)) for i in range(len(own))], "doc_id long, text string")).collect()}
    for i in range(len(passages)):
        assert (got[i]["text"], got[i]["removed_lines"]) == (text(i), 0)
        again = got[i + len(passages)]
        assert (again["text"], again["removed_lines"]) == ("\n".join(own[i + len(passages)]), len(passages[i]))


def test_one_line_over_and_over_and_two_texts_with_one_id(spark):
    rows = [(1, "\n".join(["ten words are in this line as you can see"] * 40)), (2, "a\nb"), (2, "\n".join(f"{i} of some lines that stand in two documents" for i in range(9))),
            (3, "\n".join(f"{i} of some lines that stand in two documents" for i in range(9)))]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"].count("\n") + 1 if r["text"] else 0) for r in got) == [(1, 5), (2, 2), (2, 9), (3, 0)]
