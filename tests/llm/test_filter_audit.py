"""The audit of filter orders against running every order on the documents."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from subfunnel.llm import filter_audit, queries

DOCS = "doc_id bigint, text string, lang string, part string, digest int"
LABELS = "doc_id bigint, quality int, toxic int"


def _failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def _run_all_orders(docs, labels):
    """Apply the filters one after the other, for each order and part."""
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, lang, *_ in docs:
        parts[lang or ""].append((_failures(text or "") | {"E": first[text or ""] < i}, *labels.get(i, (0, 0))))
    out = {}
    for part, rows in parts.items():
        by_filter = Counter()
        for order in permutations("ABCDE"):
            live = rows
            for step, name in enumerate(order, 1):
                failing = [r for r in rows if r[0][name]]
                removed = [r for r in live if r[0][name]]
                live = [r for r in live if not r[0][name]]
                by_filter[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(live), len(removed), len(failing) - len(removed), sum(sum(r[0].values()) == 1 for r in failing),
                    sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed), name]
        for (p, order, step), row in out.items():
            if p == part:
                row[-1] = by_filter[order[step - 1]]
    return out


def _audited(spark, docs, labels, tmp_path):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    rows = queries.filter_interactions(spark, str(tmp_path)).collect()
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
            for r in rows}


def test_every_order_gives_what_running_it_gives(spark, tmp_path):
    # Made-up texts: long and short, repeated words, capitals, signs, copies across languages, NULL and empty ones.
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long + " #", "WORD " * 120, "a b", None, "", " \t\n", long.upper(), "été " * 130, long + "\x0b$ A" * 50, "a b"]
    docs = [(i, t, [None, "", "fr", "en"][i % 4], "clash", 1) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 5: (1, None), 9: (None, 1), 11: (1, 1), 99: (1, 1)}
    got = _audited(spark, docs, labels, tmp_path)
    assert got == _run_all_orders(docs, labels)
    assert len(got) == 3 * 120 * 5


def test_an_empty_table_has_no_parts(spark, tmp_path):
    assert _audited(spark, [], {}, tmp_path) == {}


def test_one_of_equal_ids_and_texts_is_the_original(spark):
    docs = spark.createDataFrame([(7, "x", "en"), (7, "x", "en"), (None, "x", "en"), (None, "y", "en")], "doc_id bigint, text string, lang string")
    facts = filter_audit.failure_facts(docs, {"short": F.length("text") < 2})
    counts = filter_audit.failure_counts(facts, copy_bit=1).collect()
    assert {r.pattern: r.documents for r in counts} == {1: 2, 3: 2}
