import gc
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from subfunnel.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé.!ü", k=rng.randint(1, 9)))
    texts = [" ".join(word() for _ in range(rng.choice((0, 3, 40, 600)))) for _ in range(300)]
    texts += [None, "", " \n\t ", "x" * 30_000, "a<|endoftext|>b", "é e ́ I'll don't", "one two. " * 9000]
    texts += ["ÀÉß ÇA, ªº µ Ÿ İx ΑΣ ÿ. Œuvre ÑANDÚ!! it's. IT'S 12ab, e\u0301t\u00e9. \ufb01n.", "<|ENDOFTEXT|> THE END.", "é.### a|b the|", "İ. İ, xİ! İİ."]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1), PATH).collect()
    plain = Tokenizer.from_file(PATH)
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    at, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        own = ids[p["doc_id"]]
        assert p["start"] == at.get(p["doc_id"], 0) and p["doc_tokens"] == len(own) and p["offset"] == filled.get(p["sequence_id"], 0)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"] : p["start"] + p["length"]].tobytes()) and p["length"] > 0
        at[p["doc_id"]] = p["start"] + p["length"]
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert at == {i: len(x) for i, x in enumerate(ids)}
    assert max(filled.values()) <= 4096
    full = sorted(filled.items())[:-1]
    assert sum(4096 - n for _, n in full) / (4096 * len(full)) < 0.02


def test_cuts_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(30):
        ends = np.unique(np.append(rng.integers(1, 60, 25), 60))
        ends = np.unique(np.concatenate([ends, np.arange(8, 60, 8)]))
        costs = np.where(ends == 60, 0.0, rng.integers(0, 9, len(ends)))
        price = dict(zip(ends.tolist(), costs.tolist()))
        best = {0: 0.0}
        for end in ends.tolist():
            best[end] = min(best[s] + 12 - (end - s) for s in best if end - s <= 12) + price[end]
        cuts = packing.choose_cuts(60, ends, costs, 12)
        total = sum(12 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == 60 and total == best[60]


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_words_are_encoded_once_per_process(monkeypatch):
    packing._word_tokenizer(PATH).encode(["several known words, known"])
    monkeypatch.setattr(packing.WordTokenizer, "_encode_part", None)
    ids = packing._word_tokenizer(PATH).encode(["known words, several"])[0]
    assert ids.tolist() == Tokenizer.from_file(PATH).encode("known words, several", add_special_tokens=False).ids


def test_later_tasks_collect_garbage(spark):
    docs = spark.createDataFrame([(i, "some words") for i in range(16)], "doc_id long, text string").repartition(8)
    assert packing.pack_documents(docs, PATH).count() >= 16

    def collects(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"on": [gc.isenabled()]})

    assert all(r["on"] for r in spark.range(0, 16, 1, 8).mapInArrow(collects, "on boolean").collect())
