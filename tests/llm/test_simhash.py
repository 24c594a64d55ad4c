import random

import xxhash

from subfunnel.llm import simhash
from subfunnel.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return component


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "ÀB", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    long = rng.choices(words, k=3000)
    for i in range(25):  # near copies of one long text
        long[rng.randrange(3000)] = f"new{i}"
        texts.append(rng.choice([" ", "\n", "\t "]).join(long))
    texts += [texts[0], texts[0].upper(), None, "", " \n ", "one", "one two", "one two three"]
    rows = [(i * 3 + 1, t, "kept out") for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(prints, 3)


def test_every_close_pair_is_found_once(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = set(base)
    for v in base:
        for flips in range(1, 6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3)
    for width in (3, 5):
        assert sorted(map(tuple, simhash.close_fingerprints(rows, posting_bytes=width).collect())) == want


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in [*range(100, 161), 200]} | {i: 7 for i in range(7, 60)}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "quite another text")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]
