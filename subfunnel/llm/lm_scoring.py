"""Language-model scores from corpus counts: exact ones of words, quantised ones of word pairs in Bloom filters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.bloom_counts import BloomCounts, mix
from subfunnel.llm.storage import stored

# Shares of all tokens from which a word or a pair of words is frequent.  At most 2^22 words and 2^18 pairs can reach
# them in a corpus of any size, which bounds what is broadcast.
WORD_SHARE, PAIR_SHARE = 2.0**-22, 2.0**-18
# Training tokens for each part of the pair counts.
PART_TOKENS = 1 << 22
# Weights of the single-word distribution to choose from.
PRIOR_WEIGHTS = 10.0 ** np.arange(0, 7.5, 0.5)
TEXTS_AT_ONCE = 500
END = b""


@dataclass
class WordStatistics:
    """``counts(token, times)`` of all training tokens by token hash, with their number and that of distinct ones."""

    counts: DataFrame
    tokens: int
    distinct: int


@dataclass
class PairModel:
    """Counts of pairs, and what is needed to smooth them.

    ``hashes`` and ``times`` belong to the frequent tokens, ``frequent`` holds the frequent pairs; these are broadcast.
    ``parts(part, bits, words, word_times)`` has a Bloom filter of the pairs and the exact counts of the other tokens that
    fall to each of ``n_parts`` parts; it grows with the corpus and meets the texts' pairs by part.
    """

    hashes: np.ndarray
    times: np.ndarray
    frequent: BloomCounts
    least_pair: float
    prior_weight: float
    denominator: float
    n_parts: int
    parts: DataFrame


def _token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, the texts' tokens one after another as positions in them, and each text's token count.

    Tokens are the words of the text with A-Z lower-cased, split at ASCII white space, and then one end token.
    """
    documents = [(t or "").encode().lower().split() for t in texts]
    for words in documents:
        words.append(END)
    lengths = np.array([len(d) for d in documents], np.int64)
    number: dict[bytes, int] = defaultdict(count().__next__)
    order = np.fromiter(map(number.__getitem__, chain.from_iterable(documents)), np.int64, lengths.sum())
    return np.array([xxhash.xxh64_intdigest(w) for w in number], np.uint64), order, lengths


def _text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def count_words(docs: DataFrame, text_column: str = "text") -> WordStatistics:
    """Exact counts of all tokens of all texts.  Tokens are told apart by a 64-bit hash."""

    def count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _text_slices(batches):
            distinct, order, _ = _token_hashes(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(np.bincount(order))], names=["token", "times"])

    texts = docs.select(F.col(text_column).alias("text"))
    counts = stored(texts.mapInArrow(count_slices, "token long, times long").groupBy("token").agg(F.sum("times").alias("times")))
    tokens, distinct = counts.agg(F.sum("times"), F.count(F.lit(1))).first()
    return WordStatistics(counts, tokens or 0, distinct)


def _positions(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash among the frequent ones, -1 if it isn't there."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    distinct, inverse = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(sorted_hashes, distinct), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == distinct, at, -1)[inverse]


def _pair_keys(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the token before each token (the end token before a text's first), and a 64-bit key of both."""
    before = np.roll(hashes, 1)
    before[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = xxhash.xxh64_intdigest(END)
    return before, mix(mix(before, 1) + hashes, 2)


def _placed(tokens: np.ndarray, known: np.ndarray, keys: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Part of each pair, and its key within the part.

    Pairs that end in a frequent token are dealt out by pair, others by token, so that they meet their token's count.
    """
    part = mix(np.where(known, keys, tokens), 3) % np.uint64(n_parts)
    return part.astype(np.int64), keys.astype(np.uint32)


def _packed(part: np.ndarray, schema: pa.Schema, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part with each column's values as bytes; columns of the schema that aren't given stay NULL."""
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    ends = [*starts[1:], len(order)]
    sliced = {name: values[order] for name, values in columns.items()}
    rows = {name: [values[a:b].tobytes() for a, b in zip(starts, ends)] for name, values in sliced.items()}
    rows["part"] = part[order][starts]
    return pa.RecordBatch.from_arrays([pa.array(rows.get(f.name, [None] * len(starts)), f.type) for f in schema], schema=schema)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def _summed(names: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, inverse = np.unique(names, return_inverse=True)
    return values, np.bincount(inverse, times, len(values))


def _pair_likelihoods(own: np.ndarray, word_times: np.ndarray, denominator: float) -> np.ndarray:
    """For each prior weight what the pairs, left out once each, add to the training texts' log likelihood.

    ``own`` counts each pair and ``word_times`` its second word.  The contexts' totals and what no weight changes are not in it.
    """
    prior = (word_times + 1) / denominator
    return np.array([(own * np.log(own - 1 + weight * prior)).sum() for weight in PRIOR_WEIGHTS])


def _best_prior(parts: DataFrame, words: WordStatistics) -> float:
    """The weight of the single-word distribution under which all pairs of the training texts, left out once each, are likeliest.

    Every token of a text is the context of one other, so the contexts' totals are those of the tokens.
    """
    columns = range(len(PRIOR_WEIGHTS))
    pairs = parts.agg(*[F.sum(F.col("likelihoods")[i]) for i in columns]).first()
    contexts = words.counts.agg(*[F.sum(F.col("times") * F.log(F.col("times") - 1 + float(PRIOR_WEIGHTS[i]))) for i in columns]).first()
    return float(PRIOR_WEIGHTS[np.argmax(np.subtract(pairs, contexts))]) if words.tokens else 1.0


def fit_pair_model(docs: DataFrame, words: WordStatistics, text_column: str = "text") -> PairModel:
    """Counts of all pairs in all texts of ``docs``; those whose share of all tokens reaches ``PAIR_SHARE`` are frequent."""
    rows = words.counts.where(F.col("times") >= WORD_SHARE * words.tokens).toPandas()
    hashes = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, times = hashes[order], rows["times"].to_numpy(np.int64)[order]
    n_parts, least = 1 + words.tokens // PART_TOKENS, PAIR_SHARE * words.tokens
    texts = docs.select(F.col(text_column).alias("text"))
    denominator = float(words.tokens + words.distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((hashes, times))
    counted = pa.schema({"part": pa.int64(), "pairs": pa.binary(), "times": pa.binary(), "steps": pa.binary(), "ends": pa.binary()})
    built = pa.schema({"part": pa.int64(), "bits": pa.binary(), "words": pa.binary(), "word_times": pa.binary(),
                       "frequent": pa.list_(pa.int64()), "frequent_times": pa.list_(pa.float64()), "likelihoods": pa.list_(pa.float64())})

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = shared.value
        for part in _text_slices(batches):
            distinct, order, lengths = _token_hashes(part["text"].to_pylist())
            tokens, here = distinct[order], _positions(frequent, distinct)[order]
            known = here >= 0
            pairs, first, own = np.unique(_pair_keys(tokens, lengths)[1], return_index=True, return_counts=True)
            place, keys = _placed(tokens[first], known[first], pairs, n_parts)
            often, own = known[first], own.astype(np.uint32)
            # Counts of frequent words go along in steps of half a doubling, as pair counts are kept.
            steps = np.rint(2 * np.log2(counts[here[first[often]]])).astype(np.uint8)
            yield _packed(place[often], counted, pairs=keys[often], times=own[often], steps=steps)
            yield _packed(place[~often], counted, pairs=keys[~often], times=own[~often], ends=tokens[first[~often]])

    def build(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        ended = [rows.filter(rows["steps"].is_valid()), rows.filter(rows["ends"].is_valid())]
        # Each time a word occurs it ends one pair, and all pairs that end in a word that isn't frequent are here.
        ends = _joined(ended[1]["ends"], np.uint64)
        rare, rare_times = _summed(ends, _joined(ended[1]["times"], np.uint32))
        word_times = np.concatenate([2.0 ** (_joined(ended[0]["steps"], np.uint8) / 2), rare_times[np.searchsorted(rare, ends)]])
        pairs, first, inverse = np.unique(np.concatenate([_joined(e["pairs"], np.uint32) for e in ended]), return_index=True, return_inverse=True)
        own = np.bincount(inverse, np.concatenate([_joined(e["times"], np.uint32) for e in ended]), len(pairs))
        often = own >= least
        return pa.Table.from_pylist([{
            "part": part, "bits": BloomCounts.build(pairs.astype(np.uint64), own).bits.tobytes(), "words": rare.tobytes(),
            "word_times": rare_times.tobytes(), "frequent": (part << 32) + pairs[often].astype(np.int64), "frequent_times": own[often],
            "likelihoods": _pair_likelihoods(own, word_times[first], denominator)}], built)

    parts = stored(texts.mapInArrow(
        count_pairs, "part long, pairs binary, times binary, steps binary, ends binary").groupBy("part").applyInArrow(
        build, "part long, bits binary, words binary, word_times binary, frequent array<long>, frequent_times array<double>, likelihoods array<double>"))
    frequent = parts.select(F.explode(F.arrays_zip("frequent", "frequent_times")).alias("f")).select("f.*").toPandas()
    return PairModel(
        hashes, times, BloomCounts.build(frequent["frequent"].to_numpy(np.int64).view(np.uint64), frequent["frequent_times"].to_numpy(float)),
        least, _best_prior(parts, words), denominator, n_parts,
        parts.select("part", "bits", "words", "word_times"))


_QUESTIONS = pa.schema({
    "part": pa.int64(), "slice": pa.int64(), "ids": pa.list_(pa.int64()), "sums": pa.binary(),
    "owners": pa.binary(), "pairs": pa.binary(), "log_counts": pa.binary(), "words": pa.binary()})
_ANSWERS = pa.schema({
    "slice": pa.int64(), "ids": pa.list_(pa.int64()), "sums": pa.binary(), "owners": pa.binary(), "gains": pa.binary(), "words": pa.binary()})


def _score_slice(model: PairModel, texts: list[str | None]) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """What the frequent tokens and pairs of each text add up to (tokens, known ones, log counts, gain), and the questions
    to the parts about all others."""
    distinct, order, lengths = _token_hashes(texts)
    hashes, here = distinct[order], _positions(model.hashes, distinct)[order]
    owner = np.repeat(np.arange(len(texts)), lengths)
    keys = _pair_keys(hashes, lengths)[1]
    known = here >= 0
    times = np.zeros(len(here))
    times[known] = model.times[here[known]]
    # Every token of a text is the context of one other, so the contexts' totals are summed over the tokens.
    gain = -np.log10(times / model.prior_weight + 1)
    part, short = _placed(hashes, known, keys, model.n_parts)
    pairs, inverse = np.unique((part.astype(np.uint64) << np.uint64(32)) + short, return_inverse=True)
    own = model.frequent.counts(pairs)[inverse]
    paired = known & (own > 0) & (own * 1.2 >= model.least_pair)
    log_counts = np.log10(times + 1)
    gain[paired] += _pair_gain(model, own[paired], log_counts[paired])
    sums = np.stack([np.bincount(owner, values, len(texts)) for values in (np.ones(len(owner)), known, log_counts, gain)])
    owner, asked = owner.astype(np.uint16), known & ~paired
    return sums, [
        _packed(part[asked], _QUESTIONS, owners=owner[asked], pairs=short[asked], log_counts=log_counts[asked].astype(np.float16)),
        _packed(part[~known], _QUESTIONS, owners=owner[~known], pairs=short[~known], words=hashes[~known])]


def _pair_gain(model: PairModel, pair_times: np.ndarray, log_counts: np.ndarray) -> np.ndarray:
    """What a pair's count adds to its second word's log probability; ``log_counts`` are log10(c + 1) of these words."""
    return np.log10(pair_times * model.denominator / 10.0**log_counts / model.prior_weight + 1)


def _answer(model: PairModel, questions: pa.Table, part: pa.Table) -> Iterator[dict]:
    """Per question the sums over its pairs and rare words for each text that has any."""
    pairs = BloomCounts(_joined(part["bits"], np.uint8)) if part.num_rows else BloomCounts.build(np.empty(0), np.empty(0))
    rare, rare_times = _joined(part["words"], np.uint64), _joined(part["word_times"], np.float64)
    for batch in questions.to_batches(max_chunksize=64):
        for q in batch.to_pylist():
            if q["sums"] is not None:
                yield {"slice": q["slice"], "ids": q["ids"], "sums": q["sums"]}
                continue
            owners, own = np.frombuffer(q["owners"], np.uint16), pairs.counts(np.frombuffer(q["pairs"], np.uint32).astype(np.uint64))
            texts, inverse = np.unique(owners, return_inverse=True)
            total = lambda values: np.bincount(inverse, values, len(texts))
            found = {"slice": q["slice"], "owners": texts.tobytes()}
            if q["words"] is None:
                gain = _pair_gain(model, own, np.frombuffer(q["log_counts"], np.float16).astype(float))
            else:
                at = _positions(rare, np.frombuffer(q["words"], np.uint64))
                times = np.where(at >= 0, rare_times[at], 0) if len(rare) else np.zeros(len(at))
                log_counts = np.log10(times + 1)
                # A pair with a word that never occurred has no count, whatever the filter says.
                gain = _pair_gain(model, np.minimum(own, times), log_counts) - np.log10(times / model.prior_weight + 1)
                found["words"] = np.stack([total(times > 0), total(log_counts)]).tobytes()
            yield found | {"gains": total(gain).astype(np.float32).tobytes()}


def _add_up(answers: pa.Table) -> pa.Table:
    """Rows of one slice of texts from all its answers."""
    rows = answers.to_pylist()
    own = next(r for r in rows if r["sums"] is not None)
    sums = np.frombuffer(own["sums"]).reshape(4, -1).copy()
    for r in rows:
        if r["sums"] is None:
            texts = np.frombuffer(r["owners"], np.uint16)
            sums[3, texts] += np.frombuffer(r["gains"], np.float32)
            if r["words"] is not None:
                sums[1:3, texts] += np.frombuffer(r["words"]).reshape(2, -1)
    return pa.table({"doc_id": pa.array(own["ids"], pa.int64()), "n_tokens": sums[0].astype(np.int64), "n_known": np.rint(sums[1]).astype(np.int64),
                     "log_counts": sums[2], "gain": sums[3]})


def score_documents(docs: DataFrame, words: WordStatistics, model: PairModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, base_score, score``.

    ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens, with exact counts c.  ``score`` is the log10
    probability under the pair model, (c(vw) + m p(w)) / (c(v) + m) for w after v, with the single-word probability p and
    its weight m.  Pair counts are quantised alike, whether they come from the broadcast filter of the frequent pairs or
    from the part that a pair falls to.  A NULL text counts as empty and has its end token only.  Repeated rows are scored
    each by itself.

    Texts go through in slices, whose questions travel to the parts packed, and the answers back to the slice.  If a
    lost task is run again, its rows must come in the same order, as those of files and checkpoints do.
    """
    # As plain arrays, which a worker can read before it has this package.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model) | {"frequent": model.frequent.bits, "parts": None})
    # Parts need only the numbers.
    numbers = vars(model) | {"frequent": None, "parts": None, "hashes": None, "times": None}

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, local = None, PairModel(**(shared.value | {"frequent": BloomCounts(shared.value["frequent"])}))
        for part in _text_slices(batches):
            number = (part["partition"][0].as_py() << 36) if number is None else number + 1
            sums, questions = _score_slice(local, part["text"].to_pylist())
            own = {"part": number % local.n_parts, "slice": number, "ids": part["doc_id"].to_pylist(), "sums": sums.astype(float).tobytes()}
            yield pa.RecordBatch.from_pylist([own], _QUESTIONS)
            for q in questions:
                yield q.set_column(1, "slice", pa.array([number] * q.num_rows, pa.int64()))

    def answer(questions: pa.Table, part: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_answer(PairModel(**numbers), questions, part)), _ANSWERS)

    asked = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                        F.spark_partition_id().cast("long").alias("partition")).mapInArrow(
        ask, "part long, slice long, ids array<long>, sums binary, owners binary, pairs binary, log_counts binary, words binary")
    answers = asked.groupBy("part").cogroup(model.parts.groupBy("part")).applyInArrow(
        answer, "slice long, ids array<long>, sums binary, owners binary, gains binary, words binary")
    sums = answers.groupBy("slice").applyInArrow(_add_up, "doc_id long, n_tokens long, n_known long, log_counts double, gain double")
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(words.tokens + words.distinct + 1))
    return sums.select("doc_id", "n_tokens", "n_known", base.alias("base_score"), (base + F.col("gain")).alias("score"))
