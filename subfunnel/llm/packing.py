"""Packing tokenised documents, in their order, into sequences of bounded length."""

from __future__ import annotations

import gc
import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
SENTENCE_CUT, FREE_CUT = 24, 160
STREAM_SEQUENCES = 64
CACHED_WORDS = 1_000_000
CLOSING_SIGNS = ".,;:!?#$%&*|)"
# Byte-level vocabularies write a byte as its Latin-1 character if that is printable, else as the next one from U+0100.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class _Numbers(dict):
    """Numbers words from 0 as they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Token ids of whole texts, word by word.

    The tokenizer must lower-case, keep runs of letters apart from other signs and never join characters across a blank
    or line break.  Then each distinct word is encoded once and remembered, up to ``CACHED_WORDS`` words, and a word that
    only differs in the signs after it needs no new encoding.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.sentence_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.sentence_end[[i for word, i in vocabulary.items() if word.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        self._forget()

    def _forget(self) -> None:
        self.parts = {"": b""}  # ids as bytes, which take a third of the room of lists
        self.number = _Numbers()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode_part(self, part: str) -> bytes:
        if part.isalpha() and max(part) <= "\xff":  # one run of letters, which only has to be lower-cased
            letters = part.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_SIGNS)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        parts, encoded = self.parts, []
        for word in words:
            letters = word.rstrip(CLOSING_SIGNS)
            # Some letters become a letter and an accent in lower case, which the tokenizer joins to the signs after it.
            pair = (letters, word[len(letters) :]) if letters.lower().isalpha() else (word, "")
            for part in pair:
                if part not in parts:
                    parts[part] = self._encode_part(part)
            encoded.append(parts[pair[0]] + parts[pair[1]] if pair[1] else parts[pair[0]])
        return encoded

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # Lower case halves the number of distinct words; a special token's name must keep its case.
        split = [(t.lower() if t.isascii() and "<|" not in t else t).replace("\n", " ").split(" ") for t in texts]
        words = list(chain.from_iterable(split))
        if len(self.number) > CACHED_WORDS:
            self._forget()
        order = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        encoded = self._encode_words(list(islice(self.number, len(self.starts) - 1, None)))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), np.uint32)])
        sizes = self.starts[order + 1] - self.starts[order]
        ends = np.cumsum(sizes)
        tokens = self.ids[np.repeat(self.starts[order] - ends + sizes, sizes) + np.arange(sizes.sum())]
        return np.split(tokens, ends[np.cumsum([len(w) for w in split]) - 1][:-1])


@cache
def _word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, so that a task knows the words that earlier ones met."""
    return WordTokenizer(path)


def choose_cuts(length: int, boundaries: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Ends of consecutive windows over ``length`` tokens that minimise padding plus the penalties of their cuts.

    ``boundaries`` (ascending, the last one ``length``) may end a window, at the cost in ``penalties``.  Windows hold at
    most ``window`` tokens, so neighbouring boundaries lie no farther apart.  The best start for each end comes from a
    queue of candidates in rising cost, so each boundary enters and leaves it once.
    """
    ends, costs = [0, *boundaries.tolist()], [0.0, *penalties.tolist()]
    total, previous, queue = [0.0] * len(ends), [0] * len(ends), deque([0])
    for i in range(1, len(ends)):
        while ends[i] - ends[queue[0]] > window:
            queue.popleft()
        best = queue[0]
        total[i] = total[best] + window - (ends[i] - ends[best]) + costs[i]
        previous[i] = best
        while queue and total[queue[-1]] + ends[queue[-1]] >= total[i] + ends[i]:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(ends) - 1
    while i:
        cuts.append(ends[i])
        i = previous[i]
    return cuts[::-1]


def _boundaries(tokens: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end and at what penalty: after documents (none), after sentences, and at a free grid, which
    also keeps sentences longer than a window packable."""
    penalty = np.full(len(tokens) + 1, np.inf)
    penalty[np.arange(window // 8, len(tokens), window // 8)] = FREE_CUT
    penalty[np.flatnonzero(sentence_end[tokens]) + 1] = SENTENCE_CUT
    penalty[document_ends] = 0
    penalty[-1], penalty[0] = 0, np.inf
    ends = np.flatnonzero(np.isfinite(penalty))
    return ends, penalty[ends]


class _Packer:
    """Packs one task's documents; holds the tokens of at most ``STREAM_SEQUENCES`` sequences and one document."""

    def __init__(self, sequence_base: int, sentence_end: np.ndarray, window: int):
        self.next_sequence, self.sentence_end, self.window = sequence_base, sentence_end, window
        self.parts: list[tuple[int | None, int, int, np.ndarray]] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)
        if self.held >= STREAM_SEQUENCES * self.window:
            yield from self.flush(final=False)

    def flush(self, final: bool) -> Iterator[tuple]:
        if not self.parts:
            return
        tokens = np.concatenate([p[3] for p in self.parts])
        sizes = np.array([len(p[3]) for p in self.parts])
        cuts = choose_cuts(len(tokens), *_boundaries(tokens, np.cumsum(sizes), self.sentence_end, self.window), self.window)
        if not final:  # the last windows were chosen for an end that is none
            cuts = cuts[:-2]
        part, left, begin = 0, [], 0
        for end in cuts:
            offset = 0
            while begin + offset < end:
                doc_id, start, total, ids = self.parts[part]
                piece = ids[: end - begin - offset]
                yield doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), total, self.next_sequence, offset
                offset += len(piece)
                if len(piece) < len(ids):
                    self.parts[part] = (doc_id, start + len(piece), total, ids[len(piece) :])
                else:
                    part += 1
            begin = end
            self.next_sequence += 1
        left = self.parts[part:]
        self.parts, self.held = left, sum(len(p[3]) for p in left)


def pack_documents(docs: DataFrame, tokenizer_path: str, *, end_id: int = 2, window: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens: one row per piece.

    Each document is its token ids and then ``end_id``; a NULL text counts as empty.  Documents stay in their order, each
    input partition packs its own, and windows end after documents or sentences where that costs little padding.
    Columns: ``doc_id``; ``start`` and ``length`` of the piece in its document of ``doc_tokens`` ids; ``ids_crc32``, the
    checksum of its ids as little-endian 32-bit integers; ``sequence_id`` and the piece's ``offset`` there.  Repeated
    rows are packed each by itself.  ``tokenizer_path`` is read on the executors.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _word_tokenizer(tokenizer_path), None
        gc.disable()  # millions of small objects without a cycle among them
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    packer = packer or _Packer(part["partition"][0].as_py() << 32, tokenizer.sentence_end, window)
                    ids = tokenizer.encode([t or "" for t in part["text"].to_pylist()])
                    yield _piece_batch([piece for doc_id, tokens in zip(part["doc_id"].to_pylist(), ids)
                                        for piece in packer.add(doc_id, np.append(tokens, np.uint32(end_id)))])
            if packer:
                yield _piece_batch(list(packer.flush(final=True)))
        finally:
            gc.enable()  # later tasks of this process may need it

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.spark_partition_id().cast("long").alias("partition")).mapInArrow(pack, PIECES_SCHEMA)


def _piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
    columns = zip(*pieces) if pieces else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
