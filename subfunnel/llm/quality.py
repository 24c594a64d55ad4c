"""Text quality scored by compression: which dictionary, good or bad text, packs a text tighter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.llm.storage import stored

PIECE_BYTES = 512
LEVEL = 3
SLICE_CHARS = 4096
DICTIONARY_BYTES = 110_000
FEATURES = ["size_difference", "worst_difference", "tightness"]


@dataclass
class QualityModel:
    """Dictionaries of bad (0) and good (1) text, none if a class was missing; ``weights`` of the logistic calibration
    over the features of ``compression_features``, intercept last."""

    dictionaries: list[bytes]
    weights: np.ndarray


def _compressors(dictionaries: list[bytes]) -> list[zstandard.ZstdCompressor]:
    options = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=options)
            for d in dictionaries]


def compression_features(compressors: list[zstandard.ZstdCompressor], text: str | None) -> tuple[float, float, float]:
    """Normalised size difference (bad - good) / (bad + good) of a whole text, the same of its worst eighth, and the
    logarithm of compressed over plain size in its tightest eighth, which tells text that repeats itself.

    The text is compressed in short pieces, so the dictionaries matter as much at the end of a long text as at its
    start.  A text without bytes gives zeros.
    """
    data = (text or "").encode()
    sizes = np.array([[len(c.compress(data[i : i + PIECE_BYTES])) for c in compressors]
                      for i in range(0, len(data), PIECE_BYTES)], float)
    if not len(sizes):
        return 0.0, 0.0, 0.0
    by_piece = (sizes[:, 0] - sizes[:, 1]) / sizes.sum(axis=1)
    eighth = -(-len(by_piece) // 8)
    plain = np.minimum(PIECE_BYTES, len(data) - np.arange(0, len(data), PIECE_BYTES))
    tight = np.sort(sizes.min(axis=1) / plain)[:eighth]
    whole = (sizes[:, 0] - sizes[:, 1]).sum() / sizes.sum()
    return float(whole), float(np.sort(by_piece)[:eighth].mean()), float(np.log(tight.mean()))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the intercept comes last and carries no penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3] * features.shape[1] + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - labels) + penalty @ w)
    return w


def _features_column(dictionaries: list[bytes], text: Column) -> Column:
    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            yield pd.DataFrame([compression_features(compressors, t) for t in texts], columns=FEATURES)

    return features(text)


def train_quality_model(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", texts_per_label: int = 2000) -> QualityModel:
    """Fit on the texts of at most ``texts_per_label`` rows of ``labels`` for each label (0 bad, 1 good), picked by a hash.

    Half of them build the dictionaries, from one slice of up to 4096 characters each; the other half, scored whole,
    calibrate the score.  Labels without a text, with an empty one or of another value teach nothing.  With one label
    missing, every text scores near the other (0.5 when nothing is labelled).
    """
    turn = Window.partitionBy("label").orderBy(F.xxhash64("_id"), "_id")
    picked = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).where("label IN (0, 1)")
              .withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= texts_per_label))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).where(F.length("text") > 0)
    chosen = stored(texts.join(F.broadcast(picked), "_id").select("label", "text", "rank", F.xxhash64("text").alias("turn")))
    start = F.pmod(F.col("turn"), F.greatest(F.length("text") - SLICE_CHARS, F.lit(1))).cast("int") + 1
    slices = (chosen.where("rank % 2 = 1").select("label", "turn", F.substr("text", start, F.lit(SLICE_CHARS)).alias("slice"))
              .toPandas().sort_values(["label", "turn"]))
    if slices["label"].nunique() < 2:
        share = 0.5 if slices.empty else float(np.clip(slices["label"].iloc[0], 1e-3, 1 - 1e-3))
        return QualityModel([], np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))]))
    dictionaries = [_dictionary([s.encode() for s in slices.loc[slices["label"] == k, "slice"]]) for k in (0, 1)]
    scored = (chosen.where("rank % 2 = 0").select("label", "turn", _features_column(dictionaries, F.col("text")).alias("f"))
              .select("label", "turn", "f.*").toPandas().sort_values(["label", "turn"]))
    return QualityModel(dictionaries, _logistic(scored[FEATURES].to_numpy(), scored["label"].to_numpy()))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves when they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" ")


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` in 0..1, higher for better text; NULL and empty texts get the calibration's intercept.

    A column named ``score`` in the input is replaced.
    """
    intercept = float(model.weights[-1])
    if not model.dictionaries:
        return docs.withColumn("score", F.lit(1 / (1 + np.exp(-intercept))))
    features = _features_column(model.dictionaries, F.col(text_column))
    evidence = sum(F.col(f"score.{name}") * float(w) for name, w in zip(FEATURES, model.weights))
    return docs.withColumn("score", features).withColumn("score", 1 / (1 + F.exp(-(evidence + intercept))))
