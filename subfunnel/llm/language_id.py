"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.llm import byte_gru

UNKNOWN = "und"
# Letters, and signs such as fractions that only count as part of a word.
LETTER = re.compile(r"[^\W\d_]")
TEXTS_AT_ONCE = 500


@dataclass
class LanguageModel:
    """``labels`` in order of the network's classes; no network when there was nothing to learn from."""

    labels: list[str]
    network: byte_gru.ByteGru | None


def train_language_model(labelled: DataFrame, *, text_column: str = "text", label_column: str = "lang",
                         windows_per_label: int = 1000, hidden: int = 8, steps: int = 200) -> LanguageModel:
    """Fit on a bounded sample of the labelled texts.

    At most ``windows_per_label`` windows of 64 characters are drawn for each label, two from a text at places given
    by the text's hash, so a rerun draws the same ones.  Rows with a NULL text or label, and texts without a letter,
    teach nothing.
    """
    text, label = F.col(text_column), F.col(label_column)
    places = F.array(*[F.pmod(F.xxhash64(F.lit(i), text), F.length(text)).cast("int") for i in range(2)])
    windows = (
        labelled.where(text.rlike(r"\p{L}") & label.isNotNull())
        .select(label.alias("label"), text.alias("text"), F.explode(places).alias("place"))
        .select("label", F.substr("text", F.col("place") + 1, F.lit(byte_gru.WINDOW)).alias("window"))
        .withColumn("turn", F.xxhash64("window"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("turn", "window")))
        .where(F.col("rank") <= windows_per_label)
        .select("label", "window").toPandas().sort_values(["label", "window"])
    )
    labels = sorted(windows["label"].unique())
    if not labels:
        return LanguageModel([], None)
    pieces = [w.encode()[: byte_gru.WINDOW] for w in windows["window"]]
    x, owner = byte_gru.to_windows(pieces)
    y = np.searchsorted(labels, windows["label"].to_numpy(object))[owner]
    return LanguageModel(labels, byte_gru.fit(x, y, len(labels), hidden=hidden, steps=steps))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its pooled probability for each whole text."""
    known = [any(sign[0].isalpha() for sign in LETTER.finditer(t or "")) for t in texts]
    if not model.labels:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    pooled = byte_gru.pooled_probabilities(model.network, [t.encode() if k else b"" for t, k in zip(texts, known)])
    best = pooled.argmax(axis=1)
    return [model.labels[i] if k else UNKNOWN for i, k in zip(best, known)], np.where(known, pooled.max(axis=1), 0.0)


def language_column(model: LanguageModel, text: Column) -> Column:
    """Struct ``(lang_pred, score)`` for each whole text; ``und`` and 0 for NULL and texts without a letter."""

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [predict(model, texts.iloc[i : i + TEXTS_AT_ONCE].tolist()) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.DataFrame({"lang_pred": [x for p, _ in parts for x in p],
                                "score": np.concatenate([s for _, s in parts]) if parts else np.zeros(0)})

    # Taken for deterministic, the network would run again for every filter on its result.
    return languages.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names in the input are replaced."""
    return docs.withColumn("lang_pred", language_column(model, F.col(text_column))).withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
