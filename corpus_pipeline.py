"""From raw documents to packed training sequences: each stage works on all that the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import language_id, line_dedup, mixing, packing, simhash
from subfunnel.llm.queries import tokenizer_file
from subfunnel.workspace import shared_dir

# Below this share of a text's positions for its best language, the text is taken for none of the known ones.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or of no known language; a missing language label becomes the predicted one.

    If no document has a label, no language is known: all documents with a letter stay, without a label.
    """
    model = language_id.train_language_model(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = docs.withColumn("_language", language_id.language_column(model, F.col("text"))).where(
        (F.col("_language.lang_pred") != language_id.UNKNOWN) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; no document goes."""
    return line_dedup.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group, and all documents without an id.

    Of rows that share an id and text one stays; different texts under one id all stay if one of them does.
    """
    kept = simhash.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id IS NULL")
    distinct = docs.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return distinct.select(*docs.columns).unionByName(unnamed)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, leave out or cut documents so that each source has its share."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read back by the next stage."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
