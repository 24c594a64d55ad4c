"""The operators applied to whole tables of a folder, with production parameters.

Each function takes ``(spark, tables_dir)``; the folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet.  Models that learn from labels or counts leave a fixed share of the documents out, told by ``held_out``, so their
results on it can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import (
    curve_search, exact_search, filter_audit, html_text, language_id, line_dedup, lm_scoring, minhash, mixing, packing, prefix_tree,
    quality, simhash,
)

NEIGHBOURS = 20
QUERY_STEP = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    draws = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return draws.groupBy("doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents"), _held_out(3, 1)
    model = quality.train_quality_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector, components scaled by 64 and rounded down."""
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double")))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("embedding"))
    found = exact_search.exact_top_k(vectors, F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)
    return found.withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), _held_out(4, 2)
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return line_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word and word-pair counts of six sevenths of them."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), _held_out(7, 2)
    words = lm_scoring.count_words(docs.where(~held_out))
    model = lm_scoring.fit_pair_model(docs.where(~held_out), words)
    return lm_scoring.score_documents(docs, words, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every twentieth vector."""
    return curve_search.approximate_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove at each step of all 120 orders, per language, with good and toxic documents lost."""
    facts = filter_audit.failure_facts(_table(spark, tables_dir, "documents"), filter_audit.text_failures(F.col("text")))
    labels = _table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.failure_counts(facts.join(labels, "id", "left"), copy_bit=4, marks=["good", "toxic"])
    return filter_audit.audit_orders(counts, "ABCDE", ["good", "toxic"]).withColumnsRenamed(
        {"removed_good": "good_lost", "removed_toxic": "toxic_lost"})


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by shared shingles of four words, and whether it stays."""
    groups = minhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Prefix tree of the ``conversations`` with totals per node, and a digest of the conversations that end there."""
    tree = prefix_tree.prefix_tree(turns, conversations)
    digests = prefix_tree.digest_endings(tree.endings)
    nobody = F.sha2(F.lit(""), 256)
    return tree.nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", nobody).alias("ends_sha256"))
