"""Ready-made jobs over a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import (
    benchmark_leaks,
    chats,
    language,
    licences,
    mixing,
    page_text,
    pseudonyms,
    quality,
    resampling,
    shards,
    similar_texts,
    text_scores,
)

# Session setting with the secret that pseudonyms depend on: with the same one, jobs give equal values equal pseudonyms.
PSEUDONYM_KEY = "spark.sparkledger.pseudonymKey"
LANGUAGE_FOLDS, SCORE_FOLDS = 5, 7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret for pseudonyms; without one, a random secret that this session keeps."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(table(spark, folder, "pages"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation, rendered for training."""
    return chats.format_chats(table(spark, folder, "conversations"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that state a licence, with the licence."""
    return licences.find_licences(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document, trusting those labelled as good."""
    docs = table(spark, folder, "documents")
    weights = quality.ngram_weights(docs, quality.trusted_ids(table(spark, folder, "labels")))
    return quality.quality_of(docs, weights)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, pseudonym_key(spark), count_as="n_replaced")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from four fifths of them; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"), 0, LANGUAGE_FOLDS)
    model = language.train(docs.filter(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of documents with tempered shares of sources, languages and topics."""
    return mixing.sample_to_targets(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return similar_texts.similar_text_classes(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and model log probabilities of every document; a seventh of them is held out from learning."""
    return text_scores.score_texts(table(spark, folder, "documents"), language.held_out(F.col("doc_id"), 2, SCORE_FOLDS))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn by it."""
    return resampling.importance_ranks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, all shards being of nearly the same size in bytes."""
    placed = shards.shard_documents(table(spark, folder, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
