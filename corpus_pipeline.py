"""Turn raw documents into a training corpus in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
one before it kept, and returns documents with the same columns.  ``run``
writes every stage's result, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import benchmark_leaks, language, mixing, pseudonyms, similar_texts
from sparkledger.llm.queries import pseudonym_key, table
from sparkledger.llm.tables import stored, unused_name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no language: null, empty, or without a letter."""
    predicted = unused_name(docs, "predicted")
    marked = docs.withColumn(predicted, language.language_of(language.train(docs))("text"))
    return marked.filter(F.col(predicted)["lang_pred"] != language.UNKNOWN).drop(predicted)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.one_of_each_class(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return benchmark_leaks.without_leaks(docs, table(spark, folder, "benchmark"))


def no_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    return pseudonyms.with_pseudonyms(docs, pseudonym_key(spark))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.sample_to_targets(docs)


STAGES = [
    ("known_language", known_language),
    ("no_near_copies", no_near_copies),
    ("no_benchmark_items", no_benchmark_items),
    ("no_personal_values", no_personal_values),
    ("mixed_to_targets", mixed_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
