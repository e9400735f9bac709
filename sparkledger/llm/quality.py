"""Keep the documents that read like a trusted collection.

Hashed n-grams (single terms and neighbouring pairs) of a trusted sample and
of the whole corpus give two multinomial models.  A document's score is the
log-likelihood ratio of the two, divided by its number of n-grams; documents
below a fixed threshold go, as do documents that fail plain rules on length
and repetition.  Counting, scoring and thresholds are built-in column
functions, so no step leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
BUCKETS = 1 << 14
# Natural log units per n-gram, measured on held-out labelled documents: plain prose lies above it in every language.
THRESHOLD = -0.25
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
REPEAT_WINDOW = 8
# The trusted model needs no more examples than this; the labelled documents with the smallest hashes are taken.
TRUSTED_LIMIT = 20_000


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; no words for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of a text's n-grams: its words, neighbouring pairs of words, and the two characters ending each word.

    Word ends make marks and capitals glued to words count, whatever the word.
    """
    ends = lambda w: F.transform(w, lambda x: F.hash(F.lit("end"), F.right(x, F.lit(2))))
    pairs = lambda h: F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))), F.slice(h, 2, F.size(h)), lambda a, b: F.hash(a, b))
    grams = F.transform(
        F.array(words_of(text)),
        lambda w: F.transform(F.array(F.transform(w, lambda x: F.hash(x))), lambda h: F.concat(h, pairs(h), ends(w)))[0],
    )[0]
    return F.transform(grams, lambda h: F.pmod(h, F.lit(buckets)))


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all ``docs``.

    ``trusted`` holds the ``doc_id`` of at most :data:`TRUSTED_LIMIT`
    documents, so it is broadcast.  Both models add one to every bucket.  The
    result has one number per bucket, whatever the size of the corpus.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left"
    )
    grams = flagged.select("trusted", F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket"))
    counted = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")).collect()
    n, n_trusted = (sum(r[c] for r in counted) + buckets for c in ("n", "n_trusted"))
    weights = [math.log(n / n_trusted)] * buckets
    for r in counted:
        weights[r.bucket] = math.log((r.n_trusted + 1) / n_trusted) - math.log((r.n + 1) / n)
    return weights


def ngram_score(text: Column, weights: list[float]) -> Column:
    """Mean weight of a text's n-grams; 0 for a text without any."""
    table = F.from_json(F.lit("[" + ",".join(f"{w:.6g}" for w in weights) + "]"), "array<double>")
    total = lambda found: F.aggregate(found, F.lit(0.0), lambda a, b: a + F.get(table, b)) / F.size(found)
    mean = F.transform(F.array(ngram_buckets(text, len(weights))), lambda found: F.when(F.size(found) > 0, total(found)))
    return F.round(F.coalesce(mean[0], F.lit(0.0)), 6)


def _window_hashes(words: Column) -> Column:
    """A hash for each eight-word window, by doubling: of words, then of pairs, fours and eights."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = F.transform(
            F.array(hashes), lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        )[0]
    return F.slice(hashes, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0)))


def quality_of(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """One row of measures and the verdict per row of ``docs`` (``doc_id``, ``text``; other columns are left out).

    ``n_repeat_words`` counts the words covered by eight-word windows that
    occur twice or more in the text.  A null or blank text has no words and
    fails the base rules.  Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select("doc_id", "text", words_of(F.col("text")).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("words")).alias("windows"),
        ngram_score(F.col("text"), weights).alias("score"),
    )
    # Only texts with a repeated window need the sorted list that tells which ones repeat.
    in_order = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
    )
    sorted_windows = measured.withColumn("in_order", in_order).drop("windows")
    same = lambda i, x: F.coalesce(F.get("in_order", i)["h"] == x["h"], F.lit(False))
    repeated = F.sort_array(
        F.transform(F.filter("in_order", lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["at"])
    )
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(REPEAT_WINDOW), at - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    rated = sorted_windows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= threshold)).alias("kept"),
        "score",
    )


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """Up to ``limit`` documents labelled as good and not toxic, chosen by the hash of their id."""
    good = labels.filter((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
