"""Draw the documents that look most like a target, by importance weights.

Every run of one to three words falls into one of a fixed number of buckets.
A bucket's gain is the log ratio of its smoothed share in the target texts to
that in all documents, and a document's weight is the sum of gains over its
runs.  Random noise from the document's id turns the highest scores into a
sample without replacement with chances in proportion to the weights.

Ranks come from parallel sorting by regular sampling.  Each task sorts its
own rows and gives every n-th of them; from these follow splitters that cut
the whole order into segments.  Counts of the segments tell where each begins
in the order, so only those that hold drawn documents are exchanged, sorted
and numbered.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm import word_runs
from sparkledger.llm.tables import stored
from sparkledger.session import ship_to_workers

BUCKETS = 10_000
SHARE, MIN_WORDS, SEED = 0.05, 20, 42
# Regular samples for each segment that drawn documents are cut into.
SAMPLES = 16
KEYS = ["minus_score", "id", "row"]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for *_, runs in word_runs.run_checksums(batch.column(0)):
                total += np.bincount(runs % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    ship_to_workers(word_runs, sys.modules[__name__])
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_target, all_corpus = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    pairs = zip(target.tolist(), corpus.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for t, s in pairs], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features = np.zeros((2, len(batch)), np.int64)
            weight = np.zeros(len(batch), np.int64)
            for part, n_words, owner, runs in word_runs.run_checksums(batch.column(1)):
                n = part.stop - part.start
                words[part], features[part] = n_words, np.bincount(owner, minlength=n)
                weight[part] = np.bincount(owner, gains[runs % BUCKETS], n)
            columns = [batch.column(0), pa.array(words), pa.array(features), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    ship_to_workers(word_runs, sys.modules[__name__])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def _splitters(rows: DataFrame, step: int) -> np.ndarray:
    """Every ``SAMPLES``-th of the samples that each sorted run gives after every ``step`` rows, in order."""

    def every_nth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((step // 2 - seen) % step, len(batch), step)))
            seen += len(batch)

    runs = rows.select(KEYS).sortWithinPartitions(KEYS)
    samples = runs.mapInArrow(every_nth, runs.schema).toPandas().sort_values(KEYS)
    return samples.to_numpy(np.int64)[SAMPLES - 1 :: SAMPLES]


def _with_segment(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add ``segment``: how many splitters come before the row or equal it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.concatenate([splitters, np.stack([batch.column(k).to_numpy() for k in KEYS], axis=1)])
            order = np.lexsort(keys.T[::-1])
            before = np.empty(len(keys), np.int64)
            before[order] = np.cumsum(order < len(splitters))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before[len(splitters) :])], [*batch.schema.names, "segment"])

    return rows.mapInArrow(place, f"{', '.join(f'`{n}` {t}' for n, t in rows.dtypes)}, segment long")


def ranked(rows: DataFrame, n_drawn: int) -> DataFrame:
    """``rows`` (``minus_score``, ``id``, ``row``, ...) with ``rank`` 1 to ``n_drawn`` in the order of these three, null beyond.

    ``rows`` must be a stored table, and its three columns never null and different for each row.
    """
    if n_drawn < 1:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    segments = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(rows, max(1, n_drawn // (segments * SAMPLES)))
    placed = stored(_with_segment(rows, splitters), "drawn-segments")
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for segment, n in placed.groupBy("segment").count().collect():
        sizes[segment] = n
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    reached = int((starts < n_drawn).sum())
    before = placed.sparkSession.createDataFrame([(k, int(starts[k])) for k in range(reached)], "segment long, start long")
    within = F.row_number().over(Window.partitionBy("segment").orderBy(KEYS))
    drawn = placed.filter(F.col("segment") < reached).withColumn("place", within).join(F.broadcast(before), "segment")
    rank = F.col("start") + F.col("place")
    drawn = drawn.withColumn("rank", F.when(rank <= n_drawn, rank))
    rest = placed.filter(F.col("segment") >= reached).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*rows.columns, "rank").unionByName(rest.select(*rows.columns, "rank"))


def importance_ranks(docs: DataFrame, target: DataFrame, share: float = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every row of ``docs`` (``doc_id``, ``text``) by its likeness to ``target`` (``text``) and draw a ``share`` of them.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.
    Of the documents with at least ``min_words`` words that share is drawn,
    highest scores first, the smaller ``doc_id`` on a tie; all others have a
    null rank.  A null or empty text has no features and weight 0.  Repeated
    rows are drawn one by one and get ranks of their own; null ids come last
    on a tie.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + noise)
    keys = {
        "minus_score": -F.col("score"),
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
        "row": F.monotonically_increasing_id(),
    }
    scored = stored(scored.withColumns(keys), "importance-scores")
    result = ["doc_id", "n_features", "weight", "score"]
    able = scored.filter(F.col("n_words") >= min_words)
    n = able.count()
    drawn = ranked(able.select(*result, *KEYS), int(n * round(share * 10_000) // 10_000))
    others = scored.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*result, "rank").unionByName(others.select(*result, "rank"))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; see :func:`importance_ranks`."""
    drawn = importance_ranks(docs, target, share).filter("rank is not null").select("doc_id").distinct()
    return docs.join(stored(drawn, "drawn-documents"), "doc_id", "left_semi").select(docs.columns)
