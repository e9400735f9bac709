"""Join texts that share most of their five-word shingles, by chosen paths.

Copies of one text are first put together.  In each run every different text
follows a path: it goes to the bucket of a shingle sampled by that run's hash
function, and while a bucket is large it is split again by a further sampled
shingle.  Similar texts share most shingles, so they mostly choose the same
path.  Small buckets are compared whole, with the exact Jaccard similarity;
buckets that stay large after the last split hold near copies and are
compared in blocks, spread over tasks.  Repeated runs make it unlikely
that a pair never meets.

A pair that meets in several runs counts in the first one only, and a bucket
reports a count for each text and a link to the smallest text of its class,
never its pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm import hashing
from sparkledger.llm.hashing import MIX, span_hashes
from sparkledger.llm.tables import stored
from sparkledger.session import ship_to_workers

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Splits of a path at most, and the share of pairs right at the threshold that must meet though they need all of them.
DEPTH, RECALL = 3, 0.9998
# Texts in a bucket that is compared at once; larger buckets are split, or compared block by block.
BLOCK = 128

def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's different runs of five words; a shorter text is one run, one without words has none."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer((" ".join(words) + " ").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(raw == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(SHINGLE_WORDS, len(ends))
    first, last = starts[: len(ends) - k + 1], ends[k - 1 :]
    return np.unique(span_hashes(raw, first, last))


def runs_for(threshold: float, recall: float = RECALL) -> int:
    """Runs after which this share of pairs with similarity ``threshold`` has met: one run joins them with chance ``threshold**DEPTH``."""
    return 1 if threshold >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))


def paths(found: np.ndarray, runs: int, depth: int = DEPTH) -> np.ndarray:
    """For each run and each length up to ``depth``, a number that stands for the path so far."""
    odd = np.random.default_rng(11).integers(1, 1 << 63, runs * depth, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(runs * depth, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 1 << 14):
        part = found[start : start + (1 << 14)]
        for k, a in enumerate(odd):
            least[k] = min(least[k], (part * a).min())
    path = least.reshape(runs, depth) + np.arange(1, runs + 1, dtype=np.uint64)[:, None]
    for d in range(1, depth):
        path[:, d] = (path[:, d - 1] ^ (path[:, d - 1] >> np.uint64(32))) * MIX + path[:, d]
    return path.view(np.int64)


def _described(docs: DataFrame, runs: int) -> DataFrame:
    """Shingles (as 32-bit hashes) and paths of each row's text; texts without words are left out."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for doc_id, copy_of, text in batch.iloc[start : start + 500].itertuples(index=False):
                    if len(found := shingles(text)):
                        short = np.unique((found >> np.uint64(32)).astype(np.uint32)).view(np.int32)
                        rows.append((doc_id, copy_of, short, paths(found, runs).ravel()))
                yield pd.DataFrame(rows, columns=["doc_id", "copy_of", "shingles", "paths"])

    texts = docs.select("doc_id", _fingerprint().alias("copy_of"), "text")
    schema = "doc_id long, copy_of binary, shingles array<int>, paths array<long>"
    return texts.mapInPandas(describe, schema).withColumn("row", F.monotonically_increasing_id())


def _fingerprint() -> Column:
    return F.unhex(F.md5(F.col("text").cast("binary")))


def _leaves(different: DataFrame, runs: int) -> DataFrame:
    """``row``, ``run``, ``leaf`` and ``size``: the bucket where each text's path ends in each run.

    A path ends as soon as its bucket is small enough, or at the full depth.
    """
    steps = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.struct(r.alias("run"), F.slice("paths", r * DEPTH + 1, DEPTH).alias("path"))
    )
    open_rows = different.select("row", F.inline(steps))
    done = None
    for depth in range(1, DEPTH + 1):
        leaf = F.element_at("path", depth)
        sizes = open_rows.groupBy(leaf.alias("leaf")).agg(F.count("*").alias("size")).filter("size > 1")
        sized = stored(open_rows.withColumn("leaf", leaf).join(sizes, "leaf"), "text-paths")
        ended = sized.filter(F.col("size") <= BLOCK) if depth < DEPTH else sized
        done = ended if done is None else done.unionByName(ended)
        open_rows = sized.filter(F.col("size") > BLOCK).drop("leaf", "size")
    return done.select("row", "run", "leaf", "size")


def _compared(ids: np.ndarray, sets: list[np.ndarray], leaves: np.ndarray, run: int, sides: np.ndarray | None, threshold: float):
    """Links of each text within a bucket that no earlier run has seen, and the smallest linked text of its class.

    ``sides`` tells the two blocks of a large bucket apart: only pairs across them count.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        common = np.intersect1d(sets[0], sets[1], assume_unique=True).size
        linked = np.array([[False, common >= threshold * (sizes.sum() - common)]] * 2)
        linked[1] = linked[1][::-1]
    else:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(n), sizes)
        times = np.bincount(column)
        common = np.zeros((n, n), np.float32)
        shared = np.flatnonzero(times > 1)
        place = np.full(len(values), -1)
        place[shared] = np.arange(len(shared))
        place = place[column]
        for start in range(0, len(shared), 1 << 14):
            here = (place >= start) & (place < start + (1 << 14))
            table = np.zeros((n, min(1 << 14, len(shared) - start)), np.float32)
            table[row[here], place[here] - start] = 1
            common += table @ table.T
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
    if sides is not None:
        linked &= sides[:, None] != sides[None, :]
    # Both texts' paths ended in one bucket in an earlier run too: that run has counted the pair.
    new = linked.copy()
    for i in np.flatnonzero(linked.any(axis=1)):
        j = np.flatnonzero(linked[i])
        new[i, j] = ~((leaves[j, :run] == leaves[i, :run]) & (leaves[i, :run] != 0)).any(axis=1)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return new.sum(axis=1), root
        root = lower


def _links(described: DataFrame, leaves: DataFrame, threshold: float, runs: int) -> DataFrame:
    """``row``, ``links`` and ``root`` for texts with a link, once for each bucket block that has one."""
    by_run = F.map_from_entries(F.collect_list(F.struct("run", F.struct("leaf", "size"))))
    own = leaves.groupBy("row").agg(by_run.alias("m"))
    all_runs = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("m")[r]["leaf"], F.lit(0).cast("long")))
    texts = described.select("row", "shingles").join(own, "row").withColumn("leaves", all_runs)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("row"), blocks).cast("int")
    # In a large bucket every text meets its own block and, once each, all others.
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda b: F.struct(F.least(b, mine).alias("a"), F.greatest(b, mine).alias("b"), mine.alias("mine")),
    )
    spread = (
        texts.select("row", "shingles", "leaves", F.explode("m").alias("run", "l"))
        .select("row", "shingles", "leaves", "run", "l.leaf", "l.size")
        .select("row", "shingles", "leaves", "run", "leaf", F.inline(pairs))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["leaf", "a", "b"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield groups(batch.iloc[:last], cuts)
            rest = batch.iloc[last:]
        if rest is not None:
            yield groups(rest, np.array([len(rest)]))

    def groups(rows: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
        out = []
        ids, run, a, b, mine = (rows[c].to_numpy() for c in ("row", "run", "a", "b", "mine"))
        sets, own = rows["shingles"].tolist(), rows["leaves"].tolist()
        for start, end in zip([0, *cuts[:-1]], cuts):
            if end - start > 1 and len(rows):
                sides = mine[start:end] if a[start] != b[start] else None
                links, root = _compared(ids[start:end], sets[start:end], np.array(own[start:end]), run[start], sides, threshold)
                has = np.flatnonzero((root != ids[start:end]) | (links > 0))
                out.append(pd.DataFrame({"row": ids[start:end][has], "links": links[has], "root": root[has]}))
        return pd.concat(out) if out else pd.DataFrame({"row": [], "links": [], "root": []}).astype("int64")

    return (
        spread.repartition("leaf", "a", "b")
        .sortWithinPartitions("leaf", "a", "b")
        .mapInPandas(compare, "row long, links long, root long")
    )


def smallest_linked(edges: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the smallest id that ``edges`` (``row``, ``root``) connect it with.

    Every round each id takes the smallest class among its neighbours and
    then that class's own class, so the number of rounds grows with the
    logarithm of a chain's length in practice.
    """
    both = edges.select("row", "root").union(edges.select("root", "row")).toDF("id", "other").filter("id != other")
    both = stored(both.distinct(), "text-edges")
    classes = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("class_id")), "text-classes")
    while True:
        of_other = classes.select(F.col("id").alias("other"), F.col("class_id").alias("seen"))
        lower = both.join(of_other, "other").groupBy("id").agg(F.min("seen").alias("seen"))
        nearer = classes.join(lower, "id").select("id", F.least("class_id", "seen").alias("class_id"), F.col("class_id").alias("old"))
        jump = classes.select(F.col("id").alias("class_id"), F.col("class_id").alias("further"))
        after = nearer.join(jump, "class_id", "left").select("id", F.least("class_id", "further").alias("class_id"), "old")
        after = stored(after, "text-classes")
        classes = after.drop("old")
        if after.filter("class_id != old").isEmpty():
            return classes


def similar_text_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose texts are equal, or are linked by similarities of at least
    ``threshold`` directly or over others, share a class, named after its
    smallest ``doc_id``.  ``n_links`` counts the other different texts that a
    document's text is similar to; copies of a text count once.  A null text
    or one without words is a class of its own; repeated rows give equal rows.
    """
    ship_to_workers(hashing, sys.modules[__name__])
    runs = runs_for(threshold)
    described = stored(_described(docs, runs), "text-shingles")
    first = (F.min("row").alias("row"), F.min("doc_id").alias("least_id"))
    copies = stored(described.groupBy("copy_of").agg(*first), "text-copies")
    different = described.select("row", "paths").join(copies.select("row"), "row", "left_semi")
    links = stored(_links(described, _leaves(different, runs), threshold, runs), "text-links")
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    classes = smallest_linked(links).withColumnRenamed("id", "row")
    known = copies.join(counts, "row", "left").join(classes, "row", "left")
    known = stored(known.withColumn("class_row", F.coalesce("class_id", "row")).drop("class_id", "row"), "text-classes")
    names = known.groupBy("class_row").agg(F.min("least_id").alias("class_id"))
    return (
        docs.select("doc_id", _fingerprint().alias("copy_of"))
        .join(known.join(names, "class_row"), "copy_of", "left")
        .select(
            "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")
        )
    )


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without those whose class has a smaller ``doc_id``: one document of each group stays.

    Rows that repeat one ``doc_id`` are one document and stay together.
    """
    others = similar_text_classes(docs, threshold).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(stored(others, "near-copies"), "doc_id", "left_anti").select(docs.columns)
