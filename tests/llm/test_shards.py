"""Sharding: equal sizes, texts kept together, places without gaps."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from sparkledger.llm import shards


def test_tree_finds_the_tightest_space():
    tree, plain, draw = shards.FreeSpace(), [], random.Random(1)
    for k in range(2000):
        if draw.random() < 0.6:
            entry = (draw.randrange(300), k)
            tree.add(*entry)
            bisect.insort(plain, entry)
        else:
            size = draw.randrange(300)
            at = bisect.bisect_left(plain, (size, -1))
            assert tree.take(size) == (plain.pop(at) if at < len(plain) else None)


def test_best_fit_opens_few_shards():
    assert shards.best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert shards.best_fit([12, 3], 10) == [0, 1]
    assert shards.best_fit([12, 3], 10, shards=2) in ([0, 1], [1, 0])


def _check(placed, texts):
    slots, where = defaultdict(list), defaultdict(set)
    for r in placed:
        text = texts[r.doc_id] or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return slots, where


def test_documents_fill_equal_shards(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    placed = shards.shard_documents(docs).collect()
    assert len(placed) == len(texts)
    slots, where = _check(placed, texts)
    assert set(slots) == set(range(24)) and all(len(s) == 1 for s in where.values())
    sizes = defaultdict(int)
    for r in placed:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) < 0.001 * sum(sizes.values()) / 24


def test_common_texts_are_cut_only_beyond_a_whole_shard(spark):
    texts = {k: "the same text" if k % 3 else None if k % 5 == 0 else f"text {k} " * (k % 7) for k in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns({"size": F.lit("x"), "pack": F.lit(1)})
    placed = shards.shard_documents(docs, shards=4).collect()
    _, where = _check(placed, texts)
    assert 2 <= len(where.pop("the same text")) <= 4 and all(len(s) == 1 for s in where.values())
    assert shards.shard_documents(docs.limit(0)).collect() == []


def test_fixed_capacity_with_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARDS_AT_ONCE", 5)
    docs = spark.createDataFrame([(k, f"{k} " * (k % 40)) for k in range(2000)], "doc_id long, text string")
    placed = shards.shard_documents(docs, capacity=10_000).collect()
    sizes = defaultdict(int)
    for r in placed:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) <= 10_000 and set(sizes) == set(range(len(sizes)))
    assert len(sizes) <= 1.2 * sum(sizes.values()) / 10_000 + 1


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(1, "a", 5), (1, "a", 6), (2, None, 7), (None, "b" * 100, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    shards.write_shards(docs, str(tmp_path / "out"), shards=2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert back.select("_shard").distinct().count() == 2
