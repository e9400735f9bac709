"""Importance resampling against a plain count of every word run."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from sparkledger.llm import resampling, word_runs

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Invented texts: no letters, one character from beyond ASCII, words around the length where hashing changes.
ODD = ["", None, "a", "A-b 中文字符 " * 3, "é" * 5000 + " q " + "z" * 64 + " " + "y" * 65 + " " + "k" * 200, "...", "one", "ONE two"]


def _runs(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_checksums_of_odd_texts(monkeypatch):
    for chunk in (1, 1 << 20):
        monkeypatch.setattr(word_runs, "CHUNK_BYTES", chunk)
        seen = 0
        for part, n_words, owner, runs in word_runs.run_checksums(pa.array(["cut off", *ODD])[1:]):
            for k, text in enumerate(ODD[part]):
                n, expected = _runs(text)
                assert n_words[k] == n and sorted(runs[owner == k].tolist()) == sorted(expected)
                seen += 1
        assert seen == len(ODD)


def _expected(docs, target, share):
    buckets = [[r % 10_000 for r in _runs(t)[1]] for _, t in docs]
    wanted = [r % 10_000 for t in target for r in _runs(t)[1]]
    s, t = {}, {}
    for counts, found in ((s, [b for d in buckets for b in d]), (t, wanted)):
        for b in found:
            counts[b] = counts.get(b, 0) + 1
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for (doc_id, text), found in zip(docs, buckets):
        weight = sum(math.floor(1000 * math.log((t.get(b, 0) + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-r[3], r[0]) for r, (_, text) in zip(rows, docs) if _runs(text)[0] >= 20)
    rank = {doc_id: k + 1 for k, (_, doc_id) in enumerate(able[: math.floor(len(able) * share)])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_every_document_equals_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    texts = [r.text for r in target.collect()]
    for share in (0.05, 0.9):
        found = resampling.importance_ranks(docs.repartition(5), target, share).collect()
        assert sorted(map(tuple, found), key=lambda r: r[0]) == _expected(rows, texts, share)


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(k, t) for k, t in enumerate(ODD)] + [(50, long), (50, long), (None, long), (51, long + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"rank": F.lit(1), "row": F.lit("x"), "segment": F.lit(2)})
    target = spark.createDataFrame([("w1 w2",), (None,)], "text string")
    found = resampling.importance_ranks(docs, target, 1.0).collect()
    assert len(found) == len(rows)
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert all(r["weight"] == 0 for r in found if not r["n_features"])
    assert sorted(r.doc_id or 0 for r in resampling.resample(docs, target, 1.0).collect()) == [50, 50, 51]
    assert resampling.importance_ranks(docs.limit(0), target.limit(0)).collect() == []
