"""Document scores: the baseline against plain counts, the model near it on texts it hasn't seen."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import attention_model as am
from sparkledger.llm import text_scores
from sparkledger.llm.language import held_out


def _check(docs, found, folds=7):
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    kept = lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds != 2
    counts = Counter(w for doc_id, text in docs if kept(doc_id) for w in (*words(text), None))
    total = sum(counts.values())
    texts = dict(docs)
    for r in found:
        tokens = [*words(texts[r.doc_id]), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not kept(r.doc_id), len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_scores_of_all_documents(spark, data_dir, monkeypatch):
    monkeypatch.setattr(text_scores, "FIRST_WINDOWS", 10_000)
    monkeypatch.setattr(text_scores, "LEARNER_WINDOWS", 5_000)  # small enough that tasks learn too
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = text_scores.score_texts(docs.repartition(4), held_out(F.col("doc_id"), 2, 7)).collect()
    assert len(found) == docs.count()
    _check([tuple(r) for r in docs.collect()], found)
    # On a corpus this small the word counts are a little better; the model has to spell words that it hasn't seen.
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > 1.05 * sum(r.base_score for r in unseen)


def test_odd_texts_and_no_texts(spark):
    rows = [(0, None), (1, ""), (3, " \n"), (4, "One one ONE é 中文"), (5, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "row": F.lit(1)})
    _check(rows, text_scores.score_texts(docs, held_out(F.col("doc_id"), 2, 7)).collect())
    assert text_scores.score_texts(docs.limit(0), F.lit(False)).collect() == []


def test_attention_learns_from_every_text(spark, monkeypatch):
    """What follows 8, 9 depends on the id before them, which pairs don't tell; a start from ten windows knows little of it."""
    monkeypatch.setattr(text_scores, "FIRST_WINDOWS", 10)
    monkeypatch.setattr(text_scores, "LEARNER_WINDOWS", 500)
    texts = [np.array([7, 8, 9, 10] * 20 + [0] if k % 2 else [6, 8, 9, 11] * 20 + [0], np.uint16) for k in range(6000)]
    encoded = spark.createDataFrame([(k, t.tobytes()) for k, t in enumerate(texts)], "row long, ids binary").repartition(2)
    text_scores.ship_to_workers(am, text_scores)
    start = am.AttentionModel.fresh(text_scores.count_pairs(encoded))
    assert text_scores.learn_from_all(encoded, start)[1] == sum(map(len, texts))
    found = am.sequence_scores(text_scores.train_model(encoded).scorer(), [t.astype(np.int64) for t in texts[:2]])
    by_pairs = am.sequence_scores(start.scorer(), [t.astype(np.int64) for t in texts[:2]])
    assert (found > by_pairs / 2).all()


def test_words_are_cut_and_spelt_together_as_each_alone():
    """Also beside white space that isn't ASCII, and for a part that begins within an array."""
    texts = ["left out", None, "", " Ab  c\x0b\xa0D\xa0 \xa0x", "\n \t", "\x1c y", "É 中文 it's", ""]
    words, n = text_scores.words_of(pa.array(texts)[1:])
    expected = [[*(text or "").encode().lower().split(), b""] for text in texts[1:]]
    assert words.to_pylist() == sum(expected, []) and n.tolist() == [*map(len, expected)]
    encode = text_scores.subword_encoder(text_scores.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], text_scores.RANKS_FILE)))
    several = [word for word in words.to_pylist() if word]
    ids, k = encode(several)
    assert [part.tolist() for part in np.split(ids, np.cumsum(k)[:-1])] == [encode([word])[0].tolist() for word in several]


def test_words_are_encoded_from_an_array_as_from_a_list():
    encode = text_scores.subword_encoder(text_scores.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], text_scores.RANKS_FILE)))
    words = ["left", "it's", "中文", "é", "a1b2"]
    several = [word.encode() for word in words]
    for found, expected in zip(encode(pa.array(several)[1:]), encode(several[1:])):
        assert found.tolist() == expected.tolist()
    assert [part.tolist() for part in encode(pa.array([], pa.binary()))] == [[], []]


def _plain_loss(model, w, before, ids):
    """The mean negative log probability, as the model is defined."""
    x = w["e"][before] + w["p"]
    a = np.exp(x @ w["q"] @ (x @ w["k"]).transpose(0, 2, 1) / math.sqrt(am.WIDTH)) * np.tri(am.WINDOW)
    h = x + a / a.sum(axis=2, keepdims=True) @ x @ w["v"] @ w["o"]
    group, member = np.divmod(ids, am.GROUP)
    groups = h @ w["c"] + w["cb"] + model.groups[before]
    members = np.einsum("bij,bijk->bik", h, w["u"][group]) + w["ub"][group] + model.members[before, group]
    log_share = lambda logits, at: np.take_along_axis(logits, at[:, :, None], 2)[:, :, 0] - np.log(np.exp(logits).sum(axis=2))
    return -(log_share(groups, group) + log_share(members, member)).mean()


def test_gradients_tell_how_small_changes_move_the_loss():
    """Also where one group has more positions than are multiplied at once."""
    rng = np.random.default_rng(0)
    texts = [np.where(rng.random(n) < 0.9, rng.integers(0, 32, n), rng.integers(0, am.IDS, n)) for n in (700, 3, 150)]
    before, ids = am.separate_windows(texts)
    slices = am._by_group(ids.ravel() // am.GROUP)[1]
    assert max(part.stop - part.start for _, part in slices) == am.ROWS and sum(g == 0 for g, _ in slices) > 1
    model = am.AttentionModel.fresh(am.pair_counts(np.concatenate(texts), am.preceding(texts)).reshape(am.IDS + 1, am.IDS))
    w = {name: part.astype(float) for name, part in model.w.items()}
    for name, gradient in model.gradients(before, ids).items():
        step = 1e-4 * (gradient / np.abs(gradient).max() + 0.1 * rng.standard_normal(gradient.shape))
        moved = _plain_loss(model, w | {name: w[name] + step}, before, ids) - _plain_loss(model, w | {name: w[name] - step}, before, ids)
        assert moved == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name
