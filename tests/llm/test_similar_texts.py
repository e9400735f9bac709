"""Near-copy classes and link counts equal a comparison of all pairs."""

from __future__ import annotations

import random

from sparkledger.llm.similar_texts import DEPTH, one_of_each_class, runs_for, similar_text_classes

SCHEMA = "doc_id long, text string, row string, class_id int"


def _texts() -> list[str | None]:
    """Made-up word sequences: groups of edited copies (one larger than a block), exact copies and odd texts."""
    rng = random.Random(1)
    words = [f"w{k}" for k in range(3000)]
    texts: list[str | None] = []
    for size in (160, 5, 3, 2, 2):
        base = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(size):
            edited = list(base)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    texts += [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    return [*texts, texts[0], texts[0], None, None, "", "  ", "two words", "two words", "w1 " * 9000]


def _all_pairs(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    def shingles(t: str | None) -> frozenset[tuple[str, ...]]:
        w = (t or "").split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))

    sets = [shingles(t) for t in texts]
    linked = lambda i, j: sets[i] and sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    near = [[j for j in range(len(texts)) if j != i and linked(i, j)] for i in range(len(texts))]
    classes = list(range(len(texts)))
    while (lower := [min([classes[i], *(classes[j] for j in near[i])]) for i in range(len(texts))]) != classes:
        classes = lower
    return {i: (classes[i], len({texts[j] for j in near[i]} - {texts[i]})) for i in range(len(texts))}


def test_classes_and_links_equal_all_pairs(spark):
    texts = _texts()
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    found = similar_text_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == _all_pairs(texts)
    kept = one_of_each_class(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "row", "class_id"]
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in _all_pairs(texts).values()}


def test_runs_reach_the_recall_at_the_threshold():
    for threshold in (0.5, 0.8, 0.95):
        assert (1 - threshold**DEPTH) ** runs_for(threshold) < 0.001
    assert runs_for(0.8) == 12


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c", "x", 0), (1, "a b c", "x", 0), (2, "other words here", "x", 0)]
    found = similar_text_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0), (1, 1, 0), (2, 2, 0)]
    assert similar_text_classes(spark.createDataFrame([], SCHEMA)).collect() == []
