"""The other operators on small made-up tables, odd rows included: nulls, repeats, clashing columns, no rows."""

from __future__ import annotations

import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import attention_model, benchmark_leaks, chats, language, licences, mixing, page_text, pseudonyms, quality
from sparkledger.llm.labelled_pages import labelled_pages
from sparkledger.llm.page_tree import parse

DOCS = "doc_id long, text string, lang string, source string, found string, weight int"
EN = "the council opened a new bridge over the river on friday and many people came to see it with their children"
DE = "der rat hat am freitag eine neue brücke über den fluss eröffnet und viele leute kamen mit ihren kindern"


def _docs(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None if i % 3 else "a", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_main_text_of_unseen_layouts():
    model, pages = page_text.train(labelled_pages(150)), labelled_pages(60, seed=77)
    parsed, labels = page_text._labels(pages)
    belief = model.marginals(page_text.forest(parsed))[0][:, 1] > 0.5
    is_text = np.array([n.tag == "#text" for nodes in parsed for n in nodes])
    assert (belief == labels)[is_text].mean() > 0.98
    page = "<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One  two.\n<b>Three</b> four, five six seven.</article></body>"
    assert page_text.main_texts(model, [page, None, "", "<p"]) == ["A & B\nOne two. Three four, five six seven.", "", "", ""]


def test_linked_paragraphs_stay_and_broken_tags_end():
    model = page_text.train(labelled_pages())
    page = "<body><nav><a href='/'>Home</a></nav><article><p>The council opened a new bridge. Many came.</p><p><a href='/r'>Read the full report on the council site</a></p></article></body>"
    assert page_text.main_texts(model, [page]) == ["The council opened a new bridge. Many came.\nRead the full report on the council site"]
    begin = time.process_time()
    for broken in ('<a ">" ', "<a ", "</ ", "x<y "):
        parse(broken * (1_000_000 // len(broken)))
    assert time.process_time() - begin < 30


def test_only_maximal_conversations_stay(spark):
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "bot", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (4, 0, None, None)]
    table = spark.createDataFrame([*rows, rows[1]], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in chats.format_chats(table).collect()}
    assert found == {
        2: (2, 2, "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"),
        4: (1, 1, "<|im_start|>unknown\n<|im_end|>\n"),
    }
    assert {(r.conv_id, r.part) for r in chats.format_chats(table, part_turns=1).collect()} == {(2, 0), (2, 1), (4, 0)}


def test_exact_and_reworded_items_are_found(spark):
    item = " ".join(f"word{k}" for k in range(30)) + ". The answer is forty two."
    reworded = " ".join(f"word{k}" if k % 4 else "other" for k in range(30)) + " the answer is forty two"
    filler = lambda n: " ".join(f"filler{(n * 31 + k * k) % 97}" for k in range(120))
    docs = _docs(spark, [f"{filler(1)} {item} {filler(2)}", f"{filler(3)} {reworded} {filler(4)}", filler(5), None, "", item])
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, "x y")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(0, 7), (1, 7), (5, 7)}
    assert benchmark_leaks.without_leaks(docs, benchmark).columns == docs.columns
    assert benchmark_leaks.find_leaks(docs.limit(0), benchmark).collect() == []


def test_items_of_every_length_are_found_inside_longer_texts(spark):
    filler = lambda n: " ".join(f"filler{(n * 31 + k * k) % 97}" for k in range(120))
    items = {n: " ".join(f"short{n}x{k}" for k in range(n)) for n in range(1, 13)}
    changed = {n: items[n].replace(f"short{n}x{n // 2}", "other") for n in items}
    texts = {n: f"{filler(n)} {t} {filler(n + 1)}" for n, t in items.items()} | {20 + n: f"{filler(n)} {t} {filler(n)}" for n, t in changed.items()}
    docs = _docs(spark, [texts.get(n, filler(n)) for n in range(40)])
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    # With a word replaced, too little is left of items of up to three words.
    expected = {(n, n) for n in items} | {(20 + n, n) for n in items if n > 3}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == expected
    kept = {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()}
    assert kept == set(range(40)) - {d for d, n in expected if n > 2}


def test_common_words_of_an_item_alone_are_no_leak(spark):
    texts = [f"{what} is the {k} day of what is the year" for k, what in enumerate(["what", "this", "that"] * 10)]
    docs = _docs(spark, [*texts, "tell me what is the capital"])
    benchmark = spark.createDataFrame([(1, "What is the capital?")], "item_id long, text string")
    assert [r.doc_id for r in benchmark_leaks.find_leaks(docs, benchmark).collect()] == [30]


def test_large_benchmarks_are_searched_for_in_blocks(spark, monkeypatch):
    items = [" ".join(f"item{i}word{k}" for k in range(20)) for i in range(6)]
    docs = _docs(spark, [f"some words before {t} and after" for t in items] + [None, "", "unrelated"])
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (9, None)], "item_id long, text string")
    monkeypatch.setattr(benchmark_leaks, "ITEM_CHARS", 300)
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()) == [(i, i) for i in range(6)]


def test_latent_search_alone_reaches_reworded_items(spark):
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"word{k}" for k in range(4000)])
    say = lambda n: vocabulary[np.minimum(rng.zipf(1.3, n), 4000) - 1].tolist()
    items = [say(30) for _ in range(60)]
    reworded = [[w if rng.random() > 0.15 else say(1)[0] for w in item] for item in items]
    docs = _docs(spark, [" ".join([*say(80), *item, *say(70)]) for item in reworded])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r.latent for r in benchmark_leaks.find_leaks(docs, benchmark).collect() if r.doc_id == r.item_id}
    common = [benchmark_leaks.common_words(*(benchmark_leaks.word_hashes(" ".join(t)) for t in pair)) for pair in zip(items, reworded)]
    leaks = [i for i, n in enumerate(common) if n >= benchmark_leaks.SAME_WORDING * 30]
    assert set(leaks) <= set(found)
    assert np.mean([found[i] for i in leaks]) >= 0.9


def test_items_with_many_inserted_or_replaced_words_are_found(spark):
    filler = lambda n: " ".join(f"filler{(n * 31 + k * k) % 97}" for k in range(120))
    spread = " ".join(f"word{k}" + f" extra{k}" for k in range(32))
    replaced = " ".join(f"word{k}" if k % 4 else f"other{k}" for k in range(32))
    unlike = " ".join(f"word{k}" if k % 2 else f"other{k}" for k in range(32))
    docs = _docs(spark, [f"{filler(n)} {t} {filler(n + 5)}" for n, t in enumerate([spread, replaced, unlike])])
    benchmark = spark.createDataFrame([(7, " ".join(f"word{k}" for k in range(32)))], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {0, 1}


def test_common_words_equals_the_textbook_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (rng.integers(0, 6, rng.integers(0, 40)).astype(np.uint64) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [0] * len(b) if not len(b) else _next_row(row, x, b)
        assert benchmark_leaks.common_words(a, b) == row[-1]


def _next_row(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


def test_licences_differ_by_their_telling_words(spark):
    texts = ["x\nReleased under the MIT License.", "Licensed under the GNU General Public License, version 2.", "Licensed under CC BY-SA 4.0.", "a driving licence", None]
    found = {r.doc_id: (r.license, r.confirmed) for r in licences.find_licences(_docs(spark, texts)).collect()}
    assert [found[0], found[1], found[2]] == [("MIT", True), ("GPL-2.0", True), ("CC-BY-SA-4.0", True)]
    assert not found[3][1] and 4 not in found


@pytest.mark.parametrize("width", [60, 80])
def test_licence_texts_over_several_lines(spark, width):
    full = {name: textwrap.fill(licences.WORDINGS[name].split("\n")[-1], width) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "AGPL-3.0")}
    texts = [f"Words before it.\n{text}\nWords after it." for text in full.values()]
    found = licences.find_licences(_docs(spark, texts)).collect()
    assert [(r.doc_id, r.line, r.statement, r.license, r.confirmed) for r in found] == [(k, 1, t, n, True) for k, (n, t) in enumerate(full.items())]


def test_other_licences_are_not_taken_for_known_ones(spark):
    texts = ["Licensed under the GNU Affero General Public License, version 3.", "MIT License", "Licensed under the Eclipse Public License, version 2.0.", "GNU Free Documentation License, version 1.3", ""]
    found = {r.doc_id: (r.license, r.confirmed) for r in licences.find_licences(_docs(spark, texts)).collect()}
    assert found[0] == ("AGPL-3.0", True) and found[1] == ("MIT", True) and not found[2][1] and not found[3][1] and len(found) == 4


def test_quality_measures_equal_brute_force(spark):
    phrase = "one two three four five six seven eight nine"
    texts = [None, "", " \n ", f"{phrase} x {phrase}", f"{EN}\n{EN}\n\n{EN} $$", "a " * 30, EN, "##" * 5, "\x0ba\x0c b c"]
    found = quality.quality_of(_docs(spark, texts), [0.0] * 64).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and r.kept == (not r.base_failed)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up values; the second card number fails its check digit.
    texts = ["card 4465758382889437, mail jo.12@mail.example.com", "4465758382889437 4465758382889438 on 2024-02-29", None, "", "plain 12"]
    docs = _docs(spark, texts)
    out = pseudonyms.with_pseudonyms(docs, "key")
    assert out.columns == docs.columns
    new = {r.doc_id: r.text for r in out.collect()}
    card = re.search(r"\d{16}", new[0])[0]
    digits = [int(c) for c in card[::-1]]
    assert card != "4465758382889437" and card in new[1] and "4465758382889438" in new[1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.search(r" on \d{4}-\d\d-\d\d$", new[1]) and "jo.12@" not in new[0] and "@mail.example.com" in new[0]
    assert (new[2], new[3], new[4]) == (None, "", "plain 12")


def test_no_part_of_a_secret_stays(spark):
    # Made-up secrets and a made-up bank account number with spaces.
    secrets = ["hunterszzqqppmmkk", "Zx9_qwertzuiop/ASDFG", "f0ddae3b09ae356cbefecdd3232fa548", "ABCDEF0123456789ABCD"]
    texts = [f"password={s}" for s in secrets] + ["to DE89 3704 0044 0532 0130 00 now", "to DE89370400440532013000 now"]
    new = [r.text for r in sorted(pseudonyms.with_pseudonyms(_docs(spark, texts), "key").collect(), key=lambda r: r.doc_id)]
    for old, text in zip(secrets, new):
        found = text.removeprefix("password=")
        assert len(found) == len(old) and not any(found[i : i + 4] == old[i : i + 4] for i in range(len(old) - 3))
    assert re.fullmatch("[0-9a-f]{32}", new[2].removeprefix("password="))
    assert re.fullmatch(r"to DE\d\d( \d{4}){4} \d\d now", new[4]) and new[4].replace(" ", "") == new[5].replace(" ", "") != texts[5].replace(" ", "")


def test_small_ranges_are_permuted_without_collisions(spark):
    new = spark.range(17 * 29).select(pseudonyms.permute_number(F.col("id"), (17, 29), "key").alias("n")).collect()
    assert sorted(r.n for r in new) == list(range(17 * 29))


def test_phone_numbers_end_before_the_next_value(spark):
    # Made-up numbers and addresses.
    phones = ["+1 (826) 555-4081", "+49 30 1234567", "+49 171 555 2011", "+33 1 23 45 67 89", "+44 (0)20 7946 0958"]
    others = ["190.137.223.204", "2024", "2024-02-29", "4465 7583 8288 9437", "555-123-4567", "+1 (826) 555-4082"]
    texts = [*phones, *others, *(f"{p} {o}" for p in phones for o in others)]
    new = [r.text for r in sorted(pseudonyms.with_pseudonyms(_docs(spark, texts), "key").collect(), key=lambda r: r.doc_id)]
    alone = dict(zip(texts, new))
    assert all(alone[p] != p for p in phones) and alone["2024"] == "2024"
    assert new[len(phones) + len(others) :] == [f"{alone[p]} {alone[o]}" for p in phones for o in others]


def _plain_scores(model, before, ids):
    """Log probabilities by the definition: the group by attention and the id before, then the member within it."""
    h, (group, member) = model._attend(before)[-1], np.divmod(ids, attention_model.GROUP)
    chosen = lambda logits, at: np.take_along_axis(logits - np.log(np.exp(logits).sum(-1, keepdims=True)), at[..., None], -1)[..., 0]
    groups = h @ model.w["c"] + model.w["cb"] + model.groups[before]
    members = np.einsum("bpw,bpwk->bpk", h, model.w["u"][group]) + model.w["ub"][group] + model.members[before, group]
    return chosen(groups, group) + chosen(members, member)


def test_attention_gradients_and_windows():
    ids = np.random.default_rng(0).integers(0, attention_model.IDS, (2, attention_model.WINDOW))
    pairs = attention_model.pair_counts(ids.ravel(), ids.ravel()).reshape(-1, attention_model.IDS)
    model = attention_model.AttentionModel.fresh(pairs)
    last = slice(attention_model.WINDOW - attention_model.STEP, None)
    score = lambda: _plain_scores(model, ids, ids[:, ::-1])
    assert np.allclose(score()[:, last], model.scorer()(ids, ids[:, ::-1]), atol=1e-4)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    for name, g in model.gradients(ids, ids[:, ::-1]).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        loss = []
        for step in (1e-5, -2e-5):
            model.w[name][at] += step
            loss.append(-score().mean())
        model.w[name][at] += 1e-5
        assert g[at] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-3)
    lengths = np.array([1, 48, 49, 200])
    where, scored, _ = attention_model.windows(lengths)
    assert sorted(where[:, last][scored]) == list(range(lengths.sum()))


def test_languages_and_odd_texts(spark):
    texts = [EN, DE] * 4 + [None, "", "123 !?"]
    docs = _docs(spark, texts, ["en", "de"] * 4 + ["en", None, "de"])
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, language.train(docs)).collect()}
    assert [found[i] for i in (0, 1, 8, 9, 10)] == ["en", "de", "und", "und", "und"]
    untaught = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, untaught).collect()} == {"und"}


def test_raked_weights_fit_every_margin(spark):
    cells = spark.createDataFrame(
        [("a", "en", "x", 90.0), ("a", "de", "y", 10.0), ("b", "en", "y", 30.0), ("b", "de", "x", 5.0)], "source string, lang string, topic string, tokens double"
    )
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"x": 0.5, "y": 0.5}}
    targets = {m: spark.createDataFrame(list(s.items()), f"{m} string, share double") for m, s in shares.items()}
    rows = mixing.rake(cells, targets, rounds=20).collect()
    for margin, wanted in shares.items():
        for value, share in wanted.items():
            assert sum(r.weight for r in rows if r[margin] == value) == pytest.approx(share, abs=0.01)
    # The expected sample fits too, though "b" and "de" have too few tokens for half of all to be kept.
    kept = [(r, r.tokens * r.probability) for r in mixing.keep_probabilities(mixing.rake(cells, targets, rounds=20)).collect()]
    assert all(r.probability <= 1 for r, _ in kept)
    for margin, wanted in shares.items():
        for value, share in wanted.items():
            assert sum(n for r, n in kept if r[margin] == value) / sum(n for _, n in kept) == pytest.approx(share, rel=0.02)
    docs = _docs(spark, [EN, None, "", EN, DE])
    assert mixing.sample_to_targets(docs).columns == docs.columns
    assert mixing.sample_to_targets(docs.limit(0)).collect() == []
