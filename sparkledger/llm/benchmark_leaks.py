"""Find benchmark items inside training documents, reworded ones included.

Documents are cut into passages, whose TF-IDF vectors span a latent space: a
randomised singular value decomposition, its products summed up by Spark,
gives the directions.  Windows of every document and of the items are then
compared in that space by cosine.  Near ones are candidates, and so is every
stretch of text with as many of an item's rarest words as a leak must hold,
whatever its cosine and however short the item.

A candidate is a leak if its longest common subsequence of words with the item
covers three quarters of it, or three fifths while the item's answer is there
too.  The words found must also carry half of the item's weight, rare words
weighing more, so that "what is the capital" is not found in "what is the".
The same rule holds for items of every length; of one to three words it leaves
only those that are there whole.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm import hashing
from sparkledger.llm.hashing import MIX, span_hashes
from sparkledger.llm.tables import stored
from sparkledger.session import ship_to_workers

TERM_BITS, RANK = 15, 72
# The term that fills up a text's last run.
BLANK = 1 << TERM_BITS
# Characters of texts that are worked on at once.
GROUP_CHARS = 1 << 17
PASSAGE, WINDOW, STEP = 32, 20, 10
MIN_COSINE = 0.5
SAME_WORDING, REWORDED = 0.75, 0.6
# A shorter answer turns up by chance.
ANSWER_WORDS = 3
# Share of an item's weight that the words found must carry.
WEIGHT = 0.5
# The words of a shorter item must stand close together.
SHORT_ITEM = 8
# Characters of items that are searched for in one pass over the documents.
ITEM_CHARS = 20_000_000
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def hashed_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts in order, and where each text's words begin and the last one's end.

    Case and punctuation don't count.
    """
    raws = [f" {text or ''} ".lower().encode("utf-8", "surrogatepass") for text in texts]
    raw = np.frombuffer(b"".join(raws).translate(_LETTERS), np.uint8)
    edges = np.flatnonzero(np.diff((raw != 32).view(np.int8))) + 1
    first = np.searchsorted(edges[::2], np.cumsum([0, *map(len, raws)]))
    return span_hashes(raw, edges[::2], edges[1::2]), first


def word_hashes(text: str | None) -> np.ndarray:
    return hashed_words([text])[0]


def _groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in order, as many at once as have some hundred thousand characters; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        length = len(text or "")
        if group and size + length > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += length
    if group:
        yield group


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.uint16)


def _sums(vectors: np.ndarray, terms: np.ndarray, size: int) -> np.ndarray:
    """The summed vectors of each run of ``size`` terms, a few thousand terms at a time, which stay in the processor's cache."""
    out = np.empty((len(terms) // size, vectors.shape[1]), vectors.dtype)
    part = 4096 // size
    for k in range(0, len(out), part):
        found = vectors.take(terms[k * size : (k + part) * size], axis=0)
        found.reshape(-1, size, vectors.shape[1]).sum(axis=1, dtype=vectors.dtype, out=out[k : k + part])
    return out


def _filled_up(terms: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms with blanks after each text, so that it has whole runs of ``size``, and each text's number of runs."""
    length = np.diff(first)
    runs = -(-length // size)
    out = np.full(runs.sum() * size, BLANK, np.uint16)
    out[_spread((np.cumsum(runs) - runs) * size, length)] = terms
    return out, runs


def _spread(first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each pair, ``times`` numbers that count up from ``first``."""
    return np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)


class _Sketch:
    """``A'A`` times a random matrix of 1 and -1, for passages with term counts A, and how often each term occurs.

    Sums over a passage fit into 8 bits, those over a few passages into 16.
    """

    WORDS, TOGETHER = 1 << 18, 8

    def __init__(self, random: np.ndarray):
        # The last row stands for the blanks that fill up a text's last passage.
        self.random = np.concatenate([random, np.zeros((1, random.shape[1]), np.int8)])
        self.total, self.count = np.zeros(random.shape, np.float32), np.zeros(len(random), int)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, hashes: np.ndarray, first: np.ndarray) -> None:
        terms, _ = _filled_up(_terms(hashes), first, PASSAGE)
        for start in range(0, len(terms), self.WORDS):
            self.waiting.append(terms[start : start + self.WORDS])
            self.size += len(self.waiting[-1])
            if self.size >= self.WORDS:
                self.flush()

    def flush(self) -> None:
        terms = np.concatenate([*self.waiting, np.zeros(0, np.uint16)])
        self.waiting, self.size = [], 0
        count = np.bincount(terms, minlength=len(self.random))[:-1]
        used = np.flatnonzero(count)
        if not len(used):
            return
        seen = np.concatenate([_sums(self.random, terms, PASSAGE), self.random[-1:]]).astype(np.int16)
        # Each term's passages, filled up to whole groups by the empty last one, are summed group by group.
        groups = -(-count // self.TOGETHER)
        first_group, first = np.cumsum(groups) - groups, np.cumsum(count) - count
        order = np.argsort(terms, kind="stable")[: count.sum()]
        own = terms[order]
        passages = np.full(groups.sum() * self.TOGETHER, len(seen) - 1)
        passages[(first_group * self.TOGETHER - first)[own] + np.arange(len(own))] = order // PASSAGE
        self.total[used] += np.add.reduceat(_sums(seen, passages, self.TOGETHER), first_group[used], axis=0, dtype=np.float32)
        self.count += count


def latent_directions(docs: DataFrame, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """A vector of at most ``rank`` numbers for each term and the blank, its inverse document frequency included, and that frequency alone.

    With A the passages' term counts times the terms' weights, one pass over
    all documents gives ``A'A`` times a random matrix; the weights can be
    applied afterwards, as they only scale rows.  From this sketch the
    leading right singular vectors follow without a further pass.
    """
    ship_to_workers(hashing, sys.modules[__name__])
    random = np.random.default_rng(2).choice(np.array([-1, 1], np.int8), (1 << TERM_BITS, rank))
    names = [f"s{k}" for k in range(rank)]

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sketch(random)
        for batch in batches:
            for texts in _groups(batch["text"]):
                sums.add(*hashed_words(texts))
        sums.flush()
        used = np.flatnonzero(sums.count)
        yield pd.DataFrame(sums.total[used], columns=names).assign(term=used, n=sums.count[used].astype(float))

    parts = docs.select("text").mapInPandas(sketch, ", ".join(f"{s} float" for s in names) + ", term long, n double")
    sums = parts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n", *names))).toPandas()
    if sums.empty:
        return np.zeros((BLANK + 1, 1), np.float32), np.ones(1 << TERM_BITS)
    term, count = sums["term"].to_numpy(), sums["n"].to_numpy()
    weight = np.log(1 + max(count.sum() / PASSAGE, 1) / count)
    sketched = weight[:, None] * sums[names].to_numpy()
    core = (random[term] / weight[:, None]).T @ sketched
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-6
    directions, spread, _ = np.linalg.svd(sketched @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    # Divided by the singular values, common words no longer drown the others; the first direction is what all texts share.
    directions = directions[:, 1:] / np.maximum(spread[1:], spread[0] * 1e-6)
    result = np.zeros((BLANK + 1, directions.shape[1]), np.float32)
    result[term] = weight[:, None] * directions
    rarity = np.full(1 << TERM_BITS, np.inf)
    rarity[term] = weight
    return result, rarity


def _windows(directions: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of windows of ``WINDOW`` words that start every ``STEP`` words of each text and reach its end, with text and place in it."""
    terms, runs = _filled_up(_terms(hashes), first, STEP)
    steps = _sums(directions, terms, STEP)
    text, place = np.repeat(np.arange(len(runs)), runs), _spread(np.zeros(len(runs), int), runs)
    begins = np.flatnonzero((place < runs[text] - 1) | (runs[text] == 1))
    sums = steps[begins]
    more = runs[text[begins]] > 1
    sums[more] += steps[begins[more] + 1]
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), text[begins], place[begins] * STEP


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        if hit := row & places.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def least_words(n: np.ndarray) -> np.ndarray:
    """Words that a leak must share with an item of ``n`` words."""
    return np.ceil(np.where(n > ANSWER_WORDS, REWORDED, SAME_WORDING) * n - 1e-9).astype(int)


@dataclass
class Anchors:
    """Words of which every leak of an item holds some.

    A leak has at least ``least`` of an item's n words, so at least t of its
    n - ``least`` + t rarest ones, for any t.  ``needed`` is that t and
    ``reach`` the number of words a leak may spread over, for each item of
    ``length`` words.
    """

    words: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    needed: np.ndarray
    reach: np.ndarray
    length: np.ndarray
    maybe: np.ndarray

    @staticmethod
    def of(words: list[np.ndarray], rarity: np.ndarray) -> Anchors:
        n = np.array([len(w) for w in words], int)
        least = least_words(n)
        needed = (least + 2) // 3
        pairs = set()
        for i, w in enumerate(words):
            rarest = np.argsort(-rarity[_terms(w)], kind="stable")[: n[i] - least[i] + needed[i]]
            pairs.update((x, i) for x in w[rarest].tolist())
        ordered = sorted(pairs)
        found, first = np.unique(np.array([x for x, _ in ordered], np.uint64), return_index=True)
        maybe = np.zeros(1 << 20, bool)
        maybe[found >> np.uint64(44)] = True
        reach = np.where(n < SHORT_ITEM, n + n // 4, 2 * n)
        return Anchors(found, np.append(first, len(ordered)), np.array([i for _, i in ordered], int), needed, reach, n, maybe)

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Texts, items, begins and ends of stretches that together cover every place where a leak can be."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        if not len(at) or not len(self.words):
            return np.zeros((4, 0), int)
        k = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[k] == hashes[at]
        at, k = at[same], k[same]
        times = self.first[k + 1] - self.first[k]
        item, place = np.divmod(np.sort(self.owner[_spread(self.first[k], times)] * len(hashes) + np.repeat(at, times)), len(hashes))
        start = np.arange(len(item))
        last = start + self.needed[item] - 1
        start, last = start[last < len(item)], last[last < len(item)]
        close = (item[last] == item[start]) & (place[last] - place[start] < self.reach[item[start]])
        item, begin, end = item[start[close]], place[start[close]], place[last[close]]
        text = np.searchsorted(first, begin, "right") - 1
        inside = end < first[text + 1]
        text, item, begin, end = text[inside], item[inside], begin[inside], end[inside]
        step = np.maximum(self.reach[item] // 8, 1)
        least = np.maximum(end - self.reach[item] + 1, 0) // step
        times = begin // step - least + 1
        places = np.repeat(text * len(self.length) + item, times) * len(hashes) + _spread(least, times)
        owner, grid = np.divmod(np.unique(places), len(hashes))
        text, item = np.divmod(owner, len(self.length))
        step = np.maximum(self.reach[item] // 8, 1)
        end = np.minimum(grid * step + self.reach[item] + step - 1, first[text + 1])
        return np.stack([text, item, np.maximum(grid * step, first[text]), end])


@dataclass
class Items:
    """The benchmark, ready to search: its words, answers, and window vectors with the item each belongs to."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vectors: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    has_word: np.ndarray
    weights: list[np.ndarray]
    anchors: Anchors

    def knows(self, item: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether the words are the items' (of others, one in 32 is taken for one)."""
        return self.has_word.take(_slots(item, hashes, len(self.has_word)))


def _slots(item: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Places for words of items, from the words' lower 32 bits, in a table whose size is a power of two."""
    slots = hashes.astype(np.uint32)
    slots ^= (item.astype(np.uint64) * MIX >> np.uint64(32)).astype(np.uint32)
    slots *= np.uint32(0x9E3779B1)
    slots >>= np.uint32(33 - size.bit_length())
    return slots


def prepared_items(benchmark: DataFrame, directions: np.ndarray, rarity: np.ndarray) -> Items:
    """Items with words, from ``item_id``, ``text`` and, if there is one, ``answer``; without an answer the last sentence serves as one."""
    rows = [r for r in benchmark.collect() if r.item_id is not None and len(word_hashes(r.text))]
    rows.sort(key=lambda r: (r.item_id, r.text))
    words = [word_hashes(r.text) for r in rows]
    last = lambda text: ([s for s in re.split(r"[.!?\n]+", text) if len(word_hashes(s))] or [""])[-1]
    answers = [word_hashes(r.answer if "answer" in r and r.answer else last(r.text)) for r in rows]
    table, owner, offset = _windows(directions, *hashed_words(r.text for r in rows))
    # A word that no document has weighs as much as the rarest one.
    known = np.minimum(rarity, max(rarity[np.isfinite(rarity)], default=1.0))
    weights = [known[_terms(w)] for w in words]
    # A table of hashed pairs of item and word, at most one thirty-second full.
    size = 1 << (32 * sum(map(len, words)) + 1024).bit_length()
    items = Items([r.item_id for r in rows], words, answers, table, owner, offset, np.zeros(size, bool), weights, Anchors.of(words, rarity))
    for i, w in enumerate(words):
        items.has_word[_slots(np.full(len(w), i), w, size)] = True
    return items


def _near_regions(windows: tuple, hashes: np.ndarray, first: np.ndarray, items: Items, min_cosine: float) -> np.ndarray:
    """Texts, items, begins and ends of the parts of texts around windows that are near an item's."""
    vectors, text, place = windows
    most = int(items.offset.max())
    span, found = len(hashes) + most + 1, [np.zeros(0, int)]
    for start in range(0, len(vectors), 4096):
        near = vectors[start : start + 4096] @ items.vectors.T
        at, k = np.divmod(np.flatnonzero(near >= min_cosine), near.shape[1])
        begin, owner, inside = first[text[start + at]] + place[start + at], items.owner[k], text[start + at]
        # Three fifths of the window's words must be the item's, in whatever order.
        words = hashes[np.minimum(begin[:, None] + np.arange(WINDOW), first[inside + 1][:, None] - 1)]
        half = items.knows(owner[:, None], words).view(np.uint8).sum(axis=1, dtype=np.uint8) >= 0.6 * WINDOW
        found.append(((inside * len(items.ids) + owner) * span + begin - items.offset[k] + most)[half])
    # Windows in step with each other lead to the same part of the text.
    owner, begin = np.divmod(np.unique(np.concatenate(found)), span)
    text, item = np.divmod(owner, len(items.ids))
    begin -= most + WINDOW
    end = begin + items.anchors.length[item] + 2 * WINDOW + STEP
    return np.stack([text, item, np.maximum(begin, first[text]), np.minimum(end, first[text + 1])])


def leaks_in(texts: list[str | None], items: Items, directions: np.ndarray, min_cosine: float = MIN_COSINE) -> list[tuple]:
    """For each leak the text's number, ``item_id``, share of the item's words in common order, whether its answer is there, cosine, and whether the latent search led there."""
    hashes, first = hashed_words(texts)
    if not len(hashes) or not items.ids:
        return []
    windows = _windows(directions, hashes, first)
    near = _near_regions(windows, hashes, first, items, min_cosine)
    text, item, begin, end = regions = np.concatenate([near, items.anchors.stretches(hashes, first)], axis=1)
    # A region with too few of the item's words, in whatever order, can't be a leak.
    size = end - begin
    known = items.knows(np.repeat(item, size), hashes[_spread(begin, size)])
    upto = np.append(0, np.cumsum(known))
    cuts = np.cumsum(size) - size
    enough = upto[cuts + size] - upto[cuts] >= least_words(items.anchors.length[item])
    best: dict[tuple[int, int], tuple] = {}
    for k in np.flatnonzero(enough).tolist():
        t, i, a, b = regions[:, k].tolist()
        so_far = best.get((t, i), (0,))[0]
        if so_far == 1:
            continue
        words, weights, answer = items.words[i], items.weights[i], items.answers[i]
        region = hashes[a:b][known[cuts[k] : cuts[k] + b - a]]
        # Nor can one that repeats a few of them.
        present = np.fromiter(map(set(region.tolist()).__contains__, words.tolist()), bool)
        if present.sum() < REWORDED * len(words) or weights[present].sum() < WEIGHT * weights.sum():
            continue
        share = common_words(words, region) / len(words)
        if share < REWORDED or share <= so_far:
            continue
        answered = len(answer) >= ANSWER_WORDS and common_words(answer, hashes[a:b]) >= SAME_WORDING * len(answer)
        if share >= SAME_WORDING or answered:
            here = (windows[1] == t) & (first[t] + windows[2] < b) & (first[t] + windows[2] + WINDOW > a)
            cosine = float((windows[0][here] @ items.vectors[items.owner == i].T).max())
            latent = k < near.shape[1] or (t, i) in best and best[t, i][3]
            best[t, i] = (share, answered, cosine, latent)
    return [(t, items.ids[i], *found) for (t, i), found in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``share``, ``answered``, ``cosine`` and ``latent`` for each item found in a document.

    ``latent`` tells whether the latent search led to the place; the others
    were found by their rarest words.  Null, blank and empty texts and items
    leak nothing; repeated documents repeat their leaks; other columns are
    left out.  A large benchmark is searched for in blocks, so that each task
    holds a bounded part of it.
    """
    directions, rarity = latent_directions(docs)
    columns = ["item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])]
    benchmark = benchmark.select(*columns).distinct()
    blocks = 1 + (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    schema = "doc_id long, item_id long, share double, answered boolean, cosine double, latent boolean"
    found = None
    for block in range(blocks):
        items = prepared_items(benchmark.filter(F.pmod(F.xxhash64(*columns), F.lit(blocks)) == block), directions, rarity)
        part = docs.select("doc_id", "text").mapInPandas(_search(items, directions), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _search(items: Items, directions: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, ids = [], iter(batch["doc_id"])
            for texts in _groups(batch["text"]):
                own = list(islice(ids, len(texts)))
                found += [(own[t], *leak) for t, *leak in leaks_in(texts, items, directions)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "share", "answered", "cosine", "latent"])

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found.

    Items of one or two words turn up in any text, so they cost no document
    its place; ``find_leaks`` lists them.
    """
    long_enough = benchmark.filter(F.size(F.split(F.trim("text"), r"\s+")) >= ANSWER_WORDS)
    leaking = stored(find_leaks(docs, long_enough).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
