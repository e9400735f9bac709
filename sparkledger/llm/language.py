"""Tell a text's language by error-correcting output codes.

Every known language has a codeword of bits.  For each bit a binary
classifier over hashed character trigrams says how likely it is 1; the
language whose codeword is nearest, each bit's loss weighted by how reliable
its classifier was in training, is the answer.  A wrong bit or two can't turn
the answer as long as the codewords lie far enough apart.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.session import ship_to_workers

BUCKET_BITS = 16
# Most documents of one language to learn from; the ones with the smallest hashes are taken.
TRAIN_LIMIT = 4_000
UNKNOWN = "und"
# A text whose best and second-best losses differ by less than this share is flagged as ambiguous.
AMBIGUOUS_GAP = 0.1
CHUNK = 1 << 20

# ASCII bytes that aren't letters count as spaces, letters as lower case; other bytes belong to letters.
_FOLD = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
_FOLD[128:] = np.arange(128, 256)


def trigram_ids(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's byte trigrams, in pieces of bounded size; runs of spaces count nothing."""
    raw = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(len(raw) - 2, 1), CHUNK):
        b = _FOLD[raw[start : start + CHUNK + 2]]
        grams = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        grams = grams[(b[1:-1] != 32)]
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages; no column is constant and no two split the languages alike.

    Up to seven languages use every possible split.  More use random splits
    from a fixed seed, eight for each doubling of the languages.
    """
    if n <= 7:
        splits = np.arange(1, max(2 ** (n - 1), 2))
        return np.array([[1 if k == 0 else 1 - 2 * (s >> (k - 1) & 1) for s in splits] for k in range(n)], np.float32)
    rng, columns = np.random.default_rng(5), {}
    while len(columns) < 8 * int(np.ceil(np.log2(n))):
        c = rng.permutation(np.resize([-1.0, 1.0], n)).astype(np.float32)
        columns[tuple(c * c[0])] = c * c[0]
    return np.stack(list(columns.values()), axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """For each bit the mean log odds that it is 1."""
        total, n = np.zeros(self.code.shape[1], np.float64), 0
        for ids in trigram_ids(text):
            total += self.weights[ids].sum(axis=0, dtype=np.float64)
            n += len(ids)
        return total / max(n, 1)

    def losses(self, text: str) -> np.ndarray:
        """The weighted logistic loss of each language's codeword."""
        return np.logaddexp(0, -8 * self.code * self.margins(text)) @ self.bit_weights

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language is nearly as close."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        loss = self.losses(text)
        order = np.argsort(loss, kind="stable")
        best, second = loss[order[0]], loss[order[1]] if len(order) > 1 else np.inf
        share = np.exp(-(loss - best))
        return self.languages[order[0]], float(1 / share.sum()), bool(second - best < AMBIGUOUS_GAP * second)


def _training_sample(labelled: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` documents of each language; all of a language that has fewer."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, limit / n)))) if counts else None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.filter(draw < share[F.col("lang")]) if counts else labelled


def train(labelled: DataFrame, limit: int = TRAIN_LIMIT) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a null text or language teach nothing.

    Executors add up trigram counts by language, so the driver gets one
    vector for each language and task.  Without any labelled row the model
    knows no language and predicts ``und``.
    """
    ship_to_workers(sys.modules[__name__])
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = sums.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for ids in trigram_ids(text):
                    own += np.bincount(ids, minlength=len(own))
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    sampled = _training_sample(known, limit).select("text", "lang")
    rows = sampled.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[np.searchsorted(languages, found["lang"].to_numpy(str)) if languages else [], found["bucket"]] = found["n"]
    return _fitted(languages, counts)


def _fitted(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """A binary multinomial classifier for each bit, every language weighing the same."""
    code = codewords(len(languages)) if languages else np.zeros((0, 1), np.float32)
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    weights = np.zeros((1 << BUCKET_BITS, code.shape[1]), np.float32)
    reliable = np.ones(code.shape[1])
    for bit in range(code.shape[1]):
        one, zero = shares[code[:, bit] > 0], shares[code[:, bit] < 0]
        if len(one) and len(zero):
            weights[:, bit] = np.log(one.mean(axis=0)) - np.log(zero.mean(axis=0))
            # How far the bit's mean margin is from 0, for the language nearest to it.
            reliable[bit] = max(np.min(code[:, bit] * (shares @ weights[:, bit])), 1e-3)
    return LanguageModel(languages, code, weights, reliable / reliable.mean())


def language_of(model: LanguageModel) -> Callable[[str], Column]:
    """A function from a text column to a struct ``lang_pred``, ``score``, ``ambiguous``."""
    ship_to_workers(sys.modules[__name__])

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [model.predict(t) if model.languages else (UNKNOWN, 0.0, False) for t in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])

    return predicted


def held_out(doc_id: Column, fold: int, of: int) -> Column:
    """Whether a document belongs to the part that models don't learn from: the checksum of its id as text decides."""
    return F.crc32(doc_id.cast("string")) % of == fold


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every row of ``docs``.

    Whole texts are read.  A text that is null or has no letter is ``und``
    with score 0; repeated rows get equal answers; other columns are left out.
    """
    return docs.select("doc_id", language_of(model)("text").alias("p")).select("doc_id", "p.*")
