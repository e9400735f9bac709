"""Score documents with a word-frequency baseline and a trained attention model.

The baseline counts every word of the training documents with Spark.  The
words met most often go to every task; the others are looked up by a join.
Texts are encoded once.  The model's subwords, and how often each follows each other one,
are counted over all training documents.  Attention starts from a bounded number of
windows and then learns from every training text, in many tasks whose weights are
averaged.  Every whole text gets its log probability.

Texts are cut into words and encoded a few megabytes at a time, as arrays, and
each different word of such a part is looked up and spelt once.
"""

from __future__ import annotations

import base64
import math
import os
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm import attention_model as am
from sparkledger.llm.tables import stored
from sparkledger.session import ship_to_workers

# A piece never goes beyond its word, so that a word is spelt alike everywhere.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+| ?[^\S ]+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Words sent to every task, and counts that a task holds at a time.
COMMON_WORDS, HELD_WORDS = 100_000, 400_000
# Windows that attention starts from, and windows that a learning task mixes at a time.
FIRST_WINDOWS, LEARNER_WINDOWS = 20_000, 20_000
# Tasks that add up what the learning tasks found.
ADDERS = 8
# Ids whose pairs are counted at once.
COUNTED_IDS = 1 << 20
# Bytes of text that are cut into words at once; a longer text is taken alone.
PART_BYTES = 4 << 20
# Bytes as words have them: A to Z in lower case, and a space for any ASCII white space.
_SIGNS = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5)), np.uint8)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in a row, each text's end as an empty one, and how many each text has.

    Words are runs of bytes other than ASCII white space, with A to Z in lower case; a null text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    signs = _SIGNS[np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = signs != ord(" ")
    # A word begins, or has ended, where a text does or white space is on one side only.
    edge = np.ones(len(signs) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    edge = np.flatnonzero(edge)
    begins = edge[:-1][inside[edge[:-1]]]
    lengths = np.diff(edge)[inside[edge[:-1]]]
    upto = np.searchsorted(begins, bounds[1:])
    ends = np.cumsum(np.insert(lengths, upto, 0), dtype=np.int32)
    words = [None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(signs[inside])]
    return pa.Array.from_buffers(pa.binary(), len(ends), words), np.diff(upto, prepend=0) + 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with about :data:`PART_BYTES` of ``text`` at a time."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(size // PART_BYTES)) + 1), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def subword_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array | list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """A function from words to the subword ids of all of them, and how many each word has."""
    import tiktoken

    encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    length[list(ranks.values())] = [*map(len, ranks)]

    def encode(words: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = pa.concat_arrays([pa.array([b""], pa.binary()), words if isinstance(words, pa.Array) else pa.array(words, pa.binary())])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), b" ")[0].as_py()
        ids = encoding.encode_to_numpy(joined.decode("utf-8", "replace"), disallowed_special=()).astype(np.int64)
        ends = np.cumsum(pc.binary_length(words[1:]).to_numpy() + 1, dtype=np.int64)
        return ids, np.diff(np.searchsorted(np.cumsum(length[ids]), ends, side="right"), prepend=0)

    return encode


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all of ``texts``; each text also counts one end, the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def add_up() -> list[pa.RecordBatch]:
            sums = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
            held.clear()
            return pa.table({"word": sums["word"], "n": sums["n_sum"]}).combine_chunks().to_batches()

        for part in _parts(batches):
            held.append(pa.table(words_of(part["text"])[0].value_counts().flatten(), ["word", "n"]))
            if sum(map(len, held)) > HELD_WORDS:
                yield from add_up()
        if held:
            yield from add_up()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_subwords(counts: DataFrame, ranks: dict[bytes, int]) -> dict[int, int]:
    """The model's id for each subword met most often in the words of ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, found = subword_encoder(ranks), np.zeros(max(ranks.values()) + 1, np.int64)
        for batch in batches:
            batch = batch.filter(pc.greater(pc.binary_length(batch["word"]), 0))
            ids, k = encode(batch["word"])
            np.add.at(found, ids, np.repeat(batch["n"].to_numpy(), k))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["id", "n"])

    sums = counts.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r.id: k for k, r in enumerate(sums.orderBy(F.desc("n"), "id").limit(am.IDS - 2).collect(), start=2)}


def _offsets(lengths: np.ndarray) -> pa.Array:
    """Where parts of these lengths begin, and the end."""
    return pa.array(np.append(0, np.cumsum(lengths)), pa.int32())


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).astype(np.int64) for x in column.to_pylist()]


def count_pairs(encoded: DataFrame) -> np.ndarray:
    """How often each id follows each other one in all of ``encoded`` (``ids``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros((am.IDS + 1) * am.IDS, np.int64), [], 0

        def add() -> None:
            if held:
                total[:] += am.pair_counts(np.concatenate(held), am.preceding(held))

        for batch in batches:
            for ids in _sequences(batch.column(0)):
                held.append(ids)
                size += len(ids)
                if size > COUNTED_IDS:
                    add()
                    held, size = [], 0
        add()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    # One row for each pair of ids at most, whatever the corpus.
    rows = encoded.select("ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((am.IDS + 1) * am.IDS, np.int64)
    counts[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return counts.reshape(am.IDS + 1, am.IDS)


def _sampled_windows(encoded: DataFrame, share: float) -> DataFrame:
    """This share of all windows as ``window`` (the ids before, then the ids) with a random ``pick`` below 1."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picks, found = [], []
            for row, ids in zip(batch.column(0).to_pylist(), _sequences(batch.column(1))):
                rng = np.random.default_rng(row)
                chosen = np.flatnonzero(rng.random(-(-len(ids) // am.STEP)) < share)
                if len(chosen):
                    at = am.windows(np.array([len(ids)]))[0][chosen]
                    both = np.concatenate([am.preceding([ids])[at], ids[at]], axis=1).astype(np.uint16)
                    found += [w.tobytes() for w in both]
                    picks += rng.random(len(at)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(picks, pa.float64()), pa.array(found, pa.binary())], ["pick", "window"])

    return encoded.select("row", "ids").mapInArrow(sample, "pick double, window binary")


def learn_from_all(encoded: DataFrame, start: am.AttentionModel) -> tuple[am.AttentionModel, int]:
    """``start`` after learning from every id of ``encoded`` (``ids``) once, and the number of ids.

    Each task goes on from ``start`` with its own texts; the mean of their weights counts.
    """
    names = sorted(start.w)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, held, size = start, 0, [], 0
        for ids in (ids for batch in batches for ids in _sequences(batch.column(0))):
            held.append(ids)
            size += len(ids)
            if size >= LEARNER_WINDOWS * am.WINDOW:
                model, seen, held, size = am.train_on_all(model, *am.separate_windows(held)), seen + size, [], 0
        if held:
            model, seen = am.train_on_all(model, *am.separate_windows(held)), seen + size
        if seen:
            yield row(seen, seen * np.concatenate([model.w[k].ravel() for k in names]).astype(float))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = 0, 0.0
        for batch in batches:
            for n, weights in zip(*(column.to_pylist() for column in batch.columns)):
                seen, total = seen + n, total + np.frombuffer(weights)
        if seen:
            yield row(seen, total)

    def row(n: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([weights.tobytes()], pa.binary())], ["n", "weights"])

    schema = "n long, weights binary"
    sums = encoded.select("ids").mapInArrow(learn, schema).repartition(ADDERS).mapInArrow(add, schema).collect()
    if not sums:
        return start, 0
    n = sum(r.n for r in sums)
    mean = (sum(np.frombuffer(r.weights) for r in sums) / n).astype(np.float32)
    parts = np.split(mean, np.cumsum([start.w[k].size for k in names])[:-1])
    weights = {k: part.reshape(start.w[k].shape) for k, part in zip(names, parts)}
    return am.AttentionModel(weights, start.groups, start.members), n


def train_model(encoded: DataFrame) -> am.AttentionModel:
    """A model of all texts in ``encoded`` (``row``, ``ids``)."""
    pairs = count_pairs(encoded)
    share = min(1.0, 2 * FIRST_WINDOWS * am.STEP / max(int(pairs.sum()), 1))
    first = _sampled_windows(encoded, share).orderBy("pick", "window").limit(FIRST_WINDOWS).collect()
    both = np.frombuffer(b"".join(r.window for r in first), np.uint16).astype(np.int64).reshape(-1, 2 * am.WINDOW)
    start = am.train(am.AttentionModel.fresh(pairs), both[:, : am.WINDOW], both[:, am.WINDOW :])
    return learn_from_all(encoded, start)[0]


def score_texts(docs: DataFrame, held_out: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``), learning from the rows that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.
    Tokens are a text's words and one end.  A null text is an empty one;
    repeated rows count and score each; other columns are left out.
    ``tokenizer_dir`` holds the subword ranks; ``TOKENIZER_DIR`` names it otherwise.
    """
    ship_to_workers(am, sys.modules[__name__])
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    learned = rows.filter(~F.col("held_out"))
    counts = stored(count_words(learned), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    most = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    common, common_logs = pa.array([bytes(r.word) for r in most], pa.binary()), np.array([*(math.log10(r.n + 1) for r in most), np.nan])
    known = common_subwords(counts, ranks)
    # A rare subword is any of those without an id, all equally likely.
    rare_log = -math.log(max(len(ranks) - len(known), 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, ids_of = subword_encoder(ranks), np.full(max(ranks.values()) + 1, am.RARE, np.uint16)
        ids_of[list(known)] = list(known.values())
        for part in _parts(batches):
            words, n = words_of(part["text"])
            words = words.dictionary_encode()
            at, different = words.indices.to_numpy(), words.dictionary
            text = np.repeat(np.arange(len(n)), n)
            logs = common_logs[pc.fill_null(pc.index_in(different, common), -1).to_numpy()]
            other = np.isnan(logs)[at]
            n_other = np.bincount(text[other], minlength=len(n))
            others = pa.ListArray.from_arrays(_offsets(n_other), different.take(pa.array(at[other])))
            # The ids of each different word, then of all words; the empty word is a text's end.
            end = different.index(b"").as_py()
            spelt, k = subwords(pa.concat_arrays([different[:end], different[end + 1 :]]))
            spelt, k = np.insert(ids_of[spelt], k[:end].sum(), am.END), np.insert(k, end, 1)
            size = k[at]
            first = (np.cumsum(k) - k)[at] - (np.cumsum(size) - size)
            ids = spelt[np.repeat(first, size) + np.arange(size.sum())]
            bounds = _offsets(2 * np.bincount(text, size, len(n)).astype(np.int64))
            columns = {
                "doc_id": part["doc_id"].cast(pa.int64()),
                "held_out": part["held_out"],
                "n_tokens": pa.array(n),
                "n_common": pa.array(n - n_other),
                "common_log": pa.array(np.bincount(text, np.nan_to_num(logs)[at], len(n))),
                "others": others,
                "ids": pa.Array.from_buffers(pa.binary(), len(n), [None, bounds.buffers()[1], pa.py_buffer(ids)]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, held_out boolean, n_tokens long, n_common long, common_log double, others array<binary>, ids binary"
    encoded = stored(rows.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    scorer = train_model(encoded.filter(~F.col("held_out"))).scorer()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = _sequences(part["ids"])
                rare = np.array([np.count_nonzero(s == am.RARE) for s in ids])
                found = (am.sequence_scores(scorer, ids) + rare * rare_log) / math.log(10)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found)], [*part.schema.names[:-1], "score"])

    kept = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common_log double"
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_common", "common_log", "ids").mapInArrow(score, f"{kept}, score double")
    others = encoded.select("row", F.explode("others").alias("word"))
    looked_up = others.join(counts, "word").groupBy("row").agg(F.count("*").alias("k"), F.sum(F.log10(F.col("n") + 1)).alias("s"))
    return scored.join(stored(looked_up, "rare-words"), "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("k", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("s", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        "score",
    )
