"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Token counts are added up for each combination of source, language and topic.
Iterative proportional fitting then rakes these weights to one margin after
the other until all three fit.  As no document can be kept more than once, they
are fitted again as probabilities of at most 1, and a document is kept with
the probability its combination needs.  The draw is a hash of the document, so a repeated run
keeps the same ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkledger.llm.tables import stored

MARGINS = ("source", "lang", "topic")
ROUNDS = 6
# Shares are raised to this power and scaled back to 1: below 1, rare values gain and common ones lose.
TEMPER = 0.7
# Part of all tokens that a sample aims at, and how far a value's share may be from its target, relative to it.
SAMPLE_SHARE, MAX_MISS = 0.5, 0.01
FIT_ROUNDS = 2000
# Word stems in English, German, French and Spanish that tell a text's topic.
TOPIC_STEMS = {
    "law": ("licen", "copyright", "gesetz"),
    "software": ("token", "function", "http"),
    "science": ("theor", "experiment"),
    "business": ("market", "finan"),
}


def _times(text: Column, part: str) -> Column:
    """How often ``part`` occurs."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part.encode())


def topic_of(text: Column, stems: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The topic most of whose stems occur in the text, the first in alphabetical order on a tie; ``other`` without any."""

    def best(t: Column) -> Column:
        scores = [
            F.struct((-sum(t.contains(s).cast("int") for s in words)).alias("n"), F.lit(topic).alias("topic"))
            for topic, words in sorted((stems or TOPIC_STEMS).items())
        ]
        top = F.array_min(F.array(*scores))
        return F.when(top["n"] < 0, top["topic"]).otherwise(F.lit("other"))

    return F.transform(F.array(F.lower(F.coalesce(text, F.lit("")))), best)[0]


def token_count(text: Column) -> Column:
    """White-space characters plus one: the length of a text in words, near enough to weigh it."""
    return F.coalesce(_times(text, " ") + _times(text, "\n") + 1, F.lit(0.0))


def with_margins(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc`` beside its three margin values; null values form a group of their own."""
    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        *(F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ("source", "lang")),
        topic_of(F.col("text")).alias("topic"),
    )


def tempered_target(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """Target shares (``margin``, ``share``) that lie between today's shares and equal ones."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("t"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("t").alias("all")))).select(margin, (F.col("t") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Weights for ``cells`` (margin columns, ``tokens``) whose sums fit ``targets`` (margin, ``share``).

    Every round scales the weights to one margin after the other.  A value
    without a target gets no weight.  Each round's table is written, so a lost
    executor costs at most one round.
    """
    cells = cells.withColumn("weight", F.col("tokens"))
    for margin, target in targets.items():
        cells = cells.join(target.withColumnRenamed("share", f"{margin}_share"), margin, "left")
    cells = stored(cells.fillna(0.0, [f"{m}_share" for m in targets]), "mix-weights")
    for _ in range(rounds):
        for margin in targets:
            sums = cells.groupBy(margin).agg(F.sum("weight").alias("sum"))
            scaled = F.when(F.col("sum") > 0, F.col("weight") * F.col(f"{margin}_share") / F.col("sum")).otherwise(0.0)
            cells = cells.join(sums, margin).withColumn("weight", scaled).drop("sum")
        cells = stored(cells, "mix-weights")
    return cells


def bounded_fit(tokens: np.ndarray, ratio: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], size: float) -> tuple[np.ndarray, float]:
    """Probabilities of at most 1 whose expected sample of ``size`` tokens fits the margins, and the largest relative miss.

    ``margins`` has each cell's value as a number and the values' shares.
    Every round scales the ratios of tokens to keep, cut at 1 for the sums
    only, so that cells below 1 make up for those that are kept whole.
    """
    ratio, miss = ratio * size, np.inf
    for _ in range(FIT_ROUNDS):
        before = miss
        for value, share in margins:
            kept = np.bincount(value, np.minimum(ratio, 1) * tokens, len(share))
            ratio = np.minimum(ratio * (share * size / np.maximum(kept, 1e-300))[value], 1e12)
        kept = np.minimum(ratio, 1) * tokens
        total = max(kept.sum(), 1e-300)
        miss = max(np.abs(np.bincount(v, kept, len(s)) / total / np.maximum(s, 1e-300) - 1)[s > 0].max(initial=0) for v, s in margins)
        if miss < MAX_MISS / 10 or abs(before - miss) < 1e-9:
            break
    return np.minimum(ratio, 1), miss


def keep_probabilities(cells: DataFrame, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Add ``probability``, at most 1: the expected sample fits the target shares that :func:`rake` joined to ``cells``.

    The sample has ``sample_share`` of all tokens, or as many as the targets
    allow if a value has too few tokens for its share.  Targets that
    contradict each other are met as nearly as a small sample can.  Cells are
    combinations of categories, a bounded table, and are fitted in one place.
    """
    table = cells.toPandas()
    tokens = table["tokens"].to_numpy(float)
    ratio = np.where(tokens > 0, table["weight"] / np.where(tokens > 0, tokens, 1), 0.0)
    margins = []
    for name in (c.removesuffix("_share") for c in table.columns if c.endswith("_share")):
        value, names = pd.factorize(table[name])
        share = np.zeros(len(names))
        share[value] = table[f"{name}_share"]
        share[np.bincount(value, ratio * tokens, len(names)) <= 0] = 0
        margins.append((value, share / max(share.sum(), 1e-300)))
    most = sample_share * tokens.sum()
    if most > 0 and ratio.any():
        for value, share in margins:
            own = np.bincount(value, tokens * (ratio > 0), len(share))
            most = min(most, (own[share > 0] / share[share > 0]).min(initial=most))
        allowed = max(MAX_MISS, 1.01 * bounded_fit(tokens, ratio, margins, most * 1e-3)[1])
        low, high = 1e-3, 1.0
        if bounded_fit(tokens, ratio, margins, most)[1] <= allowed:
            low = high
        while high - low > 0.01:
            middle = (low + high) / 2
            low, high = (middle, high) if bounded_fit(tokens, ratio, margins, most * middle)[1] <= allowed else (low, middle)
        ratio = bounded_fit(tokens, ratio, margins, most * low)[0]
    schema = StructType([*cells.schema.fields, StructField("probability", DoubleType())])
    return cells.sparkSession.createDataFrame(table.assign(probability=ratio), schema)


def sample_to_targets(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, sample_share: float = SAMPLE_SHARE, seed: int = 7
) -> DataFrame:
    """Documents sampled so that their tokens reach the target shares of source, language and topic.

    Returns the kept rows of ``docs`` with all their columns.  ``targets`` has
    a table (value, ``share``) for each margin; without it, shares are
    tempered.  Null sources and languages are values of their own; null and
    empty texts weigh nothing or one token and are drawn like others of their
    kind.  Repeated rows are drawn alike; an empty table stays empty.
    """
    marked = with_margins(docs)
    cells = marked.groupBy(*MARGINS).agg(F.sum(token_count(F.col("doc.text"))).alias("tokens"))
    cells = stored(cells, "mix-cells")
    fitted = rake(cells, targets or {m: tempered_target(cells, m) for m in MARGINS})
    chances = stored(keep_probabilities(fitted, sample_share).select(*MARGINS, "probability"), "mix-chances")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.doc_id")), F.lit(1 << 30)) / float(1 << 30)
    return marked.join(chances, list(MARGINS)).filter(draw < F.col("probability")).select("doc.*")
