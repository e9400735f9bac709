"""One spelling for each label, and categories for transactions that lack one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.schema import DEFAULT_COLUMNS, LedgerColumns
from sparkledger.sources.storage import save_table

# Weight of words that a category has not been seen with.
SMOOTHING = 0.1


def replaced_spellings(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``label``, ``spelling``, ``main`` and ``n_rows`` of every text that a more common spelling replaces.

    Spellings belong together if they are equal without white space and in
    lower case.  The one with most rows is the main one, the first by bytes on a tie.
    """
    each = F.inline(F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).alias("spelling")) for c in labels)))
    counts = df.select(each).filter("spelling is not null").groupBy("label", "spelling").agg(F.count("*").alias("n_rows"))
    bare = F.lower(F.regexp_replace("spelling", r"\p{IsWhite_Space}+", "")).alias("bare")
    counts = save_table(counts.select("*", bare), "label-spellings")
    main = counts.groupBy("label", "bare").agg(F.min(F.struct(-F.col("n_rows"), "spelling"))["spelling"].alias("main"))
    return counts.join(main, ["label", "bare"]).filter("spelling != main").select("label", "spelling", "main", "n_rows")


def with_main_spellings(df: DataFrame, replaced: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``df`` with each of its ``labels`` in the main spelling; ``replaced`` is a saved :func:`replaced_spellings` table."""
    out = df
    for name in labels:
        mine = replaced.filter(F.col("label") == name).select(F.col("spelling").alias(name), F.col("main").alias("_main"))
        out = out.join(mine, name, "left").withColumn(name, F.coalesce("_main", name)).drop("_main")
    return out.select(df.columns)


def words_of(text: Column) -> Column:
    """The different words of a text in lower case, numbers left out."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def suggest_categories(known: DataFrame, wanted: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """``wanted`` with ``suggested``, the category whose transactions in ``known`` have the most similar details.

    Every word of the details speaks for the categories it has been used with
    (naive Bayes).  Details without a known word get the most common category.
    Each different text is judged once, however many rows it has.
    """
    details, category = columns.details, columns.category
    seen = known.filter(F.col(category).isNotNull()).groupBy(details, category).agg(F.count("*").alias("n"))
    seen = save_table(seen.withColumn("words", words_of(F.col(details))), "category-texts")
    sizes = seen.groupBy(category).agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.greatest(F.size("words"), F.lit(0))).alias("uses"))
    sizes = save_table(sizes, "category-sizes")
    by_word = seen.select(category, "n", F.explode("words").alias("word")).groupBy("word", category).agg(F.sum("n").alias("n"))
    votes = by_word.groupBy("word").agg(F.collect_list(F.struct(category, F.log1p(F.col("n") / SMOOTHING).alias("vote"))).alias("votes"))
    texts = wanted.select(details).distinct().withColumn("words", words_of(F.col(details)))
    found = texts.select(details, F.size("words").alias("length"), F.explode("words").alias("word")).join(save_table(votes, "word-votes"), "word")
    scores = found.select(details, "length", F.inline("votes")).groupBy(details, "length", category).agg(F.sum("vote").alias("vote"))
    score = F.col("vote") + F.log("rows") - F.col("length") * F.log(F.col("uses") + 1)
    best = scores.join(sizes, category).groupBy(details).agg(F.max(F.struct(score.alias("score"), category))[category].alias("suggested"))
    common = sizes.agg(F.max(F.struct("rows", category))[category]).first()[0]
    return wanted.join(save_table(best, "suggested-categories"), details, "left").select(
        *wanted.columns, F.coalesce("suggested", F.lit(common)).alias("suggested")
    )
