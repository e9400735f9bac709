"""Account reports over a ledger DataFrame.

* :func:`summarize`: total, mean, largest and smallest amount per account and
  currency over the whole ledger.
* :func:`net`: the net flow (plain sum of signed amounts) per account,
  currency and period, optionally without transfer rows.
* :func:`net_all_grains`: several period nets from one scan of the ledger.
* :func:`period_totals` and :func:`period_summary`: the period grouping with
  other keys or with the full set of statistics.
* :func:`net_group_anchored`: fixed-length windows anchored on each group's
  first transaction.

All reports group by exact text (no trimming or case folding) and keep every
row, repeats included.  Money stays exact: sums are ``decimal(20,2)``; a mean
is the exact sum over the count, rounded to the cent with halves away from
zero.  Each report is one scan, a partial (map-side) hash aggregate and one
shuffle, so a dominant account is reduced on the map side before it moves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sparkledger.functions.periods import ALL_GRAINS, DEFAULT_ANCHOR, Grain, days_window_start, period_start
from sparkledger.schema import DEFAULT_COLUMNS, MONEY_SUM_TYPE_NAME, MONEY_TYPE_NAME, TRANSFER_CATEGORY, LedgerColumns


def mean_to_cent(total: Column, count: Column) -> Column:
    """``total / count`` rounded to the cent, halves away from zero; null for no values.

    The quotient keeps 20 decimal places before the single rounding step, so
    the result is the exactly rounded mean (``avg`` would round twice).
    """
    return F.try_divide(total, count).cast(MONEY_TYPE_NAME)


def _stats(amount: str, out_amount: str) -> list[Column]:
    a = F.col(amount)
    return [
        F.sum(a).alias(out_amount),
        mean_to_cent(F.sum(a), F.count(a)).alias("Mean"),
        F.max(a).alias("Max"),
        F.min(a).alias("Min"),
    ]


def _without_category(df: DataFrame, columns: LedgerColumns, ignore_category: str | None) -> DataFrame:
    """Drop rows whose category is exactly ``ignore_category``; null categories stay."""
    if ignore_category is None:
        return df
    return df.filter(~F.col(columns.category).eqNullSafe(F.lit(ignore_category)))


def summarize(df: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per account and currency: ``amount`` (exact sum), Mean, Max, Min."""
    columns.require(df, "account", "currency", "amount")
    return df.groupBy(columns.account, columns.currency).agg(*_stats(columns.amount, columns.amount))


def summarize_float32(df: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """:func:`summarize` with Mean, Max and Min computed on 32-bit floats.

    Each amount first becomes its nearest 32-bit float, as legacy reports
    did; the sum stays exact.  Max and Min are the float
    extremes rounded to the cent (131072.01 reads as 131072.015625 and gives
    131072.02); a float of 100,000,000 or more in size gives null.  Mean is
    the double-precision mean of the floats, rounded likewise.
    """
    columns.require(df, "account", "currency", "amount")
    a = F.col(columns.amount)
    f = a.cast("float")
    return df.groupBy(columns.account, columns.currency).agg(
        F.sum(a).alias(columns.amount),
        F.avg(f).try_cast(MONEY_TYPE_NAME).alias("Mean"),
        F.max(f).try_cast(MONEY_TYPE_NAME).alias("Max"),
        F.min(f).try_cast(MONEY_TYPE_NAME).alias("Min"),
    )


def float32_cents(x: Column) -> Column:
    """A 32-bit float as money the way a float-to-decimal cast in float arithmetic does it.

    The float is multiplied by 100 in 32-bit arithmetic and truncated toward
    zero; a result beyond ten digits of cents is null.
    """
    cents = (x.cast("float") * F.lit(100.0).cast("float")).try_cast("long")
    fits = F.abs(cents) <= F.lit(9_999_999_999)
    return F.when(fits, (cents.cast("decimal(12,0)") / F.lit(100)).cast(MONEY_TYPE_NAME))


def summarize_float32_truncating(df: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The float32 summary with the legacy float-to-money cast.

    Amounts become 32-bit floats; Max and Min are the float extremes and
    Mean is the double-precision mean of the floats rounded to a 32-bit
    float.  Each is then multiplied by 100 in 32-bit arithmetic and truncated
    to cents (:func:`float32_cents`), so 19.99 and 131072.01 come out as the
    32-bit pipeline gives them rather than rounded to the nearest cent.
    """
    columns.require(df, "account", "currency", "amount")
    a = F.col(columns.amount)
    f = a.cast("float")
    return df.groupBy(columns.account, columns.currency).agg(
        F.sum(a).alias(columns.amount),
        float32_cents(F.avg(f.cast("double")).cast("float")).alias("Mean"),
        float32_cents(F.max(f)).alias("Max"),
        float32_cents(F.min(f)).alias("Min"),
    )


def group_by_period(
    df: DataFrame,
    keys: Sequence[str],
    grain: Grain | str,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> GroupedData:
    """Group by ``keys`` plus the period start, which keeps the date column's name."""
    columns.require(df, "date")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"ledger is missing column(s) {missing}")
    bucket = period_start(F.col(columns.date), grain, anchor).alias(columns.date)
    return df.groupBy(*[F.col(k) for k in keys], bucket)


def period_totals(
    df: DataFrame,
    keys: Sequence[str],
    grain: Grain | str,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Exact sum of the amount per ``keys`` and period."""
    columns.require(df, "amount")
    return group_by_period(df, keys, grain, columns, anchor).agg(F.sum(columns.amount).alias(columns.amount))


def net(
    df: DataFrame,
    grain: Grain | str = Grain.MONTHLY,
    *,
    ignore_category: str | None = None,
    ordered: bool = False,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Net flow per account, currency and period.

    Every row counts unless ``ignore_category`` is given, in which case rows
    whose category equals it exactly are left out first (a null category
    stays).  With ``ordered`` the rows come sorted by currency, account and
    period start, comparing text by its UTF-8 bytes.
    """
    columns.require(df, "date", "account", "currency", "amount")
    if ignore_category is not None:
        columns.require(df, "category")
    out = period_totals(
        _without_category(df, columns, ignore_category),
        [columns.account, columns.currency],
        grain,
        columns,
        anchor,
    )
    if ordered:
        out = out.orderBy(columns.currency, columns.account, columns.date)
    return out


def period_summary(
    df: DataFrame,
    grain: Grain | str = Grain.MONTHLY,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Total, Mean, Max and Min per account, currency and period."""
    columns.require(df, "date", "account", "currency", "amount")
    return group_by_period(df, [columns.account, columns.currency], grain, columns, anchor).agg(
        *_stats(columns.amount, columns.amount)
    )


def net_all_grains(
    df: DataFrame,
    grains: Iterable[Grain | str] = ALL_GRAINS,
    *,
    ignore_category: str | None = None,
    with_and_without: bool = False,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """Several period nets in one table, tagged by a ``grain`` column.

    The ledger is scanned once and first reduced to daily totals per account
    and currency (a map-side partial aggregate absorbs any dominant account);
    each daily total is then paired with its bucket for every grain, moved to
    its group and summed there.  With
    ``with_and_without`` every grain appears twice, tagged by a boolean
    ``excluded`` column: once with all rows and once without the rows of
    ``ignore_category``.
    """
    grains = [Grain.parse(g) for g in grains]
    columns.require(df, "date", "account", "currency", "amount")
    if with_and_without and ignore_category is None:
        raise ValueError("with_and_without needs ignore_category")
    if ignore_category is not None:
        columns.require(df, "category")
    base = df if with_and_without else _without_category(df, columns, ignore_category)
    is_ignored = (
        F.col(columns.category).eqNullSafe(F.lit(ignore_category)) if with_and_without else F.lit(False)
    )
    # First reduce the ledger to one row per account, currency, day (and
    # transfer flag): the bucket of every grain is a function of the day, so
    # the per-grain sums can be taken from these daily totals, and the fan-out
    # to several grains happens on a table bounded by accounts times days.
    daily = base.groupBy(
        F.col(columns.account), F.col(columns.currency), F.col(columns.date), is_ignored.alias("_ignored")
    ).agg(F.sum(columns.amount).alias(columns.amount))
    variants = [(g, ex) for ex in ((False, True) if with_and_without else (False,)) for g in grains]
    tagged = F.array(
        *[
            F.struct(
                F.lit(g.value).alias("grain"),
                F.lit(ex).alias("excluded"),
                period_start(F.col(columns.date), g, anchor).alias("start"),
            )
            for g, ex in variants
        ]
    )
    tagged = F.filter(tagged, lambda v: ~(v["excluded"] & F.col("_ignored")))
    exploded = daily.select(
        F.col(columns.account),
        F.col(columns.currency),
        F.col(columns.amount),
        F.inline(tagged),
    )
    keys = [*(["grain", "excluded"] if with_and_without else ["grain"]), columns.account, columns.currency]
    # Most accounts have few transactions a week, so summing before the move
    # would hold nearly every total once per grain in memory and save little.
    # A group has one row per day at most, so none outgrows a task.
    moved = exploded.repartition(*keys, "start")
    return moved.groupBy(*keys, F.col("start").alias(columns.date)).agg(F.sum(columns.amount).cast(MONEY_SUM_TYPE_NAME).alias(columns.amount))


def net_group_anchored(
    df: DataFrame,
    days: int = 14,
    columns: LedgerColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Net per account and currency in ``days``-long windows from each group's first date.

    The ledger is first reduced to one row per account, currency and day
    (partial aggregation absorbs any dominant account), so the per-group
    window that finds the first date sees at most one row per calendar day.
    """
    columns.require(df, "date", "account", "currency", "amount")
    acc, cur, date, amount = columns.account, columns.currency, columns.date, columns.amount
    daily = df.groupBy(acc, cur, date).agg(F.sum(amount).alias(amount))
    first = F.min(date).over(Window.partitionBy(acc, cur))
    anchored = daily.withColumn("_anchor", first).withColumn(
        date, days_window_start(F.col(date), days, F.col("_anchor"))
    )
    return anchored.groupBy(acc, cur, date).agg(F.sum(amount).cast(MONEY_SUM_TYPE_NAME).alias(amount))


def balances(period_net: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Add ``Balance`` to a period net: the sum of an account and currency's nets up to each period.

    The running sum goes over one row per period, never over transactions.
    """
    so_far = Window.partitionBy(columns.account, columns.currency).orderBy(columns.date)
    total = F.sum(F.coalesce(F.col(columns.amount), F.lit(0).cast("decimal(20,2)"))).over(so_far)
    return period_net.withColumn("Balance", total.cast("decimal(20,2)"))


def unmatched_transfers(
    ledger: DataFrame, category: str = TRANSFER_CATEGORY, columns: LedgerColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Days, currencies and sizes for which transfers out and in differ in number, with both counts."""
    amount = F.col(columns.amount)
    legs = ledger.filter((F.col(columns.category) == category) & (amount != 0))
    size = F.abs(amount).cast("decimal(10,2)").alias(columns.amount)
    counted = legs.groupBy(columns.date, columns.currency, size).agg(
        F.count_if(amount < 0).alias("out_legs"), F.count_if(amount > 0).alias("in_legs")
    )
    return counted.filter("out_legs != in_legs")
