"""Typical transaction sizes of any period from small daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.periods import ALL_GRAINS, DEFAULT_ANCHOR, Grain, period_start
from sparkledger.schema import DEFAULT_COLUMNS, LedgerColumns

# A quantile sketch of this width is off by less than 0.4 % in rank, and takes up to about 25 kB however many sizes it covers.
SKETCH_WIDTH = 1024


def daily_sizes(ledger: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """For each account, currency and day the number of amounts and a quantile sketch of their sizes in cents.

    Rows without an amount don't count; zeros and transfers do.
    """
    columns.require(ledger, "date", "account", "currency", "amount")
    cents = (F.abs(F.col(columns.amount)) * 100).cast("long")
    sketch = F.call_function("kll_sketch_agg_bigint", cents, F.lit(SKETCH_WIDTH))
    known = ledger.filter(F.col(columns.amount).isNotNull())
    return known.groupBy(columns.account, columns.currency, columns.date).agg(F.count("*").alias("transactions"), sketch.alias("sizes"))


def _quantile(sketch: Column, share: float) -> Column:
    return (F.call_function("kll_sketch_get_quantile_bigint", sketch, F.lit(share)) / 100).cast("decimal(10,2)")


def period_sizes(
    daily: DataFrame, grains: Iterable[Grain | str] = ALL_GRAINS, columns: LedgerColumns = DEFAULT_COLUMNS, anchor: dt.date = DEFAULT_ANCHOR
) -> DataFrame:
    """Number of transactions, median size and 90th percentile per account, currency and period.

    ``daily`` is a stored :func:`daily_sizes` table; the ledger isn't read again.
    """
    starts = [
        F.struct(F.lit(g.value).alias("grain"), period_start(F.col(columns.date), g, anchor).alias("start")) for g in map(Grain.parse, grains)
    ]
    by_period = daily.select(columns.account, columns.currency, "transactions", "sizes", F.inline(F.array(*starts)))
    merged = by_period.groupBy("grain", columns.account, columns.currency, F.col("start").alias(columns.date)).agg(
        F.sum("transactions").alias("transactions"), F.call_function("kll_merge_agg_bigint", "sizes", F.lit(SKETCH_WIDTH)).alias("sizes")
    )
    return merged.withColumns({"median": _quantile(F.col("sizes"), 0.5), "p90": _quantile(F.col("sizes"), 0.9)}).drop("sizes")
