"""Ledger analytics on Spark.

Combine folders of monthly-sheet ledger workbooks into one typed transaction
table, store it as Parquet or CSV, and report on it per account and currency:
totals, means and extremes, and net flows per week, fortnight, month or longer
period.  Every operation is a function over Spark DataFrames and Columns, so
the work is planned by Catalyst and spread over the cluster.
"""

from sparkledger.schema import LedgerColumns, MONTH_SHEETS, LEDGER_SCHEMA
from sparkledger.functions.periods import Grain, period_start
from sparkledger.operators.reports import (
    summarize,
    summarize_float32,
    summarize_float32_truncating,
    net,
    net_all_grains,
    net_group_anchored,
    period_summary,
    period_totals,
    group_by_period,
)

__all__ = [
    "LedgerColumns",
    "MONTH_SHEETS",
    "LEDGER_SCHEMA",
    "Grain",
    "period_start",
    "summarize",
    "summarize_float32",
    "summarize_float32_truncating",
    "net",
    "net_all_grains",
    "net_group_anchored",
    "period_summary",
    "period_totals",
    "group_by_period",
]
