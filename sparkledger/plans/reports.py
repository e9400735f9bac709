"""Report jobs over a ledger table.

Each job takes a Spark session and the folder holding ``ledger_entries.parquet``
and returns the report as a lazy DataFrame.  The SQL constants beside them
state the same reports in plain SQL over a view named ``ledger_entries``;
they serve as independent checks of the DataFrame code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.periods import Grain
from sparkledger.operators import reports
from sparkledger.schema import TRANSFER_CATEGORY, LedgerColumns
from sparkledger.sources.storage import read_ledger


def ledger_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/ledger_entries.parquet"


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, ledger_path(folder))


# Pay-cycle fortnight grid used by the anchored fortnight report.
PAY_CYCLE_ANCHOR = dt.date(2024, 1, 15)


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, mean, largest and smallest amount per account and currency."""
    return reports.summarize(load(spark, folder))


def summary_float32(spark: SparkSession, folder: str) -> DataFrame:
    """The account summary with mean and extremes taken over 32-bit floats."""
    return reports.summarize_float32(load(spark, folder))


def summary_float32_bit_parity(spark: SparkSession, folder: str) -> DataFrame:
    """The float32 summary with the 32-bit multiply-and-truncate cast to money."""
    return reports.summarize_float32_truncating(load(spark, folder))


def account_balances_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each account and currency's balance at the end of every month with transactions, beside the month's net."""
    return reports.balances(reports.net(load(spark, folder), Grain.MONTHLY))


def unmatched_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers whose outgoing and incoming legs differ in number, by day, currency and size."""
    return reports.unmatched_transfers(load(spark, folder))


# Roles bound to the renamed columns of a ledger from another system.
RENAMED_COLUMNS = LedgerColumns(
    date="booked_on",
    details="details",
    category="category",
    account="account",
    currency="currency",
    amount="amount",
)


def summary_custom_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The account summary of a ledger whose columns carry other names."""
    df = load(spark, folder)
    renamed = df.select(
        *[F.col(old).alias(new) for old, new in zip(LedgerColumns().names(), RENAMED_COLUMNS.names())]
    ).drop(RENAMED_COLUMNS.details)
    return reports.summarize(renamed, RENAMED_COLUMNS)


def net_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per account, currency and calendar month, transfers kept."""
    return reports.net(load(spark, folder), Grain.MONTHLY)


def net_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per account, currency and Monday-started week, transfers kept."""
    return reports.net(load(spark, folder), Grain.WEEKLY)


def net_biweekly(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per account, currency and fixed fortnight, transfers kept."""
    return reports.net(load(spark, folder), Grain.BIWEEKLY)


def net_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per account, currency and four-month period, transfers kept."""
    return reports.net(load(spark, folder), Grain.QUARTERLY)


def net_calendar_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per account, currency and calendar quarter, transfers kept."""
    return reports.net(load(spark, folder), Grain.CALENDAR_QUARTER)


def net_excluding_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net flow without transfer rows."""
    return reports.net(load(spark, folder), Grain.MONTHLY, ignore_category=TRANSFER_CATEGORY)


def net_weekly_excluding_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly net flow without transfer rows."""
    return reports.net(load(spark, folder), Grain.WEEKLY, ignore_category=TRANSFER_CATEGORY)


def net_biweekly_excluding_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Fortnightly net flow without transfer rows."""
    return reports.net(load(spark, folder), Grain.BIWEEKLY, ignore_category=TRANSFER_CATEGORY)


def net_quarterly_excluding_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Four-month net flow without transfer rows."""
    return reports.net(load(spark, folder), Grain.QUARTERLY, ignore_category=TRANSFER_CATEGORY)


def net_calendar_quarter_excluding_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-quarter net flow without transfer rows."""
    return reports.net(load(spark, folder), Grain.CALENDAR_QUARTER, ignore_category=TRANSFER_CATEGORY)


def net_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net sorted by currency, account and month for reading."""
    return reports.net(load(spark, folder), Grain.MONTHLY, ordered=True)


def net_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    """All five period nets in one table, tagged by grain."""
    return reports.net_all_grains(load(spark, folder))


def net_by_category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per category and currency across all accounts."""
    return reports.period_totals(load(spark, folder), ["Kategori", "Wang"], Grain.MONTHLY)


def period_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Total, mean, largest and smallest amount per account, currency and month."""
    return reports.period_summary(load(spark, folder), Grain.MONTHLY)


def net_biweekly_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Fortnightly net on a pay-cycle grid through Monday 2024-01-15."""
    return reports.net(load(spark, folder), Grain.BIWEEKLY, anchor=PAY_CYCLE_ANCHOR)


def net_biweekly_group_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Fortnightly net with windows starting on each account's first transaction day."""
    return reports.net_group_anchored(load(spark, folder), 14)


# ---------------------------------------------------------------------------
# The same reports in SQL over a view ``ledger_entries``.

_NET_SQL = """
SELECT Akaun, Wang, {bucket} AS Tarikh, CAST(sum(Jumlah) AS DECIMAL(20,2)) AS Jumlah
FROM ledger_entries
{where}
GROUP BY Akaun, Wang, {bucket}
"""

# Period start expressions in SQL: Monday weeks, fortnights on the grid through
# 1970-01-05, months, four-month periods from January, calendar quarters.
BUCKET_SQL = {
    "weekly": "CAST(date_trunc('week', Tarikh) AS DATE)",
    "biweekly": "CAST(Tarikh - CAST((((Tarikh - DATE '1970-01-05') % 14) + 14) % 14 AS INTEGER) AS DATE)",
    "monthly": "CAST(date_trunc('month', Tarikh) AS DATE)",
    "quarterly": "CAST(make_date(year(Tarikh), ((month(Tarikh) - 1) // 4) * 4 + 1, 1) AS DATE)",
    "calendar_quarter": "CAST(date_trunc('quarter', Tarikh) AS DATE)",
}

_NO_TRANSFERS = "WHERE Kategori IS NULL OR Kategori <> 'Pertukaran'"


def net_sql(grain: str, excluding_transfers: bool = False, bucket: str | None = None) -> str:
    return _NET_SQL.format(
        bucket=bucket or BUCKET_SQL[grain], where=_NO_TRANSFERS if excluding_transfers else ""
    )


NET_MONTHLY_SQL = net_sql("monthly")
NET_WEEKLY_SQL = net_sql("weekly")
NET_BIWEEKLY_SQL = net_sql("biweekly")
NET_QUARTERLY_SQL = net_sql("quarterly")
NET_CALENDAR_QUARTER_SQL = net_sql("calendar_quarter")
NET_EXCLUDING_TRANSFERS_SQL = net_sql("monthly", True)
NET_WEEKLY_EXCLUDING_TRANSFERS_SQL = net_sql("weekly", True)
NET_BIWEEKLY_EXCLUDING_TRANSFERS_SQL = net_sql("biweekly", True)
NET_QUARTERLY_EXCLUDING_TRANSFERS_SQL = net_sql("quarterly", True)
NET_CALENDAR_QUARTER_EXCLUDING_TRANSFERS_SQL = net_sql("calendar_quarter", True)
NET_BIWEEKLY_ANCHORED_SQL = net_sql(
    "biweekly",
    bucket="CAST(Tarikh - CAST((((Tarikh - DATE '2024-01-15') % 14) + 14) % 14 AS INTEGER) AS DATE)",
)

NET_ALL_GRAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, * FROM ({net_sql(g)})" for g in BUCKET_SQL
)

NET_BY_CATEGORY_MONTHLY_SQL = """
SELECT Kategori, Wang, CAST(date_trunc('month', Tarikh) AS DATE) AS Tarikh,
       CAST(sum(Jumlah) AS DECIMAL(20,2)) AS Jumlah
FROM ledger_entries
GROUP BY Kategori, Wang, CAST(date_trunc('month', Tarikh) AS DATE)
"""

# Mean rounded to the cent with halves away from zero, in whole cents so that
# no floating point is involved: sign(s) * floor((2|s| + n) / 2n) cents.
_MEAN_CENTS = (
    "CAST(sign(sum(Jumlah)) * ((2 * abs(CAST(sum(Jumlah) * 100 AS HUGEINT)) + count(Jumlah))"
    " // (2 * count(Jumlah))) AS DECIMAL(20,0)) / 100"
)

LEDGER_SUMMARY_SQL = f"""
SELECT Akaun, Wang,
       CAST(sum(Jumlah) AS DECIMAL(20,2)) AS Jumlah,
       CAST({_MEAN_CENTS} AS DECIMAL(10,2)) AS Mean,
       max(Jumlah) AS Max,
       min(Jumlah) AS Min
FROM ledger_entries
GROUP BY Akaun, Wang
"""

SUMMARY_CUSTOM_COLUMNS_SQL = """
SELECT Akaun AS account, Wang AS currency, Jumlah AS amount, Mean, Max, Min
FROM ({summary})
""".format(summary=LEDGER_SUMMARY_SQL)

PERIOD_SUMMARY_MONTHLY_SQL = f"""
SELECT Akaun, Wang, CAST(date_trunc('month', Tarikh) AS DATE) AS Tarikh,
       CAST(sum(Jumlah) AS DECIMAL(20,2)) AS Jumlah,
       CAST({_MEAN_CENTS} AS DECIMAL(10,2)) AS Mean,
       max(Jumlah) AS Max,
       min(Jumlah) AS Min
FROM ledger_entries
GROUP BY Akaun, Wang, CAST(date_trunc('month', Tarikh) AS DATE)
"""

ACCOUNT_BALANCES_MONTHLY_SQL = f"""
SELECT Akaun, Wang, Tarikh, Jumlah,
       CAST(sum(coalesce(Jumlah, 0)) OVER (PARTITION BY Akaun, Wang ORDER BY Tarikh) AS DECIMAL(20,2)) AS Balance
FROM ({NET_MONTHLY_SQL})
"""
UNMATCHED_TRANSFERS_SQL = """
SELECT Tarikh, Wang, abs(Jumlah) AS Jumlah,
       count(*) FILTER (WHERE Jumlah < 0) AS out_legs, count(*) FILTER (WHERE Jumlah > 0) AS in_legs
FROM ledger_entries
WHERE Kategori = 'Pertukaran' AND Jumlah <> 0
GROUP BY Tarikh, Wang, abs(Jumlah)
HAVING out_legs <> in_legs
"""
