"""Each report job equals its SQL statement run by DuckDB over the same table."""

from __future__ import annotations

import pytest

from sparkledger.plans import reports as plans
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (plans.ledger_summary, plans.LEDGER_SUMMARY_SQL),
    (plans.summary_custom_columns, plans.SUMMARY_CUSTOM_COLUMNS_SQL),
    (plans.net_monthly, plans.NET_MONTHLY_SQL),
    (plans.net_weekly, plans.NET_WEEKLY_SQL),
    (plans.net_biweekly, plans.NET_BIWEEKLY_SQL),
    (plans.net_quarterly, plans.NET_QUARTERLY_SQL),
    (plans.net_calendar_quarter, plans.NET_CALENDAR_QUARTER_SQL),
    (plans.net_excluding_transfers, plans.NET_EXCLUDING_TRANSFERS_SQL),
    (plans.net_weekly_excluding_transfers, plans.NET_WEEKLY_EXCLUDING_TRANSFERS_SQL),
    (plans.net_biweekly_excluding_transfers, plans.NET_BIWEEKLY_EXCLUDING_TRANSFERS_SQL),
    (plans.net_quarterly_excluding_transfers, plans.NET_QUARTERLY_EXCLUDING_TRANSFERS_SQL),
    (plans.net_calendar_quarter_excluding_transfers, plans.NET_CALENDAR_QUARTER_EXCLUDING_TRANSFERS_SQL),
    (plans.net_ordered, plans.NET_MONTHLY_SQL),
    (plans.net_all_grains, plans.NET_ALL_GRAINS_SQL),
    (plans.net_by_category_monthly, plans.NET_BY_CATEGORY_MONTHLY_SQL),
    (plans.period_summary_monthly, plans.PERIOD_SUMMARY_MONTHLY_SQL),
    (plans.net_biweekly_anchored, plans.NET_BIWEEKLY_ANCHORED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, job, sql, folder):
    path = data_dir.replace("sf0.01", folder)
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(path), sql))


def test_ordered_report_is_sorted_by_bytes(spark, data_dir):
    rows = plans.net_ordered(spark, data_dir).collect()
    keys = [(r["Wang"].encode(), r["Akaun"].encode(), r["Tarikh"]) for r in rows]
    assert keys == sorted(keys)
    assert len(set(keys)) == len(keys)
