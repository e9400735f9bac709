"""Reports on a small hand-made ledger with known answers, and laws on random ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger.functions.periods import ALL_GRAINS, Grain, period_start
from sparkledger.operators import reports
from sparkledger.schema import LEDGER_SCHEMA, LedgerColumns

D = Decimal

# A small made-up ledger: a duplicate row, both legs of a transfer, two
# currencies in one account, a leap day and an amount a 32-bit float cannot hold.
SMALL = [
    (dt.date(2024, 1, 1), "salary", "Gaji", "Bank", "MYR", D("3000.00")),
    (dt.date(2024, 1, 7), "lunch", "Makan", "Tunai", "MYR", D("-19.99")),
    (dt.date(2024, 1, 7), "lunch", "Makan", "Tunai", "MYR", D("-19.99")),
    (dt.date(2024, 1, 8), "withdrawal", "Pertukaran", "Bank", "MYR", D("-200.00")),
    (dt.date(2024, 1, 8), "withdrawal", "Pertukaran", "Tunai", "MYR", D("200.00")),
    (dt.date(2024, 2, 29), "rent", "Sewa", "Bank", "MYR", D("-850.50")),
    (dt.date(2024, 4, 30), "fee", "Yuran", "Bank", "MYR", D("-0.29")),
    (dt.date(2024, 5, 1), "sale", "Jualan", "Bank", "USD", D("131072.01")),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, LEDGER_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_summary(small):
    assert rows(reports.summarize(small)) == [
        ("Bank", "MYR", D("1949.21"), D("487.30"), D("3000.00"), D("-850.50")),
        ("Bank", "USD", D("131072.01"), D("131072.01"), D("131072.01"), D("131072.01")),
        ("Tunai", "MYR", D("160.02"), D("53.34"), D("200.00"), D("-19.99")),
    ]


def test_summary_float32(small):
    got = {r[:2]: r for r in rows(reports.summarize_float32(small))}
    assert got[("Bank", "USD")][2:] == (D("131072.01"), D("131072.02"), D("131072.02"), D("131072.02"))
    assert got[("Tunai", "MYR")][3:] == (D("53.34"), D("200.00"), D("-19.99"))


def test_summary_float32_truncating(small):
    got = {r[:2]: r for r in rows(reports.summarize_float32_truncating(small))}
    # 131072.01 is 131072.015625 as a float; times 100 in float arithmetic
    # rounds to 13107202, so it truncates to 131072.02.
    assert got[("Bank", "USD")][3:] == (D("131072.02"), D("131072.02"), D("131072.02"))


def test_monthly_net(small):
    assert rows(reports.net(small, Grain.MONTHLY)) == [
        ("Bank", "MYR", dt.date(2024, 1, 1), D("2800.00")),
        ("Bank", "MYR", dt.date(2024, 2, 1), D("-850.50")),
        ("Bank", "MYR", dt.date(2024, 4, 1), D("-0.29")),
        ("Bank", "USD", dt.date(2024, 5, 1), D("131072.01")),
        ("Tunai", "MYR", dt.date(2024, 1, 1), D("160.02")),
    ]


def test_four_month_net_without_transfers(small):
    assert rows(reports.net(small, Grain.QUARTERLY, ignore_category="Pertukaran")) == [
        ("Bank", "MYR", dt.date(2024, 1, 1), D("2149.21")),
        ("Bank", "USD", dt.date(2024, 5, 1), D("131072.01")),
        ("Tunai", "MYR", dt.date(2024, 1, 1), D("-39.98")),
    ]


def test_null_category_is_kept_and_case_matters(spark):
    data = [
        (dt.date(2024, 1, 1), "a", None, "A", "MYR", D("1.00")),
        (dt.date(2024, 1, 1), "b", "pertukaran", "A", "MYR", D("2.00")),
        (dt.date(2024, 1, 1), "c", "Pertukaran ", "A", "MYR", D("4.00")),
        (dt.date(2024, 1, 1), "d", "Pertukaran", "A", "MYR", D("8.00")),
        (dt.date(2024, 1, 2), "e", "x", "A", " MYR", None),
    ]
    df = spark.createDataFrame(data, LEDGER_SCHEMA)
    assert rows(reports.net(df, Grain.MONTHLY, ignore_category="Pertukaran")) == [
        ("A", " MYR", dt.date(2024, 1, 1), None),
        ("A", "MYR", dt.date(2024, 1, 1), D("7.00")),
    ]
    summary = rows(reports.summarize(df))
    assert summary[0] == ("A", " MYR", None, None, None, None)


# Bucket starts per grain for edge dates.
EDGES = [
    ("1969-12-31", "1969-12-29", "1969-12-22", "1969-12-01", "1969-09-01", "1969-10-01"),
    ("2023-12-31", "2023-12-25", "2023-12-25", "2023-12-01", "2023-09-01", "2023-10-01"),
    ("2024-01-01", "2024-01-01", "2023-12-25", "2024-01-01", "2024-01-01", "2024-01-01"),
    ("2024-01-07", "2024-01-01", "2023-12-25", "2024-01-01", "2024-01-01", "2024-01-01"),
    ("2024-01-08", "2024-01-08", "2024-01-08", "2024-01-01", "2024-01-01", "2024-01-01"),
    ("2024-02-29", "2024-02-26", "2024-02-19", "2024-02-01", "2024-01-01", "2024-01-01"),
    ("2024-04-30", "2024-04-29", "2024-04-29", "2024-04-01", "2024-01-01", "2024-04-01"),
    ("2024-05-01", "2024-04-29", "2024-04-29", "2024-05-01", "2024-05-01", "2024-04-01"),
    ("2024-09-01", "2024-08-26", "2024-08-19", "2024-09-01", "2024-09-01", "2024-07-01"),
    ("1900-03-01", "1900-02-26", "1900-02-19", "1900-03-01", "1900-01-01", "1900-01-01"),
]


def test_bucket_edges(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(e[0]),) for e in EDGES], "d date")
    got = df.select("d", *[period_start(F.col("d"), g).alias(g.value) for g in ALL_GRAINS]).collect()
    as_text = sorted(tuple(str(v) for v in r) for r in got)
    assert as_text == sorted(EDGES)


def test_anchored_fortnights(spark):
    df = spark.createDataFrame(
        [(dt.date.fromisoformat(d),) for d in ("2024-01-07", "2024-01-14", "2024-01-15", "2024-01-28", "1969-12-31")],
        "d date",
    )
    got = df.select(period_start(F.col("d"), "biweekly", dt.date(2024, 1, 15)).alias("s")).collect()
    assert [str(r.s) for r in got] == ["2024-01-01", "2024-01-01", "2024-01-15", "2024-01-15", "1969-12-29"]


def test_group_anchored_fortnights(spark):
    data = [
        (dt.date(2024, 1, 3), "a", "x", "A", "MYR", D("1.00")),
        (dt.date(2024, 1, 16), "a", "x", "A", "MYR", D("2.00")),
        (dt.date(2024, 1, 17), "a", "x", "A", "MYR", D("4.00")),
        (dt.date(2024, 1, 10), "a", "x", "B", "MYR", D("8.00")),
    ]
    got = rows(reports.net_group_anchored(spark.createDataFrame(data, LEDGER_SCHEMA)))
    assert got == [
        ("A", "MYR", dt.date(2024, 1, 3), D("3.00")),
        ("A", "MYR", dt.date(2024, 1, 17), D("4.00")),
        ("B", "MYR", dt.date(2024, 1, 10), D("8.00")),
    ]


def test_missing_role_column_fails_before_work(small):
    with pytest.raises(ValueError):
        reports.summarize(small.drop("Jumlah"))
    with pytest.raises(ValueError):
        reports.net(small.drop("Kategori"), ignore_category="Pertukaran")
    cols = LedgerColumns(amount="amount")
    with pytest.raises(ValueError):
        reports.summarize(small, cols)


def test_unknown_grain(small):
    with pytest.raises(ValueError):
        reports.net(small, "yearly")


def test_all_grains_with_and_without(small):
    both = reports.net_all_grains(small, ignore_category="Pertukaran", with_and_without=True)
    monthly_kept = rows(both.filter("grain = 'monthly' AND NOT excluded").drop("grain", "excluded"))
    assert monthly_kept == rows(reports.net(small, Grain.MONTHLY))
    q_excl = rows(both.filter("grain = 'quarterly' AND excluded").drop("grain", "excluded"))
    assert q_excl == rows(reports.net(small, Grain.QUARTERLY, ignore_category="Pertukaran"))


# -- laws on random ledgers ----------------------------------------------------

amounts = st.one_of(
    st.none(),
    st.decimals(min_value=D("-99999999.99"), max_value=D("99999999.99"), places=2, allow_nan=False),
)
entries = st.lists(
    st.tuples(
        st.dates(min_value=dt.date(1899, 1, 1), max_value=dt.date(2100, 12, 31)),
        st.sampled_from(["Tunai", "tunai", "Bank", " Bank"]),
        st.sampled_from(["MYR", "USD", " MYR"]),
        st.sampled_from([None, "Pertukaran", "Gaji"]),
        amounts,
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries)
def test_nets_add_up_to_summary_and_mean_between_extremes(spark, data):
    df = spark.createDataFrame(
        [(d, "x", c, a, w, m) for d, a, w, c, m in data], LEDGER_SCHEMA
    ).repartition(3)
    summary = {(r[0], r[1]): r for r in reports.summarize(df).collect()}
    for r in summary.values():
        if r.Mean is not None:
            assert r.Min <= r.Mean <= r.Max
    all_grains = reports.net_all_grains(df).groupBy("grain", "Akaun", "Wang").agg(F.sum("Jumlah").alias("t"))
    for r in all_grains.collect():
        assert r.t == summary[(r.Akaun, r.Wang)].Jumlah
    starts = df.select(*[period_start(F.col("Tarikh"), g).alias(g.value) for g in ALL_GRAINS])
    for g in ALL_GRAINS:
        again = starts.select(F.col(g.value), period_start(F.col(g.value), g).alias("s"))
        assert again.filter(F.col("s") != F.col(g.value)).count() == 0
    assert rows(reports.net(df.coalesce(1), "weekly")) == rows(reports.net(df.repartition(5), "weekly"))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 1, 1)), min_size=1, max_size=50))
def test_bucket_contains_its_dates(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    starts = df.select("d", *[period_start(F.col("d"), g).alias(g.value) for g in ALL_GRAINS]).collect()
    months = {"monthly": 1, "quarterly": 4, "calendar_quarter": 3}
    for r in starts:
        d = r.d
        for g in ("weekly", "biweekly"):
            start = r[g]
            assert start.weekday() == 0 and 0 <= (d - start).days < (7 if g == "weekly" else 14)
        for g, n in months.items():
            start = r[g]
            assert start.day == 1 and (start.month - 1) % n == 0 and start <= d
            gap = (d.year - start.year) * 12 + d.month - start.month
            assert 0 <= gap < n
