"""Cell conversions: known values for both modes, and their laws on random numbers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger.functions import cells

D = Decimal

MONEY = [
    # literal, rounded, truncated in binary floating point
    ("1.5", D("1.50"), D("1.50")),
    ("0.29", D("0.29"), D("0.28")),
    ("1.15", D("1.15"), D("1.14")),
    ("19.99", D("19.99"), D("19.98")),
    ("-19.99", D("-19.99"), D("-19.98")),
    ("12.349", D("12.35"), D("12.34")),
    ("-0.005", D("-0.01"), D("0.00")),
    ("99999999.99", D("99999999.99"), D("99999999.99")),
    ("99999999.995", None, D("99999999.99")),
    ("100000000", None, None),
]


def test_money_modes(spark):
    df = spark.createDataFrame([(float(t), t) for t, _, _ in MONEY], "num double, text string")
    got = df.select(
        cells.to_money(F.col("num"), F.col("text"), "round").alias("r"),
        cells.to_money(F.col("num"), F.col("text"), "truncate").alias("t"),
    ).collect()
    assert [(r.r, r.t) for r in got] == [(r, t) for _, r, t in MONEY]


SERIALS = [
    # serial, 1904 system, calendar day, legacy formula
    (61.0, False, dt.date(1900, 3, 1), dt.date(1900, 3, 1)),
    (25569.0, False, dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
    (45292.0, False, dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
    (45292.49, False, dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
    (45292.5, False, dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
    (0.0, True, dt.date(1904, 1, 1), dt.date(1899, 12, 30)),
]


def test_serial_dates(spark):
    df = spark.createDataFrame([(t, f) for t, f, _, _ in SERIALS], "t double, f boolean")
    got = df.select(
        cells.serial_to_date(F.col("t"), F.col("f")).alias("c"),
        cells.serial_to_date(F.col("t"), F.col("f"), day="nearest").alias("n"),
    ).collect()
    assert [(r.c, r.n) for r in got] == [(c, n) for _, _, c, n in SERIALS]


def test_durations(spark):
    df = spark.createDataFrame([(0.25,), (1.5,), (-2.5,)], "d double")
    got = df.select(
        cells.serial_to_duration_ms(F.col("d")).alias("ms"),
        cells.serial_to_duration_ms(F.col("d"), unit="ms").alias("as_ms"),
    ).collect()
    assert [(r.ms, r.as_ms) for r in got] == [(21_600_000, 0), (129_600_000, 2), (-216_000_000, -3)]


def test_unknown_modes_fail():
    with pytest.raises(ValueError):
        cells.to_money(F.lit(1.0), F.lit("1"), "floor")
    with pytest.raises(ValueError):
        cells.serial_to_date(F.lit(1.0), day="noon")
    with pytest.raises(ValueError):
        cells.serial_to_duration_ms(F.lit(1.0), unit="hours")


def test_cell_values_only_fill_their_kind(spark):
    rows = [
        ("int", -22.0, "-22"),
        ("float", 1048.27, "1048.27"),
        ("string", None, "  padded "),
        ("bool", 0.0, "0"),
        ("datetime", 44218.0, "44218"),
        ("duration", 3.228, "3.228"),
        ("other", None, "#N/A"),
    ]
    df = spark.createDataFrame([(r,) for r in rows], "c struct<kind:string,num:double,text:string>")
    values = cells.cell_values(F.col("c"), False)
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in values.items()]).collect()]
    assert got == [
        (-22, None, None, D("-22.00"), None, None),
        (None, None, None, D("1048.27"), None, None),
        (None, None, "  padded ", None, None, None),
        (None, False, None, None, None, None),
        (None, None, None, None, dt.date(2021, 1, 22), None),
        (None, None, None, None, None, 278_899_200),
        (None, None, None, None, None, None),
    ]


cents = st.integers(min_value=-9_999_999_999, max_value=9_999_999_999)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cents, min_size=1, max_size=50))
def test_money_laws(spark, values):
    data = [(c / 100, str(D(c) / 100)) for c in values]
    df = spark.createDataFrame(data, "num double, text string")
    got = df.select(
        "num",
        cells.to_money(F.col("num"), F.col("text"), "round").alias("r"),
        cells.to_money(F.col("num"), F.col("text"), "truncate").alias("t"),
    ).collect()
    for (num, text), row in zip(data, got):
        assert row.r == D(text)
        assert row.t is None or abs(row.t) <= abs(D(repr(num)))


def test_duration_as_interval(spark):
    df = spark.createDataFrame([(1.5,), (0.25,)], "d double")
    got = df.select(
        cells.serial_to_interval(F.col("d")).alias("i"), cells.serial_to_interval(F.col("d"), "ms").alias("m")
    ).collect()
    assert [(r.i, r.m) for r in got] == [
        (dt.timedelta(days=1, hours=12), dt.timedelta(milliseconds=2)),
        (dt.timedelta(hours=6), dt.timedelta(0)),
    ]
