"""Reports without a SQL statement, checked against plain Python over the whole table."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

from sparkledger.plans import reports as plans

CENT = Decimal("0.01")


def _ledger(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/ledger_entries.parquet")


def test_group_anchored_fortnights_by_brute_force(spark, data_dir):
    pdf = _ledger(data_dir)
    first = pdf.groupby(["Akaun", "Wang"])["Tarikh"].min().to_dict()
    sums: dict = collections.defaultdict(list)
    for acc, cur, day, amount in pdf[["Akaun", "Wang", "Tarikh", "Jumlah"]].itertuples(index=False):
        anchor = first[(acc, cur)]
        start = anchor + dt.timedelta(days=14 * ((day - anchor).days // 14))
        sums[(acc, cur, start)].append(amount)
    expected = {
        k: (sum(a for a in v if a is not None) if any(a is not None for a in v) else None) for k, v in sums.items()
    }
    got = {(r.Akaun, r.Wang, r.Tarikh): r.Jumlah for r in plans.net_biweekly_group_anchored(spark, data_dir).collect()}
    assert got == expected


def _to_cent(x: float) -> Decimal | None:
    d = Decimal(x).quantize(CENT, rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(100_000_000) else None


def test_float32_summary_by_brute_force(spark, data_dir):
    pdf = _ledger(data_dir)
    groups: dict = collections.defaultdict(list)
    for acc, cur, amount in pdf[["Akaun", "Wang", "Jumlah"]].itertuples(index=False):
        groups[(acc, cur)].append(amount)
    got = {(r.Akaun, r.Wang): r for r in plans.summary_float32(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        values = [a for a in amounts if a is not None]
        row = got[key]
        if not values:
            assert (row.Jumlah, row.Mean, row.Max, row.Min) == (None, None, None, None)
            continue
        floats = np.array([float(a) for a in values], dtype=np.float32)
        assert row.Jumlah == sum(values)
        assert row.Max == _to_cent(float(floats.max()))
        assert row.Min == _to_cent(float(floats.min()))
        exact_mean = sum(Decimal(float(f)) for f in floats) / len(floats)
        allowed = CENT + abs(exact_mean) * Decimal(2) ** -20
        if row.Mean is None:
            assert abs(exact_mean) >= Decimal(100_000_000) - allowed
        else:
            assert abs(row.Mean - exact_mean) <= allowed
