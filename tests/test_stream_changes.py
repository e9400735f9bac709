"""Nets kept by changes and months that close, batch by batch, with batches repeated and cut short."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sparkledger.schema import LEDGER_NAMES, MONTH_SHEETS
from sparkledger.streaming import months, nets
from tests.workbook_builder import workbook_bytes

FILES = "path string, modificationTime timestamp, length bigint, content binary"
ARRIVALS = "arrived_at timestamp, Tarikh date, Keterangan string, Kategori string, Akaun string, Wang string, Jumlah decimal(10,2)"


def _book(*amounts, day=45292):
    """A workbook made up for the test with one transaction for each amount."""
    sheets = {name: [list(LEDGER_NAMES)] for name in MONTH_SHEETS}
    sheets["Jan"] += [[("date", day), "x", "Gaji", "Bank", "MYR", a] for a in amounts]
    return workbook_bytes(sheets)


def _versions(spark, *files):
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(f"file:/{p}.xlsx", start + dt.timedelta(days=d), len(c), bytearray(c)) for p, d, c in files], FILES)


def _monthly(spark, out):
    return {(r.Akaun, str(r.Tarikh)): r.Jumlah for r in nets.current_nets(spark, out, ["monthly"]).collect()}


def test_nets_follow_each_resave(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    assert _monthly(spark, out) == {}
    first = _versions(spark, ("a", 0, _book(1.0, 2.0)), ("b", 0, _book(5.0, day=45323)), ("b", 1, _book(6.0, day=45323)))
    nets.apply_changes(first, out, 0)
    assert _monthly(spark, out) == {("Bank", "2024-01-01"): Decimal(3), ("Bank", "2024-02-01"): Decimal(6)}

    second = _versions(spark, ("a", 2, _book(1.0, -1.0)), ("b", 2, _book("not an amount")))
    with monkeypatch.context() as m:
        m.setattr(nets, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            nets.apply_changes(second, out, 1)
    for _ in range(2):  # the batch is repeated after the stop, and once more after it was recorded
        nets.apply_changes(second, out, 1)
        assert _monthly(spark, out) == {("Bank", "2024-01-01"): Decimal(0)}
    assert [(r.path, r.reason) for r in nets.rejected_workbooks(spark, out).collect()] == [("file:/b.xlsx", "bad_amount")]

    nets.apply_changes(_versions(spark, ("a", 1, _book(99.0)), ("b", 3, _book(7.0, day=45323))), out, 2)
    assert _monthly(spark, out) == {("Bank", "2024-01-01"): Decimal(0), ("Bank", "2024-02-01"): Decimal(7)}
    assert nets.rejected_workbooks(spark, out).isEmpty()


def test_months_close_once(spark, tmp_path):
    out = str(tmp_path / "out")

    def arrive(epoch, *rows):
        made_up = [(dt.datetime.fromisoformat(at), dt.date.fromisoformat(day), "x", None, "Bank", "MYR", amount and Decimal(amount)) for at, day, amount in rows]
        months.apply_arrivals(spark.createDataFrame(made_up, ARRIVALS), out, epoch)

    def closed():
        return {str(r.Tarikh): (r.Closed, r.Late, r.late_rows) for r in months.closed_months(spark, out).collect()}

    arrive(0, ("2024-01-05T10:00", "2024-01-04", 10), ("2024-02-05T23:59:59", "2024-01-31", 1), ("2024-02-05T23:59:59", "2024-02-01", 4))
    assert closed() == {}
    for _ in range(2):
        arrive(1, ("2024-02-06T00:00", "2024-01-31", 5), ("2024-02-06T00:00", "2023-12-30", None))
        assert closed() == {"2024-01-01": (11, 5, 1), "2023-12-01": (None, None, 1)}
    before = months._recorded(spark, out, "closed", months.CLOSED).collect()
    arrive(2, ("2024-02-20T00:00", "2024-01-30", 2), ("2024-02-21T00:00", "2024-02-20", 1))
    assert closed() == {"2024-01-01": (11, 7, 2), "2023-12-01": (None, None, 1)}
    assert months._recorded(spark, out, "closed", months.CLOSED).collect() == before
    arrive(3, ("2024-05-01T00:00", "2024-04-20", 1))
    assert closed()["2024-02-01"] == (5, None, 0) and "2024-04-01" not in closed()
    assert sorted(r.Jumlah or 0 for r in months.late_rows(spark, out, ARRIVALS).collect()) == [0, 2, 5]
