"""The command line combines a folder of workbooks and reports on the result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from sparkledger.__main__ import main
from sparkledger.schema import MONTH_SHEETS
from tests.workbook_builder import workbook_bytes

HEADER = ["Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah"]


def _book(rows):
    sheets = {m: [HEADER] for m in MONTH_SHEETS}
    sheets["Jan"] = [HEADER, *rows]
    return workbook_bytes(sheets)


def test_combine_then_report(spark, tmp_path, capsys):
    folder = tmp_path / "books" / "rumah-1"
    folder.mkdir(parents=True)
    (folder / "2024.xlsx").write_bytes(
        _book(
            [
                [("date", 45292), "salary", "Gaji", "Bank", "MYR", 3000.0],
                [("date", 45293), "move", "Pertukaran", "Bank", "MYR", -200.0],
            ]
        )
    )
    (folder / "~$lock.xlsx").write_bytes(b"\x00")
    (folder / "notes.txt").write_text("not a workbook")
    out = str(tmp_path / "ledger")
    rejects = str(tmp_path / "rejects")
    assert main(["combine", "--input", str(tmp_path / "books"), "--output", out, "--rejects", rejects]) == 0
    ledger = spark.read.parquet(out)
    assert ledger.columns == HEADER
    assert ledger.count() == 2
    assert [(os.path.basename(r.path), r.reason) for r in spark.read.parquet(rejects).collect()] == [
        ("~$lock.xlsx", "not_a_workbook")
    ]
    with pytest.raises(Exception):
        main(["combine", "--input", str(tmp_path / "books"), "--output", out])
    net_out = str(tmp_path / "net")
    assert main(["net", out, "--grain", "monthly", "--exclude-transfers", "--output", net_out]) == 0
    assert [tuple(r) for r in spark.read.parquet(net_out).collect()] == [
        ("Bank", "MYR", dt.date(2024, 1, 1), Decimal("3000.00"))
    ]
    assert main(["summary", out]) == 0
    assert "Bank" in capsys.readouterr().out
    per_month = str(tmp_path / "per-month")
    assert main(["summary", out, "--grain", "monthly", "--output", per_month]) == 0
    assert [tuple(r) for r in spark.read.parquet(per_month).collect()] == [
        ("Bank", "MYR", dt.date(2024, 1, 1), Decimal("2800.00"), Decimal("1400.00"), Decimal("3000.00"), Decimal("-200.00"))
    ]


def test_combine_to_csv_with_extra_column(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    sheets = {m: [HEADER + ["Nota"]] for m in MONTH_SHEETS}
    sheets["Jan"] = [HEADER + ["Nota"], [("date", 45292), "  padded ", "Gaji", "Bank", "MYR", 131072.01, "ok"]]
    (folder / "2024.xlsx").write_bytes(workbook_bytes(sheets))
    out = str(tmp_path / "csv")
    assert main(["combine", "--input", str(folder), "--output", out, "--format", "csv", "--keep", "Nota"]) == 0
    lines = []
    for f in sorted((tmp_path / "csv").glob("*.csv")):
        lines.extend(f.read_text(encoding="utf-8").splitlines())
    assert lines[0] == "Tarikh,Keterangan,Kategori,Akaun,Wang,Jumlah,Nota"
    assert lines[1:] == ["2024-01-01,  padded ,Gaji,Bank,MYR,131072.01,ok"]
