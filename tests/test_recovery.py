"""Half-saved stream attempts are never read; printed reports are whole; valueless cells are blank."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sparkledger.__main__ import main
from sparkledger.plans import reports as plans
from sparkledger.schema import LEDGER_SCHEMA, MONTH_SHEETS
from sparkledger.sources.storage import write_parquet
from sparkledger.sources.xlsx import ET, Workbook
from sparkledger.streaming import reports, workbooks
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tests.test_workbooks import files_frame
from tests.workbook_builder import workbook_bytes


def one_transaction(text):
    """A workbook made up for the test."""
    sheets = {name: [list(LEDGER_SCHEMA.names)] for name in MONTH_SHEETS}
    sheets["Jan"].append([("date", 45000), text, "Makan", "Bank", "MYR", 1.5])
    return workbook_bytes(sheets)


def _ledger(spark, accounts):
    rows = [(dt.date(2024, 1, 2), "x", "Makan", f"A{k}", "MYR", Decimal("1.00")) for k in range(accounts)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_half_saved_report_attempt_is_ignored(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_parquet(_ledger(spark, 50), source)
    for keys, mode in ((None, "complete"), (["Akaun", "Wang", "Tarikh"], "update")):
        target = f"{out}-{mode}"
        stream = reports.streaming_net(reports.ledger_stream(spark, source), "monthly")
        reports.start_report(stream, target, f"{target}-progress", output_mode=mode).awaitTermination()
        whole = reports.current_report(spark, target, keys)
        # An attempt that a crash cut short: some rows, and no commit record.
        whole.limit(7).write.parquet(f"{target}/epoch=000000000000/attempt=azz")
        assert reports.current_report(spark, target, keys).count() == 50


def test_snapshot_of_nothing_writes_nothing(spark, tmp_path):
    assert workbooks.snapshot(spark, str(tmp_path / "empty")) is None


def test_nothing_applied_is_an_empty_ledger(spark, tmp_path):
    assert workbooks.current_ledger(spark, str(tmp_path / "new")).collect() == []
    assert workbooks.current_rejects(spark, str(tmp_path / "new")).collect() == []


def test_snapshot_cut_short_is_ignored_and_written_again(spark, tmp_path, monkeypatch):
    rows = ["first", "second"]
    files = files_frame(spark, [(f"file:/b/{k}.xlsx", one_transaction(text)) for k, text in enumerate(rows)])
    out = str(tmp_path / "out")
    workbooks.apply_versions(files, out, 0)
    with monkeypatch.context() as m:
        m.setattr(workbooks, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            workbooks.snapshot(spark, out)
    for _ in range(2):
        assert sorted(r.Keterangan for r in workbooks.current_ledger(spark, out).collect()) == rows
        assert workbooks.snapshot(spark, out) == 0


def test_every_row_is_printed(spark, tmp_path, capsys):
    write_parquet(_ledger(spark, 1203), str(tmp_path / "ledger"))
    main(["summary", str(tmp_path / "ledger")])
    assert sum(line.startswith("A") and "\tMYR\t" in line for line in capsys.readouterr().out.splitlines()) == 1203


def test_number_cell_without_a_value_is_blank():
    reader = Workbook.__new__(Workbook)
    reader._styles, reader._shared = ["float"], []
    for cell in ("<c><v></v></c>", "<c><v/></c>", '<c t="b"><v/></c>', "<c><f>A1</f></c>"):
        assert reader._cell(ET.fromstring(cell), "") is None
    assert reader._cell(ET.fromstring("<c><v>2</v></c>"), "") == ("float", 2.0, "2")


def test_balances_and_unmatched_transfers_equal_sql(spark, data_dir):
    con = duck(data_dir)
    for job, sql in (
        (plans.account_balances_monthly, plans.ACCOUNT_BALANCES_MONTHLY_SQL),
        (plans.unmatched_transfers, plans.UNMATCHED_TRANSFERS_SQL),
    ):
        assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_sql(con, sql))
