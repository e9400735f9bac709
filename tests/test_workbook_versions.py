"""Changes between saved versions of workbooks."""

from __future__ import annotations

from sparkledger.plans import workbooks as plans
from sparkledger.schema import LEDGER_NAMES, MONTH_SHEETS
from tests.test_workbooks import files_frame
from tests.workbook_builder import workbook_bytes


def _saved(january: list[str], february: list[str] = (), header=LEDGER_NAMES) -> bytes:
    """A workbook made up for the test, one transaction for each given text."""
    row = lambda text: [("date", 45000), text, "Makan", "Bank", "MYR", 1.5]
    sheets = {name: [list(header)] for name in MONTH_SHEETS}
    sheets["Jan"] += map(row, january)
    sheets["Feb"] += map(row, february)
    return workbook_bytes(sheets)


def test_changes_between_versions(spark, tmp_path):
    a, b, c = "file:/b/a|1.xlsx", "file:/b/b.xlsx", "file:/b/c.xlsx"
    entries = [
        (a, _saved(["x", "x", "y"])),
        (b, _saved(["x"])),
        (a, _saved(["y"], ["x", "z"])),
        (c, _saved(["x"])),
        (c, _saved(["x"], header=["?"])),
        (c, _saved(["w"])),
    ]
    files = files_frame(spark, entries)
    files.union(files.limit(1)).write.parquet(f"{tmp_path}/workbook_files.parquet")
    found = plans.workbook_version_changes(spark, str(tmp_path)).collect()
    times = [r.modificationTime for r in files.collect()]
    assert {(r.path, times.index(r.modificationTime), r.Keterangan, r.change) for r in found} == {
        (a, 2, "x", -1), (a, 2, "z", 1), (c, 4, "x", -1), (c, 5, "w", 1)
    }
    assert len(found) == 4


def test_headers_are_read_once(spark, data_dir):
    plan = plans.xlsx_header_schema(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
