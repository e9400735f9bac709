"""Streaming jobs end equal to their batch versions, across a stop and restart."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from sparkledger.operators import reports
from sparkledger.schema import LEDGER_SCHEMA, MONTH_SHEETS
from sparkledger.session import fresh_work_dir
from sparkledger.sources import workbooks as wb
from sparkledger.streaming import reports as sreports
from sparkledger.streaming import workbooks as sworkbooks
from sparkledger.streaming.commits import commit
from tests.workbook_builder import workbook_bytes

D = Decimal

# Made-up ledger rows arriving in three files, the last one months late.
WAVES = [
    [
        (dt.date(2024, 3, 1), "a", "Gaji", "Bank", "MYR", D("100.00")),
        (dt.date(2024, 3, 1), "a", "Gaji", "Bank", "MYR", D("100.00")),
        (dt.date(2024, 3, 2), "t", "Pertukaran", "Bank", "MYR", D("-50.00")),
    ],
    [
        (dt.date(2024, 4, 9), "b", None, "Tunai", "MYR", D("-3.10")),
        (dt.date(2024, 4, 9), "c", "Makan", "Tunai", "MYR", None),
    ],
    [
        (dt.date(2023, 12, 31), "late", "Gaji", "Bank", "MYR", D("99999999.99")),
        (dt.date(2024, 3, 2), "t", "Pertukaran", "Tunai", " MYR", D("50.00")),
    ],
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_reports_survive_restart(spark):
    work = fresh_work_dir(spark, "stream-test")
    source = f"{work}/in"
    builds = {
        "net": (lambda s: sreports.streaming_net(s, "monthly"), "complete"),
        "net_no_transfers": (
            lambda s: sreports.streaming_net(s, "weekly", ignore_category="Pertukaran"),
            "complete",
        ),
        "summary": (sreports.streaming_summary, "complete"),
        "net_updates": (lambda s: sreports.streaming_net(s, "monthly"), "update"),
        "summary_updates": (sreports.streaming_summary, "update"),
    }
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for name, (build, mode) in builds.items():
            stream = sreports.ledger_stream(spark, source, files_per_batch=1)
            q = sreports.start_report(build(stream), f"{work}/{name}", f"{work}/{name}-ckpt", output_mode=mode)
            q.awaitTermination()
    everything = spark.createDataFrame([r for w in WAVES for r in w], LEDGER_SCHEMA)
    assert _rows(sreports.current_report(spark, f"{work}/net")) == _rows(reports.net(everything, "monthly"))
    assert _rows(sreports.current_report(spark, f"{work}/net_no_transfers")) == _rows(
        reports.net(everything, "weekly", ignore_category="Pertukaran")
    )
    assert _rows(sreports.current_report(spark, f"{work}/summary")) == _rows(reports.summarize(everything))
    net_keys = ["Akaun", "Wang", "Tarikh"]
    assert _rows(sreports.current_report(spark, f"{work}/net_updates", net_keys)) == _rows(
        reports.net(everything, "monthly")
    )
    assert _rows(sreports.current_report(spark, f"{work}/summary_updates", ["Akaun", "Wang"])) == _rows(
        reports.summarize(everything)
    )


def test_current_report_keeps_the_newest_values_without_a_sort(spark):
    out = fresh_work_dir(spark, "report-epochs")
    for epoch, rows in enumerate([[("a", D("1.00")), ("b", D("2.00"))], [("a", None)]]):
        tag = f"epoch={epoch:012d}/attempt=a{epoch}"
        spark.createDataFrame(rows, "Akaun string, Jumlah decimal(20,2)").write.parquet(f"{out}/{tag}")
        commit(spark, out, tag)
    report = sreports.current_report(spark, out, ["Akaun"])
    assert dict(report.collect()) == {"a": None, "b": D("2.00")}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        report.explain()
    assert "HashAggregate(keys=[Akaun" in plan.getvalue() and "SortAggregate(key=[Akaun" not in plan.getvalue()


def test_report_state_is_kept_on_disk(spark):
    work = fresh_work_dir(spark, "report-state")
    spark.createDataFrame(WAVES[0], LEDGER_SCHEMA).write.parquet(f"{work}/in")
    before = spark.conf.getAll
    report = sreports.streaming_net(sreports.ledger_stream(spark, f"{work}/in"))
    query = sreports.start_report(report, f"{work}/out", f"{work}/ckpt")
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 1 and "rocksdbSstFileSize" in state["customMetrics"]
    assert spark.conf.getAll == before


HEADER = ["Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah"]


def _book(amount, details="x"):
    sheets = {m: [HEADER] for m in MONTH_SHEETS}
    sheets["Jan"] = [HEADER, [("date", 45292), details, "Gaji", "Bank", "MYR", amount]]
    return workbook_bytes(sheets)


def test_workbook_stream_keeps_newest_accepted_version(spark):
    t0 = dt.datetime(2025, 1, 1)
    versions = [
        [("file:/w/a.xlsx", t0, _book(1.0, "first")), ("file:/w/b.xlsx", t0, _book(5.0))],
        [("file:/w/a.xlsx", t0 + dt.timedelta(days=1), _book(2.0, "second"))],
        [("file:/w/b.xlsx", t0 + dt.timedelta(days=2), _book("12.50")), ("file:/w/c.txt", t0, b"x")],
    ]
    work = fresh_work_dir(spark, "wb-stream-test")
    source = f"{work}/in"
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    for i, wave in enumerate(versions):
        rows = [(p, t, len(c), bytearray(c)) for p, t, c in wave]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(source)
        sworkbooks.start_workbook_ingest(stream, f"{work}/out", f"{work}/ckpt").awaitTermination()
        if i == 1:
            assert sworkbooks.snapshot(spark, f"{work}/out") == 1
    ledger = _rows(sworkbooks.current_ledger(spark, f"{work}/out"))
    assert ledger == [("file:/w/a.xlsx", dt.date(2024, 1, 1), "second", "Gaji", "Bank", "MYR", D("2.00"))]
    rejects = [(r.path, r.reason, r.sheet) for r in sworkbooks.current_rejects(spark, f"{work}/out").collect()]
    assert rejects == [("file:/w/b.xlsx", "bad_amount", "Jan")]


def test_workbook_folder_stream(spark, tmp_path):
    folder = tmp_path / "books" / "rumah-1"
    folder.mkdir(parents=True)
    (folder / "2024.xlsx").write_bytes(_book(7.0, "folder"))
    (folder / "notes.txt").write_text("not a workbook")
    work = fresh_work_dir(spark, "wb-folder-stream")
    stream = wb.workbook_file_stream(spark, str(tmp_path / "books"))
    sworkbooks.start_workbook_ingest(stream, f"{work}/out", f"{work}/ckpt").awaitTermination()
    got = [(r.Keterangan, r.Jumlah) for r in sworkbooks.current_ledger(spark, f"{work}/out").collect()]
    assert got == [("folder", D("7.00"))]
