"""Workbook reading and the folder combine, on hand-written workbooks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest

from sparkledger.operators.combine import combine_decoded
from sparkledger.operators.ingest import IngestOptions
from sparkledger.schema import MONTH_SHEETS
from sparkledger.sources import workbooks as wb
from sparkledger.sources.xlsx import NotAWorkbook, Workbook, format_kind
from tests.workbook_builder import workbook_bytes

HEADER = ["Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah"]


def serial(d: dt.date) -> int:
    return (d - dt.date(1970, 1, 1)).days + 25569


def row(d, details, cat, acc, cur, amount):
    return [("date", serial(d)), details, cat, acc, cur, amount]


# A small made-up ledger split by month: a duplicate row, both legs of a
# transfer, two currencies in one account and a leap day.
SMALL = {
    "Jan": [
        HEADER,
        row(dt.date(2024, 1, 1), "salary", "Gaji", "Bank", "MYR", 3000.0),
        row(dt.date(2024, 1, 7), "lunch", "Makan", "Tunai", "MYR", -19.99),
        row(dt.date(2024, 1, 7), "lunch", "Makan", "Tunai", "MYR", -19.99),
        row(dt.date(2024, 1, 8), "withdrawal", "Pertukaran", "Bank", "MYR", -200.0),
        row(dt.date(2024, 1, 8), "withdrawal", "Pertukaran", "Tunai", "MYR", 200),
    ],
    "Feb": [HEADER, row(dt.date(2024, 2, 29), "rent", "Sewa", "Bank", "MYR", ("money", -850.5))],
    "Apr": [HEADER, row(dt.date(2024, 4, 30), "fee", "Yuran", "Bank", "MYR", 0.29 * -1)],
    "Mei": [HEADER, row(dt.date(2024, 5, 1), "sale", "Jualan", "Bank", "USD", 131072.01)],
}


def full_months(extra: dict | None = None) -> dict:
    sheets = {m: [HEADER] for m in MONTH_SHEETS}
    sheets.update(SMALL)
    sheets.update(extra or {})
    return sheets


SMALL_ROWS = sorted(
    [
        (dt.date(2024, 1, 1), "salary", "Gaji", "Bank", "MYR", Decimal("3000.00")),
        (dt.date(2024, 1, 7), "lunch", "Makan", "Tunai", "MYR", Decimal("-19.99")),
        (dt.date(2024, 1, 7), "lunch", "Makan", "Tunai", "MYR", Decimal("-19.99")),
        (dt.date(2024, 1, 8), "withdrawal", "Pertukaran", "Bank", "MYR", Decimal("-200.00")),
        (dt.date(2024, 1, 8), "withdrawal", "Pertukaran", "Tunai", "MYR", Decimal("200.00")),
        (dt.date(2024, 2, 29), "rent", "Sewa", "Bank", "MYR", Decimal("-850.50")),
        (dt.date(2024, 4, 30), "fee", "Yuran", "Bank", "MYR", Decimal("-0.29")),
        (dt.date(2024, 5, 1), "sale", "Jualan", "Bank", "USD", Decimal("131072.01")),
    ]
)


# -- the per-file reader ------------------------------------------------------


def test_reader_kinds_gaps_and_order():
    content = workbook_bytes(
        {
            "Zed": [["a"]],
            "Jan": [
                ["x", None, ("shared", 1), ("rich", ["Ba", "nk"])],
                None,
                [("date", 45292), ("datetime", 45292.75), ("duration", 1.5), ("money", -19.99), 12],
                [True, ("error", "#N/A"), ("formula", "1+1", 2), ("styled_blank",), None, ("builtin_date", 61)],
            ],
        },
        date1904=True,
        shared=["zero", "one"],
    )
    book = Workbook(content)
    assert book.sheet_names() == ["Zed", "Jan"]
    assert book.date1904 is True
    rows = list(book.rows("Jan"))
    assert rows[0] == [("string", None, "x"), ("other", None, None), ("string", None, "one"), ("string", None, "Bank")]
    assert rows[1] == []
    assert rows[2] == [
        ("datetime", 45292.0, "45292"),
        ("datetime", 45292.75, "45292.75"),
        ("duration", 1.5, "1.5"),
        ("float", -19.99, "-19.99"),
        ("float", 12.0, "12"),
    ]
    assert rows[3] == [
        ("bool", 1.0, "1"),
        ("other", None, "#N/A"),
        ("float", 2.0, "2"),
        ("other", None, None),
        ("other", None, None),
        ("datetime", 61.0, "61"),
    ]
    with pytest.raises(KeyError):
        list(book.rows("Feb"))


@pytest.mark.parametrize(
    "code,kind",
    [
        ("dd/mm/yyyy", "datetime"),
        ("yyyy-mm-dd hh:mm", "datetime"),
        ("[h]:mm:ss", "duration"),
        ("[mm]:ss", "duration"),
        ("0.00", "float"),
        ("#,##0.00 \"days\"", "float"),
        ("[Red]0.00", "float"),
        ("General", "float"),
    ],
)
def test_format_kinds(code, kind):
    assert format_kind(code) == kind


@pytest.mark.parametrize("content", [b"", b"Tarikh,Jumlah\n1,2\n", b"PK\x03\x04 truncated"])
def test_not_a_workbook(content):
    with pytest.raises(NotAWorkbook):
        Workbook(content)


def test_truncated_workbook_is_not_a_workbook():
    content = workbook_bytes(full_months())
    with pytest.raises(NotAWorkbook):
        Workbook(content[: len(content) // 2])


# -- the folder combine on Spark ------------------------------------------------

T0 = dt.datetime(2025, 1, 1)


def files_frame(spark, entries):
    rows = [(p, T0 + dt.timedelta(minutes=i), len(c), bytearray(c)) for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def combine(spark, entries, sheets=MONTH_SHEETS, **kw):
    decoded = wb.decode_workbooks(wb.newest_versions(files_frame(spark, entries)), sheets)
    return combine_decoded(decoded, **kw)


def ledger_rows(combined):
    return sorted(tuple(r)[1:] for r in combined.ledger.collect())


def test_combine_small_ledger(spark):
    combined = combine(spark, [("file:/b/a.xlsx", workbook_bytes(full_months()))])
    assert ledger_rows(combined) == SMALL_ROWS
    assert combined.rejects.count() == 0


def test_combine_takes_newest_version_and_only_xlsx(spark):
    old = workbook_bytes(full_months({"Feb": [HEADER]}))
    new = workbook_bytes(full_months())
    entries = [("file:/b/a.xlsx", old), ("file:/b/a.xlsx", new), ("file:/b/a.XLSX", old), ("file:/b/n.txt", b"x")]
    combined = combine(spark, entries)
    assert ledger_rows(combined) == SMALL_ROWS
    versions = wb.workbook_versions(files_frame(spark, entries)).collect()
    assert [(r.path, r.versions, r.length) for r in versions] == [("file:/b/a.xlsx", 2, len(new))]


def test_rejects_and_reasons(spark):
    good = workbook_bytes(full_months())
    missing = workbook_bytes({k: v for k, v in full_months().items() if k != "Sep"})
    empty_first = workbook_bytes(full_months({"Jan": []}))
    lower = workbook_bytes(full_months({"Jan": [["tarikh"] + HEADER[1:]] + SMALL["Jan"][1:]}))
    repeated = workbook_bytes(full_months({"Jan": [HEADER + ["Wang"]]}))
    text_amount = workbook_bytes(full_months({"Mac": [HEADER, row(dt.date(2024, 3, 1), "a", "b", "c", "MYR", "12.50")]}))
    huge = workbook_bytes(full_months({"Jun": [HEADER, row(dt.date(2024, 6, 1), "a", "b", "c", "MYR", 100000000)]}))
    text_date = workbook_bytes(full_months({"Jul": [HEADER, ["2024-07-01", "a", "b", "c", "MYR", 1.0]]}))
    entries = [
        ("file:/b/good.xlsx", good),
        ("file:/b/missing.xlsx", missing),
        ("file:/b/empty.xlsx", empty_first),
        ("file:/b/lower.xlsx", lower),
        ("file:/b/repeated.xlsx", repeated),
        ("file:/b/text_amount.xlsx", text_amount),
        ("file:/b/huge.xlsx", huge),
        ("file:/b/text_date.xlsx", text_date),
        ("file:/b/~$lock.xlsx", b"\x00\x01"),
    ]
    combined = combine(spark, entries)
    rejects = sorted(tuple(r) for r in combined.rejects.collect())
    assert rejects == [
        ("file:/b/empty.xlsx", "empty_first_sheet", None),
        ("file:/b/huge.xlsx", "bad_amount", "Jun"),
        ("file:/b/lower.xlsx", "bad_header", None),
        ("file:/b/missing.xlsx", "missing_sheet", "Sep"),
        ("file:/b/repeated.xlsx", "bad_header", None),
        ("file:/b/text_amount.xlsx", "bad_amount", "Mac"),
        ("file:/b/text_date.xlsx", "bad_date", "Jul"),
        ("file:/b/~$lock.xlsx", "not_a_workbook", None),
    ]
    assert {r[0] for r in combined.ledger.collect()} == {"file:/b/good.xlsx"}


def test_incomplete_rows_dropped_and_nota_kept(spark):
    sheets = full_months(
        {
            "Jan": [
                HEADER + ["Nota"],
                row(dt.date(2024, 1, 1), "salary", "Gaji", "Bank", "MYR", 3000.0) + ["ok"],
                row(dt.date(2024, 1, 2), None, "Gaji", "Bank", "MYR", 1.0) + ["blank details"],
                row(dt.date(2024, 1, 3), "x", "Gaji", "Bank", "MYR", ("error", "#N/A")) + [True],
                row(dt.date(2024, 1, 4), "no note", "Gaji", "Bank", "MYR", 1.0),
                row(dt.date(2024, 1, 5), "", "Gaji", "Bank", "MYR", 2.0) + [("duration", 0.5)],
            ]
        }
    )
    combined = combine(spark, [("file:/b/a.xlsx", workbook_bytes(sheets))], sheets=["Jan"])
    got = ledger_rows(combined)
    assert got == [
        (dt.date(2024, 1, 1), "salary", "Gaji", "Bank", "MYR", Decimal("3000.00")),
        (dt.date(2024, 1, 5), "", "Gaji", "Bank", "MYR", Decimal("2.00")),
    ]


def test_selected_sheets_and_repeats(spark):
    content = workbook_bytes(full_months())
    combined = combine(spark, [("file:/b/a.xlsx", content)], sheets=["Feb", "Mei", "Feb"])
    got = ledger_rows(combined)
    assert [r[5] for r in got] == [Decimal("-850.50"), Decimal("-850.50"), Decimal("131072.01")]
    assert combine(spark, [("file:/b/a.xlsx", content)], sheets=[]).ledger.count() == 0


def test_swapped_later_header(spark):
    swapped_header = ["Tarikh", "Keterangan", "Kategori", "Wang", "Akaun", "Jumlah"]
    sheets = full_months({"Feb": [swapped_header, row(dt.date(2024, 2, 29), "rent", "Sewa", "MYR", "Bank", -850.5)]})
    entries = [("file:/b/a.xlsx", workbook_bytes(sheets))]
    plain = combine(spark, entries)
    feb = [r for r in ledger_rows(plain) if r[0].month == 2]
    assert feb == [(dt.date(2024, 2, 29), "rent", "Sewa", "MYR", "Bank", Decimal("-850.50"))]
    mismatches = plain.header_mismatches.collect()
    assert [(m.sheet, m.found) for m in mismatches] == [("Feb", swapped_header)]
    checked = combine(spark, entries, check_headers=True)
    assert checked.ledger.count() == 0
    assert [tuple(r) for r in checked.rejects.collect()] == [("file:/b/a.xlsx", "bad_header", None)]


def test_as_written_conversions(spark):
    sheets = full_months({"Jan": [HEADER, [("datetime", 45292.5), "a", "b", "c", "MYR", 19.99]]})
    entries = [("file:/b/a.xlsx", workbook_bytes(sheets))]
    default = [r for r in ledger_rows(combine(spark, entries)) if r[1] == "a"]
    written = [r for r in ledger_rows(combine(spark, entries, options=IngestOptions("truncate", "nearest"))) if r[1] == "a"]
    assert default == [(dt.date(2024, 1, 1), "a", "b", "c", "MYR", Decimal("19.99"))]
    assert written == [(dt.date(2024, 1, 2), "a", "b", "c", "MYR", Decimal("19.98"))]


def test_1904_dates(spark):
    sheets = full_months({"Jan": [HEADER, [("date", 0), "a", "b", "c", "MYR", 1]]})
    entries = [("file:/b/a.xlsx", workbook_bytes(sheets, date1904=True))]
    got = [r for r in ledger_rows(combine(spark, entries)) if r[1] == "a"]
    assert got[0][0] == dt.date(1904, 1, 1)


def test_list_sheets(spark):
    content = workbook_bytes({"Ringkasan": [["x"]], "Jan": [HEADER, None, HEADER], "Feb": []})
    got = wb.list_sheets(files_frame(spark, [("file:/b/a.xlsx", content), ("file:/b/z.xlsx", b"no")])).collect()
    assert [(r.position, r.name, r.rows, r.date1904) for r in got] == [
        (0, "Ringkasan", 1, False),
        (1, "Jan", 3, False),
        (2, "Feb", 0, False),
    ]


def _with_broken_part(content: bytes, part: str) -> bytes:
    src = zipfile.ZipFile(io.BytesIO(content))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as out:
        for name in src.namelist():
            data = src.read(name)
            out.writestr(name, data[: len(data) // 2] if name == part else data)
    return buf.getvalue()


def test_workbook_broken_part_way_gives_no_rows(spark):
    # The last sheet's XML is cut in half (made up for the test): rows of
    # earlier sheets are already decoded when the error shows.
    broken = _with_broken_part(workbook_bytes(full_months()), "xl/worksheets/sheet1.xml")
    entries = [("file:/b/broken.xlsx", broken), ("file:/b/good.xlsx", workbook_bytes(full_months()))]
    decoded = wb.decode_workbooks(wb.newest_versions(files_frame(spark, entries)))
    assert {r.path for r in wb.decoded_rows(decoded).select("path").distinct().collect()} == {"file:/b/good.xlsx"}
    combined = combine_decoded(decoded)
    assert [tuple(r) for r in combined.rejects.collect()] == [("file:/b/broken.xlsx", "not_a_workbook", None)]
    assert ledger_rows(combined) == SMALL_ROWS


def test_corrupt_shared_strings_is_not_a_workbook():
    # Shared strings cut in half, made up for the test.
    content = workbook_bytes({"Jan": [HEADER]}, shared=["a", "b"])
    with pytest.raises(NotAWorkbook):
        Workbook(_with_broken_part(content, "xl/sharedStrings.xml"))
    with pytest.raises(NotAWorkbook):
        Workbook(_with_broken_part(content, "xl/styles.xml"))


def test_table_placed_lower_and_right_reads_the_same():
    plain = workbook_bytes({"Jan": [HEADER, [("date", 45292), "a", "b", "c", "MYR", 1.5]]})
    shifted = workbook_bytes({"Jan": [[], [], [None, *HEADER], [None, None], [None, ("date", 45292), "a", "b", "c", "MYR", 1.5]]})
    got = list(Workbook(shifted).rows("Jan"))
    assert got[0] == list(Workbook(plain).rows("Jan"))[0]
    assert got[1] == []
    assert got[2] == list(Workbook(plain).rows("Jan"))[1]
