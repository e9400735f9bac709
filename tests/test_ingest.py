"""Typing decoded rows by header, rejects, incomplete rows and sheet union on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sparkledger.operators import ingest
from sparkledger.schema import SHEET_ROWS_SCHEMA

D = Decimal
HEADER = ["Tarikh", "Keterangan", "Kategori", "Akaun", "Wang", "Jumlah"]


def s(text):
    return ("string", None, text)


def date(serial):
    return ("datetime", float(serial), str(serial))


def num(x, kind="float"):
    return (kind, float(x), str(x))


BLANK = ("other", None, None)


def head(names):
    return [s(n) if n is not None else BLANK for n in names]


def frame(spark, rows):
    return spark.createDataFrame(
        [(p, sh, pos, r, f, [tuple(c) for c in cells]) for p, sh, pos, r, f, cells in rows], SHEET_ROWS_SCHEMA
    )


def test_typing_rejects_and_drop(spark):
    rows = [
        # a good workbook with a Nota column, a copied row, a short row and a blank amount
        ("good", "Jan", 0, 0, False, head(HEADER + ["Nota"])),
        ("good", "Jan", 0, 1, False, [date(45292), s("a"), s("Gaji"), s("Bank"), s("MYR"), num(1.5), s("x")]),
        ("good", "Jan", 0, 1, False, [date(45292), s("a"), s("Gaji"), s("Bank"), s("MYR"), num(1.5), s("x")]),
        ("good", "Feb", 1, 0, False, head(HEADER)),
        ("good", "Feb", 1, 1, False, [date(45323), s(""), s("Gaji"), s("Bank"), s("MYR"), num(-22, "int"), ("bool", 1.0, "1")]),
        ("good", "Feb", 1, 2, False, [date(45324), s("short"), s("Gaji")]),
        ("good", "Feb", 1, 3, False, [date(45325), s("b"), s("Gaji"), s("Bank"), s("MYR"), BLANK, s("y")]),
        # header problems
        ("blank_name", "Jan", 0, 0, False, head(HEADER + [None, "Nota"])),
        ("repeated", "Jan", 0, 0, False, head(HEADER + ["Nota", "Nota"])),
        ("lower", "Jan", 0, 0, False, head(["tarikh"] + HEADER[1:])),
        ("no_header", "Feb", 1, 1, False, [date(45323), s("a"), s("b"), s("c"), s("MYR"), num(1)]),
        # cell problems: the first offending cell is reported
        ("text_date", "Jan", 0, 0, False, head(HEADER)),
        ("text_date", "Mac", 2, 4, False, [s("15/01/2024"), s("a"), s("b"), s("c"), s("MYR"), num(1)]),
        ("text_date", "Feb", 1, 9, False, [s("2024-01-15"), s("a"), s("b"), s("c"), s("MYR"), num(1)]),
        ("huge", "Jan", 0, 0, True, head(HEADER)),
        ("huge", "Jan", 0, 1, True, [date(0), s("a"), s("b"), s("c"), s("MYR"), num("99999999.995")]),
    ]
    result = ingest.ingest_rows(frame(spark, rows))
    rejects = sorted(tuple(r) for r in result.rejects.collect())
    assert rejects == [
        ("blank_name", "bad_header", None, None),
        ("huge", "bad_amount", "Jan", 1),
        ("lower", "bad_header", None, None),
        ("no_header", "bad_header", None, None),
        ("repeated", "bad_header", None, None),
        ("text_date", "bad_date", "Feb", 9),
    ]
    typed = sorted(tuple(r)[1:] for r in result.typed.collect())
    assert typed == [
        ("Feb", 1, 1, dt.date(2024, 2, 1), "", "Gaji", "Bank", "MYR", D("-22.00")),
        ("Feb", 1, 2, dt.date(2024, 2, 2), "short", "Gaji", None, None, None),
        ("Feb", 1, 3, dt.date(2024, 2, 3), "b", "Gaji", "Bank", "MYR", None),
        ("Jan", 0, 1, dt.date(2024, 1, 1), "a", "Gaji", "Bank", "MYR", D("1.50")),
    ]
    complete = sorted(tuple(r)[1:] for r in result.complete.collect())
    assert complete == [
        ("Feb", 1, 1, dt.date(2024, 2, 1), "", "Gaji", "Bank", "MYR", D("-22.00")),
        ("Jan", 0, 1, dt.date(2024, 1, 1), "a", "Gaji", "Bank", "MYR", D("1.50")),
    ]


def test_union_sheets(spark):
    rows = [
        ("a", "Jan", 0, 0, False, head(HEADER)),
        ("a", "Jan", 0, 1, False, [s("j1")]),
        ("a", "Feb", 1, 0, False, head(["other", "header"])),
        ("a", "Feb", 1, 1, False, [s("f1")]),
        ("a", "Feb", 1, 1, False, [s("f1")]),
        ("only_jan", "Jan", 0, 0, False, head(HEADER)),
    ]
    got = sorted(
        (r.path, r.req_pos, r.row_pos, r.cells[0].text)
        for r in ingest.union_sheets(frame(spark, rows), ["Jan", "Feb", "Feb"]).collect()
    )
    assert got == [("a", 0, 0, "Tarikh"), ("a", 0, 1, "j1"), ("a", 1, 1, "f1"), ("a", 2, 1, "f1")]
    assert ingest.union_sheets(frame(spark, rows), []).count() == 0


def test_amount_overflow_cells(spark):
    rows = [
        ("a", "Jan", 0, 0, False, head(["Jumlah", "Tarikh"])),
        ("a", "Jan", 0, 1, False, [num("100000000")]),
        ("a", "Jan", 0, 2, False, [num("99999999.99")]),
        ("a", "Jan", 0, 3, False, [s("RM12.50")]),
        ("a", "Jan", 0, 4, False, [BLANK]),
        ("a", "Jan", 0, 5, False, []),
        ("a", "Feb", 1, 1, False, [("bool", 0.0, "0")]),
        ("no_amount", "Jan", 0, 0, False, head(["Tarikh"])),
        ("no_amount", "Jan", 0, 1, False, [s("x")]),
    ]
    got = sorted(tuple(r) for r in ingest.amount_overflow_cells(frame(spark, rows)).collect())
    assert got == [
        ("a", "Feb", 1, "bool", "0"),
        ("a", "Jan", 1, "float", "100000000"),
        ("a", "Jan", 3, "string", "RM12.50"),
    ]


def test_extra_columns_are_kept_as_text(spark):
    rows = [
        ("a", "Jan", 0, 0, False, head(HEADER + ["Nota"])),
        ("a", "Jan", 0, 1, False, [date(45292), s("x"), s("Gaji"), s("Bank"), s("MYR"), num(1), ("bool", 1.0, "1")]),
        ("b", "Jan", 0, 0, False, head(HEADER)),
        ("b", "Jan", 0, 1, False, [date(45292), s("y"), s("Gaji"), s("Bank"), s("MYR"), num(2)]),
    ]
    options = ingest.IngestOptions(extra_columns=("Nota",))
    got = sorted((r.path, r.Keterangan, r.Nota) for r in ingest.ingest_rows(frame(spark, rows), options=options).complete.collect())
    assert got == [("a", "x", "1"), ("b", "y", None)]
