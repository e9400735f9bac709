"""Turn decoded workbook rows into the typed ledger table.

Input is one row per sheet row (see :data:`sparkledger.schema.SHEET_ROWS_SCHEMA`):
``path``, ``sheet``, ``sheet_pos`` (the sheet's place in the requested list),
``row_pos`` (0 is the sheet's first row), ``date1904`` and ``cells``.

The rules:

* a workbook's header is the first row of its first requested sheet
  (``sheet_pos 0, row_pos 0``); it names the columns and declares their types
  (``Tarikh`` a date, ``Jumlah`` money, anything else text);
* every sheet's first row is skipped and the other rows are stacked by
  position under that header, surplus cells ignored, missing cells blank;
* a row with a blank or error cell under any header name is dropped.

A workbook that cannot be combined does not stop the run: it is rejected
whole and listed with a reason (first that applies): ``bad_header`` (a ledger
name missing, or a blank or repeated name), ``bad_date`` (a ``Tarikh`` cell
neither a date nor blank nor error) or ``bad_amount`` (a ``Jumlah`` cell that
is text, boolean, date or duration, or that rounds to 100,000,000 or more in
size).  An amount that does not fit is never dropped silently.

Everything here is DataFrame code.  The small tables are saved as they are
found: each workbook's header, the cells that reject a workbook, and the
headers of accepted workbooks.  So the rows meet each of these in one plain
join.  Spark broadcasts the small side if its known size allows, and
otherwise splits the rows of a dominant workbook over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions import cells as conv
from sparkledger.schema import DEFAULT_COLUMNS, LedgerColumns
from sparkledger.sources.storage import save_table

ROW_KEY = ("path", "sheet_pos", "sheet", "row_pos")

REJECT_REASONS = ("bad_header", "bad_date", "bad_amount")


@dataclass(frozen=True)
class IngestOptions:
    """Conversion modes (see :mod:`sparkledger.functions.cells`) and extra columns.

    ``extra_columns`` names header columns beyond the ledger's, such as
    ``Nota``, to carry into the typed rows as text; a workbook whose header
    lacks one gets nulls there.
    """

    cents: str = "round"
    day: str = "calendar"
    extra_columns: tuple[str, ...] = ()


DEFAULT_OPTIONS = IngestOptions()


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Count each (path, sheet, row) once.

    Rows that agree on the key are identical copies, so a plain ``distinct``
    does it: a hash aggregate that removes copies on the map side before the
    shuffle (``dropDuplicates`` on the key would keep the array-valued cells
    in a sort-based aggregate buffer instead).
    """
    return rows.distinct()


def header_layout(rows: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per workbook with a header: its names, width and ledger column positions.

    A header cell's name is its stored text (a number's literal, an error's
    code), a blank cell's name the empty string.  ``header_ok`` is false when
    a ledger name is missing or a name is blank or repeated.
    """
    names = F.transform(F.col("cells"), lambda c: F.coalesce(c["text"], F.lit("")))
    head = rows.filter((F.col("sheet_pos") == 0) & (F.col("row_pos") == 0)).select(
        "path", names.alias("names")
    )
    has_all = F.lit(True)
    for name in columns.names():
        has_all = has_all & F.array_contains(F.col("names"), F.lit(name))
    no_blank = ~F.array_contains(F.col("names"), F.lit(""))
    no_repeat = F.size(F.array_distinct(F.col("names"))) == F.size(F.col("names"))
    out = head.select(
        "path",
        "names",
        F.size("names").alias("width"),
        (has_all & no_blank & no_repeat).alias("header_ok"),
        *[
            (F.array_position(F.col("names"), F.lit(getattr(columns, role))) - 1).cast("int").alias(f"pos_{role}")
            for role in ("date", "details", "category", "account", "currency", "amount")
        ],
    )
    return out


def _cell(pos: str) -> Column:
    return F.get(F.col("cells"), F.col(pos))


def _typed_columns(columns: LedgerColumns, options: IngestOptions) -> dict[str, Column]:
    date_cell, amount_cell = _cell("pos_date"), _cell("pos_amount")
    out = {
        columns.date: F.when(
            date_cell["kind"] == "datetime",
            conv.serial_to_date(date_cell["num"], F.col("date1904"), options.day),
        ),
    }
    for role in ("details", "category", "account", "currency"):
        c = _cell(f"pos_{role}")
        out[getattr(columns, role)] = F.when(c["kind"] != "other", c["text"])
    out[columns.amount] = F.when(
        amount_cell["kind"].isin(*conv.NUMBER_KINDS),
        conv.to_money(amount_cell["num"], amount_cell["text"], options.cents),
    )
    for name in options.extra_columns:
        c = F.get(F.col("cells"), (F.array_position(F.col("names"), F.lit(name)) - 1).cast("int"))
        out[name] = F.when(c["kind"] != "other", c["text"])
    return out


def _amount_fits(cell: Column) -> Column:
    """A number cell whose stored literal rounds to money below 100,000,000 in size."""
    return conv.money_from_text(cell["text"]).isNotNull()


def _row_flags() -> dict[str, Column]:
    """Cells that reject their workbook whatever the conversion modes: a date cell
    that is not a date (blank and error cells are fine), an amount cell that is
    not a number or does not fit money."""
    date_cell, amount_cell = _cell("pos_date"), _cell("pos_amount")
    bad_date = date_cell.isNotNull() & ~date_cell["kind"].isin("datetime", "other")
    amount_kind = amount_cell["kind"]
    bad_amount = amount_cell.isNotNull() & (
        amount_kind.isin("string", "bool", "datetime", "duration")
        | (amount_kind.isin(*conv.NUMBER_KINDS) & ~_amount_fits(amount_cell))
    )
    data = F.col("row_pos") > 0
    return {"bad_date": data & bad_date, "bad_amount": data & bad_amount}


def complete_row(typed_names: Sequence[str]) -> Column:
    """Every header column holds a value: a present, non-error cell that typed to non-null."""
    width = F.col("width")
    present = (F.size("cells") >= width) & F.forall(
        F.slice(F.col("cells"), F.lit(1), width), lambda c: c["kind"] != "other"
    )
    for name in typed_names:
        present = present & F.col(name).isNotNull()
    return present


def workbook_headers(rows: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The saved :func:`header_layout` of every workbook, also of those without a header (``header_ok`` false)."""
    first = rows.filter((F.col("sheet_pos") == 0) & (F.col("row_pos") == 0)).distinct()
    every = rows.select("path").distinct().join(header_layout(first, columns), "path", "left")
    return save_table(every.fillna(False, ["header_ok"]), "workbook-headers")


def row_rejects(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """``path``, ``reason``, ``sheet`` and ``row_pos`` of each workbook that its header or a cell rejects.

    The offending cells are saved before they are brought together by
    workbook.  Until then nothing keeps a workbook's rows in one task.
    """
    joined = rows.filter(F.col("row_pos") > 0).join(headers.select("path", "pos_date", "pos_amount"), "path")
    flagged = joined.select("path", "sheet", "sheet_pos", "row_pos", *[c.alias(k) for k, c in _row_flags().items()])
    offending = save_table(flagged.filter(F.col("bad_date") | F.col("bad_amount")), "offending-cells")

    def first(flag: str) -> Column:
        return F.min(F.when(F.col(flag), F.struct("sheet_pos", "row_pos", "sheet"))).alias(flag)

    status = headers.select("path", "header_ok").join(offending.groupBy("path").agg(first("bad_date"), first("bad_amount")), "path", "left")
    reason = (
        F.when(~F.col("header_ok"), F.lit("bad_header"))
        .when(F.col("bad_date").isNotNull(), F.lit("bad_date"))
        .when(F.col("bad_amount").isNotNull(), F.lit("bad_amount"))
    )
    where = F.when(F.col("header_ok"), F.coalesce("bad_date", "bad_amount"))
    found = status.select("path", reason.alias("reason"), where["sheet"].alias("sheet"), where["row_pos"].alias("row_pos"))
    return found.filter(F.col("reason").isNotNull())


def accepted_headers(headers: DataFrame, rejects: DataFrame) -> DataFrame:
    """The saved headers of all workbooks that ``rejects`` doesn't list."""
    return save_table(headers.join(rejects.select("path"), "path", "left_anti"), "accepted-headers")


def typed_by_header(
    rows: DataFrame,
    headers: DataFrame,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    options: IngestOptions = DEFAULT_OPTIONS,
    complete: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Data rows of the workbooks in ``headers`` as ledger rows, only the complete ones if asked.

    ``keep`` names further columns of ``headers`` to carry along.
    """
    typed = _typed_columns(columns, options)
    names = ["path", *keep, "sheet", "sheet_pos", "row_pos", *typed]
    joined = rows.filter(F.col("row_pos") > 0).join(headers, "path")
    out = joined.select("path", *keep, "sheet", "sheet_pos", "row_pos", "cells", "width", *[c.alias(k) for k, c in typed.items()])
    return (out.filter(complete_row(columns.names())) if complete else out).select(names)


@dataclass
class Ingested:
    """Result of :func:`ingest_rows`: typed rows before and after the drop, and rejects."""

    typed: DataFrame
    complete: DataFrame
    rejects: DataFrame


def ingest_rows(rows: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS, options: IngestOptions = DEFAULT_OPTIONS) -> Ingested:
    """Type decoded rows by their workbook's header; rejected workbooks are listed and left out.

    Copies of a row count once.  They can't change which workbooks are
    rejected, so they are only removed on the way to the typed rows.
    """
    headers = workbook_headers(rows, columns)
    rejects = row_rejects(rows, headers)
    accepted = accepted_headers(headers, rejects)
    typed, complete = (typed_by_header(distinct_rows(rows), accepted, columns, options, c) for c in (False, True))
    return Ingested(typed, complete, rejects)


def union_sheets(rows: DataFrame, sheets: Sequence[str], dedupe: bool = True) -> DataFrame:
    """Stack the requested sheets of every workbook by position, repeats kept.

    A workbook contributes only if it holds every requested sheet.  The first
    requested sheet's first row comes once as the header (``req_pos 0,
    row_pos 0``); after it, every other row of each requested occurrence,
    so a sheet named twice is stacked twice.  Later headers are not compared.
    """
    spark = rows.sparkSession
    if not sheets:
        return spark.createDataFrame([], "path string, req_pos int, row_pos bigint, cells array<struct<kind:string,num:double,text:string>>")
    base = distinct_rows(rows) if dedupe else rows
    request = spark.createDataFrame(list(enumerate(sheets)), "req_pos int, sheet string")
    wanted = base.join(F.broadcast(request), "sheet")
    needed = len(set(sheets))
    complete_paths = (
        base.filter(F.col("sheet").isin(*set(sheets)))
        .groupBy("path")
        .agg(F.count_distinct("sheet").alias("n"))
        .filter(F.col("n") == needed)
        .select("path")
    )
    keep = (F.col("row_pos") > 0) | (F.col("req_pos") == 0)
    return wanted.filter(keep).join(complete_paths, "path", "left_semi").select(
        "path", "req_pos", "row_pos", "cells"
    )


def stack_by_position(frames: Sequence[DataFrame], check_headers: bool = False) -> DataFrame:
    """Append frames loaded apart under the first one's column names, by position.

    This is how later sheets join the first: columns line up by place, not by
    name, and duplicates are kept.  With ``check_headers`` a frame whose
    column names differ from the first's raises ValueError instead of being
    silently misaligned.
    """
    if not frames:
        raise ValueError("nothing to stack")
    first = frames[0]
    out = first
    for other in frames[1:]:
        if check_headers and other.columns != first.columns:
            raise ValueError(f"columns {other.columns} differ from {first.columns}")
        out = out.union(other)
    return out


def data_cells(rows: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per cell of every data row (``row_pos > 0``) with its 0-based column."""
    base = distinct_rows(rows) if dedupe else rows
    return base.filter(F.col("row_pos") > 0).select(
        "path", "sheet", "row_pos", "date1904", F.posexplode("cells").alias("col", "cell")
    ).withColumn("col", F.col("col").cast("int"))


def cell_kinds(rows: DataFrame) -> DataFrame:
    """Every data cell converted by its kind; the fields of other kinds stay null."""
    cells = data_cells(rows)
    values = conv.cell_values(F.col("cell"), F.col("date1904"))
    return cells.select(
        "path", "sheet", "row_pos", "col", F.col("cell")["kind"].alias("kind"),
        *[c.alias(k) for k, c in values.items()],
    )


def amount_overflow_cells(rows: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Data cells in each workbook's amount column that cannot be stored as money."""
    base = distinct_rows(rows)
    amount_pos = base.filter((F.col("sheet_pos") == 0) & (F.col("row_pos") == 0)).select(
        "path",
        (F.array_position(F.transform("cells", lambda c: c["text"]), F.lit(columns.amount)) - 1)
        .cast("int")
        .alias("pos"),
    ).filter(F.col("pos") >= 0)
    cell = F.get(F.col("cells"), F.col("pos"))
    kind = cell["kind"]
    is_number = kind.isin(*conv.NUMBER_KINDS)
    overflow = is_number & cell["text"].try_cast("double").isNotNull() & conv.money_from_text(cell["text"]).isNull()
    bad = kind.isin("string", "bool", "datetime", "duration") | overflow
    return (
        base.filter(F.col("row_pos") > 0)
        .join(amount_pos, "path")
        .filter(cell.isNotNull() & bad)
        .select("path", "sheet", "row_pos", kind.alias("kind"), cell["text"].alias("text"))
    )
