"""Combine decoded workbooks into the ledger, with the list of rejected workbooks.

A workbook is rejected whole, with the first reason that applies in
:data:`REASONS` order: unreadable, a requested sheet missing (``sheet`` names
the first), an empty first sheet, a bad header, a bad date or a bad amount
(``sheet`` names where the first one is).  With header checking on, a later
requested sheet whose first row differs from the first sheet's rejects an
otherwise accepted workbook as ``bad_header`` instead of being stacked by
position under the wrong names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.operators.ingest import (
    DEFAULT_OPTIONS,
    REJECT_REASONS,
    IngestOptions,
    accepted_headers,
    row_rejects,
    typed_by_header,
    workbook_headers,
)
from sparkledger.schema import DEFAULT_COLUMNS, LedgerColumns
from sparkledger.sources.workbooks import ISSUES, workbook_issues

# Reject reasons in the order the first that applies is chosen.
REASONS = (*ISSUES, *REJECT_REASONS)


@dataclass
class Combined:
    """The rejects, the mismatched headers, and what the ledger is made from."""

    rows: DataFrame
    headers: DataFrame
    rejects: DataFrame
    header_mismatches: DataFrame
    columns: LedgerColumns
    options: IngestOptions

    @property
    def ledger(self) -> DataFrame:
        """The ledger, with ``path``."""
        return self.ledger_without(self.rejects)

    def ledger_without(self, rejects: DataFrame, about: DataFrame | None = None) -> DataFrame:
        """The ledger, given a saved copy of the rejects so that they aren't worked out again.

        ``about`` may have further columns for each ``path``, which every ledger row gets.
        """
        headers = self.headers if about is None else self.headers.join(about, "path")
        keep = [] if about is None else [c for c in about.columns if c != "path"]
        found = typed_by_header(self.rows, accepted_headers(headers, rejects), self.columns, self.options, True, keep)
        return found.select("path", *self.columns.names(), *self.options.extra_columns, *keep)


def _header_names(cells_col: str = "cells"):
    return F.transform(F.col(cells_col), lambda c: F.coalesce(c["text"], F.lit("")))


def header_mismatches(rows: DataFrame) -> DataFrame:
    """Later requested sheets whose first row differs from the first sheet's, name by name."""
    heads = rows.filter(F.col("row_pos") == 0).select("path", "sheet", "sheet_pos", _header_names().alias("names"))
    first = heads.filter(F.col("sheet_pos") == 0).select("path", F.col("names").alias("expected"))
    later = heads.filter(F.col("sheet_pos") > 0)
    return (
        later.join(first, "path")
        .filter(~(F.col("names") == F.col("expected")))
        .select("path", "sheet", "expected", F.col("names").alias("found"))
        .dropDuplicates(["path", "sheet"])
    )


def _ranked(df: DataFrame) -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason"))
    return df.select("path", F.struct(rank.alias("rank"), "reason", "sheet").alias("r"))


def combine_decoded(
    decoded: DataFrame,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    options: IngestOptions = DEFAULT_OPTIONS,
    check_headers: bool = False,
) -> Combined:
    """Combine a :func:`sparkledger.sources.workbooks.decode_workbooks` result."""
    # An unreadable workbook may have given rows before its issue; the rejects hold its path.
    rows = decoded.filter(F.col("issue").isNull()).drop("issue")
    headers = workbook_headers(rows, columns)
    candidates = [_ranked(workbook_issues(decoded)), _ranked(row_rejects(rows, headers).select("path", "reason", "sheet"))]
    rejects = (
        candidates[0].unionByName(candidates[1])
        .groupBy("path")
        .agg(F.min("r").alias("r"))
        .select("path", F.col("r")["reason"].alias("reason"), F.col("r")["sheet"].alias("sheet"))
    )
    mismatches = header_mismatches(rows).join(rejects.select("path"), "path", "left_anti")
    if check_headers:
        extra = mismatches.select("path").distinct().select(
            "path", F.lit("bad_header").alias("reason"), F.lit(None).cast("string").alias("sheet")
        )
        rejects = rejects.unionByName(extra)
    return Combined(rows, headers, rejects, mismatches, columns, options)


def version_changes(rows: DataFrame, versions: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Transactions that each version of a workbook added to or removed from the one before it.

    ``rows`` are the ledger rows of every version, ``versions`` every ``path``
    and ``modificationTime``, also of versions without rows.  ``change`` is a
    transaction's copies in the later version minus those in the earlier one,
    never 0.  Each row counts for its own version and against the next, so
    copies are added up before the one shuffle of the rows.
    """
    by_time = Window.partitionBy("path").orderBy("modificationTime")
    around = versions.select("path", "modificationTime").distinct().select(
        "path",
        "modificationTime",
        F.lag("modificationTime").over(by_time).alias("before"),
        F.lead("modificationTime").over(by_time).alias("after"),
    )
    own = F.when(F.col("before").isNotNull(), F.struct(F.col("modificationTime").alias("at"), F.lit(1).alias("n")))
    following = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("at"), F.lit(-1).alias("n")))
    return (
        rows.join(around, ["path", "modificationTime"])
        .select("path", *columns.names(), F.explode(F.array_compact(F.array(own, following))).alias("c"))
        .groupBy("path", F.col("c.at").alias("modificationTime"), *columns.names())
        .agg(F.sum("c.n").alias("change"))
        .filter(F.col("change") != 0)
    )
