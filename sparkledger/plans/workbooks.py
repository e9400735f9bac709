"""Workbook folder jobs: list, decode and combine ledger workbooks, then report.

Each job takes a session and the folder holding ``workbook_files.parquet``, a
binary file listing of the workbook folder (``spark.read.format("binaryFile")``
gives the same table for a live folder; see
:func:`sparkledger.sources.workbooks.read_workbook_files`).

Combining jobs decode every workbook once and write the decoded rows to a
new folder under the session's checkpoint folder; the ledger, the rejects
list and any report are computed from that table, so no workbook is parsed
twice and a lost executor never forces a re-parse of finished work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.functions.periods import Grain
from sparkledger.operators import reports
from sparkledger.operators.combine import Combined, combine_decoded, version_changes
from sparkledger.operators.ingest import IngestOptions
from sparkledger.schema import LEDGER_SCHEMA, MONTH_SHEETS
from sparkledger.session import fresh_work_dir
from sparkledger.sources import workbooks as wb
from sparkledger.sources.storage import read_csv, write_csv, write_parquet


def files_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/workbook_files.parquet"


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files_path(folder))


def latest_workbook_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest saved version of each workbook path, with the number of versions."""
    return wb.workbook_versions(load_files(spark, folder))


def xlsx_list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The sheets of every readable workbook (newest versions) in workbook order."""
    return wb.list_sheets(wb.newest_versions(load_files(spark, folder)))


@dataclass
class Staged:
    """Decoded workbooks written once to ``folder/decoded``."""

    folder: str
    decoded: DataFrame


def stage_decoded(spark: SparkSession, files: DataFrame, sheets: Sequence[str] = MONTH_SHEETS) -> Staged:
    """Decode the newest version of every workbook once and keep the rows as a table."""
    out = fresh_work_dir(spark, "workbooks")
    write_parquet(wb.decode_workbooks(wb.newest_versions(files), sheets), f"{out}/decoded")
    return Staged(out, spark.read.parquet(f"{out}/decoded"))


def xlsx_decode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row of each workbook's month sheets; unreadable files are listed apart."""
    staged = stage_decoded(spark, load_files(spark, folder))
    issues = wb.workbook_issues(staged.decoded)
    write_parquet(issues.filter(issues.reason == "not_a_workbook").select("path"), f"{staged.folder}/unreadable")
    return wb.decoded_rows(staged.decoded)


def workbook_sheet_rows_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of workbooks whose tables start anywhere in their sheets and may hold blank rows.

    Rows count from the sheet's first used row and cells from its leftmost
    used column; formats without a value don't count as use.
    """
    files = spark.read.parquet(f"{folder.rstrip('/')}/spaced_workbooks.parquet")
    return wb.decoded_rows(stage_decoded(spark, files).decoded)


def xlsx_header_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and declared types from the first row of each workbook's January sheet."""
    decoded = wb.decode_workbooks(wb.newest_versions(load_files(spark, folder)), ["Jan"], sheet_rows=1)
    return wb.header_schema(decoded)


def _combine(
    spark: SparkSession,
    folder: str,
    sheets: Sequence[str] = MONTH_SHEETS,
    options: IngestOptions = IngestOptions(),
    check_headers: bool = False,
) -> tuple[Staged, Combined]:
    staged = stage_decoded(spark, load_files(spark, folder), sheets)
    return staged, combine_decoded(staged.decoded, options=options, check_headers=check_headers)


def _saved_ledger(spark: SparkSession, staged: Staged, combined: Combined) -> DataFrame:
    """The ledger, worked out from the rejects list once that is written."""
    write_parquet(combined.rejects, f"{staged.folder}/rejects")
    return combined.ledger_without(spark.read.parquet(f"{staged.folder}/rejects"))


def _write_outputs(spark: SparkSession, staged: Staged, combined: Combined) -> DataFrame:
    """Write the rejects list and the ledger table; return the ledger read back."""
    write_parquet(_saved_ledger(spark, staged, combined), f"{staged.folder}/ledger")
    return spark.read.parquet(f"{staged.folder}/ledger")


def combine_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all twelve month sheets of every workbook into one typed ledger."""
    staged, combined = _combine(spark, folder)
    return _write_outputs(spark, staged, combined)


def combine_workbooks_check_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Combine with header checking: a later sheet with other column names rejects its workbook."""
    staged, combined = _combine(spark, folder, check_headers=True)
    write_parquet(combined.header_mismatches, f"{staged.folder}/header_mismatches")
    return _write_outputs(spark, staged, combined)


def combine_workbooks_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Combine with the legacy cent-truncating and half-day-shifted conversions."""
    staged, combined = _combine(spark, folder, options=IngestOptions(cents="truncate", day="nearest"))
    return _write_outputs(spark, staged, combined)


# Sheets read by the selected-sheets job: June first (its header rules), January, June again.
SELECTED_SHEETS = ("Jun", "Jan", "Jun")


def combine_selected_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Combine only June, January and June again, in that order."""
    staged, combined = _combine(spark, folder, sheets=SELECTED_SHEETS)
    return _write_outputs(spark, staged, combined)


def workbook_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks the folder combine rejects, with the reason and the sheet at fault."""
    _, combined = _combine(spark, folder)
    return combined.rejects


def workbook_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Later month sheets whose header row differs from January's, in accepted workbooks."""
    _, combined = _combine(spark, folder)
    return combined.header_mismatches


def combine_workbooks_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the folder and store the ledger as a Parquet table, refusing to overwrite."""
    staged, combined = _combine(spark, folder)
    return _write_outputs(spark, staged, combined)


CSV_LEDGER_SCHEMA = T.StructType([T.StructField("path", T.StringType())] + list(LEDGER_SCHEMA.fields))


def combine_workbooks_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the folder and export the ledger as CSV with exact amounts."""
    staged, combined = _combine(spark, folder)
    write_csv(_saved_ledger(spark, staged, combined), f"{staged.folder}/ledger-csv")
    return read_csv(spark, f"{staged.folder}/ledger-csv", CSV_LEDGER_SCHEMA)


def workbooks_to_monthly_net(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the folder, store the ledger, then report the monthly net."""
    staged, combined = _combine(spark, folder)
    return reports.net(_write_outputs(spark, staged, combined), Grain.MONTHLY)


def workbooks_to_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the folder, store the ledger, then summarise each account and currency."""
    staged, combined = _combine(spark, folder)
    return reports.summarize(_write_outputs(spark, staged, combined))


def workbook_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that each re-save of a workbook added to or removed from the ledger."""
    files = load_files(spark, folder).filter(F.col("path").endswith(wb.WORKBOOK_SUFFIX))
    # Every version is combined as a workbook of its own, named by its path and time.
    micros = F.unix_micros("modificationTime").cast("string")
    named = wb.spread_workbooks(files.select(F.concat_ws("|", micros, "path").alias("path"), "content"))
    out = fresh_work_dir(spark, "workbook-versions")
    write_parquet(wb.decode_workbooks(named.dropDuplicates(["path"])), f"{out}/decoded")
    staged = Staged(out, spark.read.parquet(f"{out}/decoded"))
    ledger = _saved_ledger(spark, staged, combine_decoded(staged.decoded))
    time = F.timestamp_micros(F.substring_index("path", "|", 1).cast("long"))
    rows = ledger.withColumn("modificationTime", time).withColumn("path", F.expr("substring(path, instr(path, '|') + 1)"))
    return version_changes(rows, files)


LATEST_WORKBOOK_VERSIONS_SQL = """
SELECT path, CAST(max(modificationTime) AS TIMESTAMP) AS modificationTime, arg_max(length, modificationTime) AS length,
       count(*) AS versions
FROM workbook_files WHERE suffix(path, '.xlsx')
GROUP BY path
"""
