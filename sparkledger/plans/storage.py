"""Storage jobs: write the ledger as Parquet or CSV and read it back.

Output goes to a new folder under the session's checkpoint folder (a shared
file system on a cluster).  Each job returns the table read back from the
files it wrote, so the result shows exactly what storage preserved.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.plans.reports import ledger_path
from sparkledger.schema import LEDGER_SCHEMA
from sparkledger.session import fresh_work_dir
from sparkledger.sources.storage import read_csv, read_ledger, write_csv, write_parquet


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, ledger_path(folder))


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger to a new Parquet folder and read it back."""
    out = fresh_work_dir(spark, "ledger-parquet")
    write_parquet(_ledger(spark, folder), out)
    return read_ledger(spark, out)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger as CSV with a header line and read it back with its types."""
    out = fresh_work_dir(spark, "ledger-csv")
    write_csv(_ledger(spark, folder), out)
    return read_csv(spark, out, LEDGER_SCHEMA)


FLOAT32_LEDGER_SCHEMA = T.StructType(
    [f if f.name != "Jumlah" else T.StructField("Jumlah", T.FloatType()) for f in LEDGER_SCHEMA.fields]
)


def csv_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger as CSV with amounts as 32-bit floats, the legacy export format."""
    out = fresh_work_dir(spark, "ledger-csv-float32")
    write_csv(_ledger(spark, folder), out, float32=True)
    return read_csv(spark, out, FLOAT32_LEDGER_SCHEMA)


def ledger_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Show that a second write is refused and that replacing leaves only the new rows.

    The ledger is written to a new folder; writing it again without asking
    to replace must fail and leave the folder as it was; then the 2025 rows
    replace the folder whole.  Returns the folder read back at the end.
    """
    ledger = _ledger(spark, folder)
    out = fresh_work_dir(spark, "ledger-modes")
    write_parquet(ledger, out)
    files_before = sorted(spark.read.parquet(out).inputFiles())
    try:
        write_parquet(ledger, out)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"writing into {out} again was not refused")
    if sorted(spark.read.parquet(out).inputFiles()) != files_before:
        raise RuntimeError(f"refused write changed {out}")
    in_2025 = ledger.filter(
        (F.col("Tarikh") >= F.lit("2025-01-01").cast("date")) & (F.col("Tarikh") < F.lit("2026-01-01").cast("date"))
    )
    write_parquet(in_2025, out, mode="overwrite")
    return read_ledger(spark, out)


LEDGER_COLUMNS_SQL = "Tarikh, Keterangan, Kategori, Akaun, Wang, Jumlah"

PARQUET_ROUNDTRIP_SQL = f"SELECT {LEDGER_COLUMNS_SQL} FROM ledger_entries"
CSV_ROUNDTRIP_SQL = PARQUET_ROUNDTRIP_SQL
CSV_FLOAT32_SQL = "SELECT Tarikh, Keterangan, Kategori, Akaun, Wang, CAST(Jumlah AS FLOAT) AS Jumlah FROM ledger_entries"
LEDGER_WRITE_MODES_SQL = (
    f"SELECT {LEDGER_COLUMNS_SQL} FROM ledger_entries WHERE Tarikh >= DATE '2025-01-01' AND Tarikh < DATE '2026-01-01'"
)
