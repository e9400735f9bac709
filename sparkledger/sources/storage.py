"""Reading and writing the ledger table as Parquet or CSV.

Writes refuse to touch a folder that already holds data unless the caller
asks to replace it (``mode="overwrite"``), which then replaces the folder
whole.  CSV output keeps text exactly: no trimming of white space, doubled
quotes inside quoted fields, line breaks kept, an empty string written as
``""`` and a null as an empty field, dates in ISO form and amounts as plain
decimals, never in exponent form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.schema import DEFAULT_COLUMNS, LEDGER_SCHEMA, LedgerColumns
from sparkledger.session import fresh_work_dir

# Rows in one CSV file at most: a file whose values may hold line breaks is read by one task.
CSV_FILE_ROWS = 1_000_000

WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")

# CSV dialect of the ledger files: header line, commas, double quotes with
# doubled quotes inside, ISO dates, no trimming of white space.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# A null is written as an empty unquoted field and an empty string as ``""``.
# The reader sees an empty unquoted field as :data:`NULL_MARK`, which then
# maps to null, while ``""`` stays an empty string.  Writing refuses a text
# value equal to the mark, so a round trip is exact or fails loudly.
NULL_MARK = "\u0000"
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARK, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    return mode


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet ledger table (a file or a folder) lazily."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet folder; fails on existing data unless ``mode`` says otherwise."""
    df.write.mode(_check_mode(mode)).parquet(path)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Later jobs reuse the rows even if executors are lost, and Spark knows the
    table's size when it plans joins with it.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def csv_ready(df: DataFrame, float32: bool = False, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Cast every column to the text the CSV file will hold.

    Decimals are written in plain form (a decimal's string form never uses an
    exponent).  With ``float32`` the amount is first
    turned into its nearest 32-bit float and written with the shortest digits
    that read back as that same float.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if float32 and field.name == columns.amount:
            f = c.cast("float")
            # A float's string form may use an exponent; write the double with
            # the same value as a plain decimal instead.
            out.append(f.cast("double").cast("decimal(38,10)").cast("string").alias(field.name))
        elif isinstance(field.dataType, T.DecimalType):
            out.append(c.cast("string").alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            clash = F.raise_error(F.lit(f"column {field.name} holds the reserved CSV null mark"))
            out.append(F.when(c == F.lit(NULL_MARK), clash).otherwise(c).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    float32: bool = False,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    file_rows: int = CSV_FILE_ROWS,
) -> None:
    """Write ``df`` as a folder of CSV files of at most ``file_rows`` rows, each with one header line."""
    if float32:
        columns.require(df, "amount")
    writer = csv_ready(df, float32, columns).write.mode(_check_mode(mode)).options(**CSV_WRITE_OPTIONS)
    writer.option("maxRecordsPerFile", file_rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = LEDGER_SCHEMA) -> DataFrame:
    """Read a CSV ledger folder back with the given names and types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
