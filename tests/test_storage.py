"""Parquet and CSV storage keep every value; writes refuse to clobber data."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from sparkledger.plans import storage as plans
from sparkledger.schema import LEDGER_SCHEMA
from sparkledger.session import fresh_work_dir
from sparkledger.sources.storage import NULL_MARK, read_csv, write_csv, write_parquet
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (plans.parquet_roundtrip, plans.PARQUET_ROUNDTRIP_SQL),
    (plans.csv_roundtrip, plans.CSV_ROUNDTRIP_SQL),
    (plans.csv_float32, plans.CSV_FLOAT32_SQL),
    (plans.ledger_write_modes, plans.LEDGER_WRITE_MODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_storage_job_keeps_values(spark, data_dir, job, sql, folder):
    path = data_dir.replace("sf0.01", folder)
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(path), sql))


# Made-up rows for the test: blanks, padding, quotes, line breaks, null marks.
TRICKY = [
    (dt.date(2024, 1, 1), "", None, "  pad  ", 'a,"b"\nc', Decimal("0.00")),
    (dt.date(1900, 3, 1), None, "x", "\t tab", "日本 ", Decimal("-99999999.99")),
    (None, "\\N", "NULL", "", '"', None),
    (dt.date(1969, 12, 31), "null", " ", "​", "MYR", Decimal("131072.01")),
]


def test_csv_keeps_blanks_quotes_and_nulls(spark):
    df = spark.createDataFrame(TRICKY, LEDGER_SCHEMA)
    out = fresh_work_dir(spark, "csv-test")
    write_csv(df, out)
    back = read_csv(spark, out)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    headers = set()
    for f in glob.glob(os.path.join(out.replace("file:", ""), "*.csv")):
        with open(f, encoding="utf-8") as fh:
            headers.add(fh.readline().rstrip("\n"))
    assert headers == {"Tarikh,Keterangan,Kategori,Akaun,Wang,Jumlah"}


def test_csv_amounts_never_use_exponents(spark):
    df = spark.createDataFrame(TRICKY, LEDGER_SCHEMA)
    out = fresh_work_dir(spark, "csv-exp")
    write_csv(df, out)
    text = spark.read.text(out).collect()
    assert not any("E" in r.value.rsplit(",", 1)[-1] for r in text if r.value and r.value[0].isdigit())


def test_csv_refuses_the_null_mark(spark):
    df = spark.createDataFrame([(None, NULL_MARK, None, "a", "b", None)], LEDGER_SCHEMA)
    with pytest.raises(Exception):
        write_csv(df, fresh_work_dir(spark, "csv-mark"))


def test_second_write_fails_and_replace_replaces(spark):
    df = spark.createDataFrame(TRICKY, LEDGER_SCHEMA)
    out = fresh_work_dir(spark, "modes")
    write_parquet(df, out)
    with pytest.raises(AnalysisException):
        write_parquet(df, out)
    with pytest.raises(AnalysisException):
        write_csv(df, out)
    write_parquet(df.limit(1), out, mode="overwrite")
    assert spark.read.parquet(out).count() == 1


def test_unknown_mode_is_rejected(spark):
    df = spark.createDataFrame(TRICKY, LEDGER_SCHEMA)
    with pytest.raises(ValueError):
        write_parquet(df, fresh_work_dir(spark, "bad"), mode="clobber")


def test_float32_csv_reads_back_nearest_float(spark):
    df = spark.createDataFrame([TRICKY[3]], LEDGER_SCHEMA)
    out = fresh_work_dir(spark, "f32")
    write_csv(df, out, float32=True)
    back = read_csv(spark, out, plans.FLOAT32_LEDGER_SCHEMA).collect()[0]
    assert back.Jumlah == 131072.015625


def test_large_export_is_read_by_several_tasks(spark, tmp_path):
    ledger = spark.range(2500).selectExpr(
        "date'2024-01-01' as Tarikh", "concat('line\n', id) as Keterangan", "'x' as Kategori", "'Bank' as Akaun", "'MYR' as Wang", "cast(id as decimal(10,2)) as Jumlah"
    )
    write_csv(ledger.coalesce(1), str(tmp_path / "csv"), file_rows=1000)
    back = read_csv(spark, str(tmp_path / "csv"))
    assert len(back.inputFiles()) == 3 and back.rdd.getNumPartitions() == 3
    assert sorted(back.collect()) == sorted(ledger.collect())
