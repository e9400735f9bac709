"""Plan shapes: reports read only the columns they need, push filters to the scan,
shuffle once and run no Python; helpers for schemas and positional stacking."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.operators import reports
from sparkledger.operators.ingest import ingest_rows
from sparkledger.plans import decoded as dplans
from sparkledger.operators.ingest import stack_by_position
from sparkledger.plans import reports as plans
from sparkledger.plans import workbooks as wplans
from sparkledger.schema import schema_from_header
from sparkledger.sources import workbooks as wb


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [plans.net_monthly, plans.net_weekly, plans.ledger_summary, plans.net_excluding_transfers, plans.period_summary_monthly],
    ids=lambda j: j.__name__,
)
def test_report_plans_shuffle_once_without_python(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    assert text.count("Exchange (") == 1
    assert "Python" not in text and "ArrowEval" not in text
    assert "Keterangan" not in text


def test_transfer_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(plans.net_excluding_transfers(spark, data_dir))
    assert "PushedFilters: [Not(EqualNullSafe(Kategori,Pertukaran))]" in text


def test_all_grains_scan_once(spark, data_dir):
    text = plan_text(reports.net_all_grains(plans.load(spark, data_dir)))
    assert text.count("Scan parquet  (") == 1


def test_all_grains_move_daily_totals_before_summing_them(spark, data_dir):
    text = plan_text(reports.net_all_grains(plans.load(spark, data_dir)))
    above = text[: text.index("Generate (")]
    assert above.rindex("Exchange (") > above.rindex("HashAggregate (")


def test_schema_from_header():
    schema = schema_from_header(["Tarikh", "Keterangan", "Jumlah", "tarikh", "Nota"])
    assert [f.dataType for f in schema.fields] == [
        T.DateType(), T.StringType(), T.DecimalType(10, 2), T.StringType(), T.StringType()
    ]
    with pytest.raises(ValueError):
        schema_from_header(["Tarikh", ""])
    with pytest.raises(ValueError):
        schema_from_header(["Wang", "Wang"])


def test_stack_by_position(spark):
    a = spark.createDataFrame([("Bank", "MYR")], "Akaun string, Wang string")
    b = spark.createDataFrame([("USD", "Tunai")], "Wang string, Akaun string")
    stacked = stack_by_position([a, b, a])
    assert stacked.columns == ["Akaun", "Wang"]
    assert sorted(tuple(r) for r in stacked.collect()) == [("Bank", "MYR"), ("Bank", "MYR"), ("USD", "Tunai")]
    with pytest.raises(ValueError):
        stack_by_position([a, b], check_headers=True)


def test_workbook_contents_shuffle_once_without_sort(spark, data_dir):
    decoded = wb.decode_workbooks(wb.newest_versions(wplans.load_files(spark, data_dir)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        decoded.explain()
    text = out.getvalue()
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    # contents are read once and pass through a single exchange before decoding, below it the filter of old versions
    assert sum("content:binary" in line for line in text.splitlines() if "FileScan" in line) == 1
    above, below = text[: text.index("content:binary")].split("REPARTITION_BY_NUM")
    assert "Exchange" not in above.rsplit("\n", 1)[0] and "getbit" in below and "Exchange" not in below
    assert text.count("MapInArrow") == 1


def test_old_versions_are_dropped_where_they_are_read(spark, data_dir):
    files = wplans.load_files(spark, data_dir)
    many = files.filter(files.path.endswith(".xlsx")).select("path", "modificationTime", "content")
    older = many.withColumn("modificationTime", many.modificationTime - F.expr("interval 1 day"))
    kept = wb.without_old_versions(many.union(older), 2 * many.count())
    n_paths = many.select("path").distinct().count()
    assert n_paths <= kept.count() < 1.1 * n_paths
    newest = many.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    assert newest.join(kept, ["path", "modificationTime"], "left_anti").isEmpty()


def test_a_repeated_sheet_is_decoded_once(spark, data_dir):
    files = wb.newest_versions(wplans.load_files(spark, data_dir))
    decoded = wb.decode_workbooks(files, ["Jun", "Jan", "Jun"])
    text = plan_text(decoded)
    assert text.count("MapInArrow (") == 1 and "Generate (" in text
    counts = dict(decoded.filter("issue is null").groupBy("sheet_pos").count().collect())
    once = dict(wb.decode_workbooks(files, ["Jun", "Jan"]).filter("issue is null").groupBy("sheet_pos").count().collect())
    assert counts == {0: once[0], 1: once[1], 2: once[0]}


def test_decoded_ingest_runs_without_python_and_hash_dedupes(spark, data_dir):
    result = ingest_rows(dplans.load(spark, data_dir))
    text = plan_text(result.complete)
    assert "Python" not in text and "ArrowEval" not in text and "MapInArrow" not in text
    # copies are removed by a hash aggregate with a map-side partial step
    assert "HashAggregate" in text
