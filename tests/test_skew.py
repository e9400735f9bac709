"""One workbook holds most rows: its rows are split over tasks when headers are too many to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkledger.operators.combine import combine_decoded
from sparkledger.operators.ingest import ingest_rows
from sparkledger.schema import LEDGER_NAMES, SHEET_ROWS_SCHEMA

# No broadcasts, and limits as small as the test's table.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def no_broadcasts(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="module")
def one_large_workbook(spark, tmp_path_factory):
    """40 small workbooks and one with 20,000 transactions."""
    cell = lambda kind, num, text: F.struct(F.lit(kind).alias("kind"), num.alias("num"), text.alias("text"))
    text = lambda c: cell("string", F.lit(None).cast("double"), c)
    row = F.col("row_pos")
    data = F.array(
        cell("datetime", F.lit(45292.0), F.lit("45292")),
        text(F.concat(F.lit("made up "), F.sha2(row.cast("string"), 256))),
        *[text(F.lit(x)) for x in ("Makan", "Bank", "MYR")],
        cell("float", row.cast("double"), row.cast("string")),
    )
    header = F.array(*[text(F.lit(name)) for name in LEDGER_NAMES])
    sizes = spark.range(41).select(F.concat(F.lit("book-"), "id").alias("path"), F.when(F.col("id") == 7, 20_000).otherwise(20).alias("n"))
    rows = sizes.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n").cast("long"))).alias("row_pos"))
    cells = F.when(row == 0, header).otherwise(data).alias("cells")
    path = str(tmp_path_factory.mktemp("skew") / "rows")
    rows.select("path", F.lit("Jan").alias("sheet"), F.lit(0).alias("sheet_pos"), "row_pos", F.lit(False).alias("date1904"), cells).repartition(8).write.parquet(path)
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(path)


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["typed", "complete"])
def test_ingest_splits_a_dominant_workbook(spark, no_broadcasts, one_large_workbook, table):
    found = getattr(ingest_rows(one_large_workbook), table)
    assert "isFinalPlan=true" in (plan := _final_plan(found)) and "SortMergeJoin(skew=true)" in plan
    assert found.count() == 20_000 + 40 * 20


def test_combine_splits_a_dominant_workbook(spark, no_broadcasts, one_large_workbook):
    ledger = combine_decoded(one_large_workbook.withColumn("issue", F.lit(None).cast("string"))).ledger
    assert "SortMergeJoin(skew=true)" in _final_plan(ledger)
    assert ledger.count() == 20_000 + 40 * 20
