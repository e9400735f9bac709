"""Commit records: which attempt of each stream batch has been saved whole.

Spark moves a job's files into place one by one, so a crash can leave part of
an attempt.  A batch therefore ends by writing one small record that names
its attempt, and readers use recorded attempts only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def commit(spark: SparkSession, out: str, tag: str) -> None:
    """Record that everything under ``tag`` (``epoch=N/attempt=id``) has been saved."""
    epoch, attempt = (part.split("=")[1] for part in tag.split("/"))
    record = spark.range(1).select(F.lit(int(epoch)).cast("long").alias("epoch"), F.lit(attempt).alias("attempt"))
    record.coalesce(1).write.mode("append").parquet(f"{out}/{COMMITS}")


def saved(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, out: str) -> DataFrame:
    """One saved attempt for each epoch; they hold the same rows if there are several."""
    records = saved(spark, f"{out}/{COMMITS}", "epoch long, attempt string")
    return records.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
