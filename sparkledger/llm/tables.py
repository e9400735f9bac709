"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkledger.session import fresh_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    The table outlives lost executors, and Spark knows its size, so that its
    own size check decides whether a join broadcasts it.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
