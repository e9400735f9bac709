"""Keep ledger reports current while ledger rows stream in.

A report is a stateful streaming aggregation: Spark keeps the running sum,
count, maximum and minimum per key in its state store and records progress
in the query's checkpoint, so a stopped job restarts where it left off and
no row is lost or counted twice.  No watermark is set: a row dated long
before rows already seen still updates its period, since ledger entries
routinely arrive months late.  State therefore holds one entry per account,
currency and period, which grows with the calendar and the accounts, not
with the rows.  It is kept on the executors' disks with a bounded part in
memory, since a heap full of entries would leave little time but for garbage
collection.

After every micro-batch the report (complete, or only the changed keys in
update mode) is written to a new folder
``<out>/epoch=<batch id>/attempt=<random id>``.  Nothing is ever overwritten
or deleted: a batch replayed after a failure writes another attempt with the
same rows, and :func:`current_report` reads the newest values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkledger.functions.periods import DEFAULT_ANCHOR, Grain, period_start
from sparkledger.operators.reports import mean_to_cent
from sparkledger.schema import DEFAULT_COLUMNS, LEDGER_SCHEMA, LedgerColumns
from sparkledger.streaming.commits import commit, committed


def ledger_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Ledger rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def streaming_net(
    rows: DataFrame,
    grain: Grain | str = Grain.MONTHLY,
    *,
    ignore_category: str | None = None,
    columns: LedgerColumns = DEFAULT_COLUMNS,
    anchor: dt.date = DEFAULT_ANCHOR,
) -> DataFrame:
    """The running period net of a ledger stream (same rows and values as the batch net)."""
    if ignore_category is not None:
        rows = rows.filter(~F.col(columns.category).eqNullSafe(F.lit(ignore_category)))
    bucket = period_start(F.col(columns.date), grain, anchor).alias(columns.date)
    return rows.groupBy(columns.account, columns.currency, bucket).agg(
        F.sum(columns.amount).alias(columns.amount)
    )


def streaming_summary(rows: DataFrame, columns: LedgerColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The running account summary; the mean is derived from the kept sum and count."""
    a = F.col(columns.amount)
    agg = rows.groupBy(columns.account, columns.currency).agg(
        F.sum(a).alias("_sum"), F.count(a).alias("_n"), F.max(a).alias("Max"), F.min(a).alias("Min")
    )
    return agg.select(
        columns.account,
        columns.currency,
        F.col("_sum").alias(columns.amount),
        mean_to_cent(F.col("_sum"), F.col("_n")).alias("Mean"),
        "Max",
        "Min",
    )


OUTPUT_MODES = ("complete", "update")
_STORE = "spark.sql.streaming.stateStore"
# State on disk; all of an executor's state shares one bounded part of its memory.
STATE_CONF = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile use :data:`STATE_CONF`, except for what the session sets itself."""
    unset = [key for key in STATE_CONF if key not in spark.conf.getAll]
    for key in unset:
        spark.conf.set(key, STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def start_report(
    report: DataFrame,
    out: str,
    checkpoint: str,
    *,
    output_mode: str = "complete",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping ``report`` current under ``out``; progress is kept in ``checkpoint``.

    In ``complete`` mode every batch publishes the whole report.  In
    ``update`` mode a batch publishes only the keys whose values changed,
    which writes far less when the report has many keys; read it with
    :func:`current_report` and the report's key columns.

    State is kept as :data:`STATE_CONF` says unless the session sets these
    itself; a query that restarts keeps the kind of store it began with.
    """
    if output_mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {output_mode!r}; use one of {OUTPUT_MODES}")

    def publish(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch={epoch:012d}/attempt=a{uuid.uuid4().hex}"
        batch.write.parquet(f"{out}/{tag}")
        commit(batch.sparkSession, out, tag)

    writer = (
        report.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(report.sparkSession):
        return writer.start()


def current_report(spark: SparkSession, out: str, keys: list[str] | None = None) -> DataFrame:
    """The current report published by :func:`start_report`.

    Only attempts with a commit record count, so one that a crash cut short is
    never read.  Without ``keys`` (complete mode) the newest epoch is the report.
    With ``keys`` (update mode) each key's row is taken from the newest epoch
    that changed it.
    """
    attempts = committed(spark, out)
    published = spark.read.parquet(out).join(attempts, ["epoch", "attempt"], "left_semi")
    if keys is None:
        newest = attempts.agg(F.max(F.struct("epoch", "attempt"))).first()[0]
        if newest is None:
            raise ValueError(f"no report has been published under {out} yet")
        latest = (F.col("epoch") == F.lit(newest["epoch"])) & (F.col("attempt") == F.lit(newest["attempt"]))
        return published.filter(latest).drop("epoch", "attempt")
    # An epoch has one row for a key.  Column by column the newest values are
    # kept in a hash table; as one struct they would need a sort of all epochs.
    values = [c for c in published.columns if c not in (*keys, "epoch", "attempt")]
    return published.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])
