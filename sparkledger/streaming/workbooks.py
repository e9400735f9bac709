"""Keep the combined ledger current as workbook files arrive and are re-saved.

The input is a stream of file versions (``path``, ``modificationTime``,
``content``), such as ``spark.readStream.format("binaryFile")`` over the
workbook folder.  Every micro-batch decodes the newest version of each
path it holds and appends, under ``<out>``:

* ``versions/``: one row per applied version, with the reject reason or null;
* ``rows/``: the combined ledger rows of each accepted version.

Nothing is rewritten or deleted.  :func:`snapshot` compacts the state so far
into one table that later reads start from.  Each batch writes new folders
``epoch=<batch id>/attempt=<random id>``; a batch replayed after a failure
writes another attempt, and readers use one attempt per epoch, of those with a
commit record, which is written last.  The current ledger is the
rows of each path's newest version when that version was accepted, so a
newer version replaces all rows of an older one and a rejected newest
version removes the path.  Progress lives in the query checkpoint, so a
stopped job resumes without losing or re-applying a version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkledger.operators.combine import combine_decoded
from sparkledger.operators.ingest import DEFAULT_OPTIONS, IngestOptions
from sparkledger.schema import DEFAULT_COLUMNS, LEDGER_SCHEMA, MONTH_SHEETS
from sparkledger.sources import workbooks as wb
from sparkledger.streaming.commits import commit, committed, saved

_BATCH = "epoch long, attempt string"
_LEDGER = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA)
# What a batch saves, and a snapshot under the same names.
TABLES = {
    "versions": f"path string, modificationTime timestamp, reason string, sheet string, {_BATCH}",
    "rows": f"path string, {_LEDGER}, modificationTime timestamp, {_BATCH}",
}


def combined_versions(
    batch: DataFrame, out: str, tag: str, sheets: Sequence[str] = MONTH_SHEETS, options: IngestOptions = DEFAULT_OPTIONS
) -> tuple[DataFrame, DataFrame]:
    """The newest version of each path in ``batch`` with its verdict, and the ledger rows of accepted ones.

    Decoded rows are kept under ``out``, so that no workbook is decoded twice.
    """
    newest = wb.newest_versions(batch.select("path", "modificationTime", "length", "content"))
    times = newest.select("path", "modificationTime")
    wb.decode_workbooks(newest, sheets).write.parquet(f"{out}/decoded/{tag}")
    combined = combine_decoded(batch.sparkSession.read.schema(wb.DECODED_SCHEMA).parquet(f"{out}/decoded/{tag}"), options=options)
    return times.join(combined.rejects, "path", "left"), combined.ledger_without(combined.rejects, about=times)


def apply_versions(
    batch: DataFrame,
    out: str,
    epoch: int,
    sheets: Sequence[str] = MONTH_SHEETS,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> None:
    """Decode and combine one batch of file versions and append the results under ``out``."""
    tag = f"epoch={epoch:012d}/attempt=a{uuid.uuid4().hex}"
    versions, rows = combined_versions(batch, out, tag, sheets, options)
    rows.write.parquet(f"{out}/rows/{tag}")
    versions.write.parquet(f"{out}/versions/{tag}")
    commit(batch.sparkSession, out, tag)


def start_batches(
    versions: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None], available_now: bool = True
) -> StreamingQuery:
    """Start handing the file-version stream ``versions`` to ``apply``, batch by batch."""
    xlsx_only = versions.filter(F.col("path").endswith(wb.WORKBOOK_SUFFIX))
    columns = xlsx_only.select("path", "modificationTime", "length", "content")
    writer = columns.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_workbook_ingest(
    versions: DataFrame,
    out: str,
    checkpoint: str,
    sheets: Sequence[str] = MONTH_SHEETS,
    options: IngestOptions = DEFAULT_OPTIONS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying the file-version stream ``versions`` to the ledger under ``out``."""
    return start_batches(versions, checkpoint, lambda batch, epoch: apply_versions(batch, out, epoch, sheets, options), available_now)


def _chosen(df: DataFrame, attempts: DataFrame) -> DataFrame:
    return df.join(attempts, ["epoch", "attempt"], "left_semi")


def _newest_snapshot(spark: SparkSession, out: str) -> tuple[int, DataFrame, DataFrame] | None:
    """The newest complete snapshot: its epoch, versions and rows."""
    newest = committed(spark, f"{out}/snapshot-versions").agg(F.max(F.struct("epoch", "attempt"))).first()[0]
    if newest is None:
        return None
    pick = (F.col("epoch") == F.lit(newest["epoch"])) & (F.col("attempt") == F.lit(newest["attempt"]))
    versions, rows = (saved(spark, f"{out}/snapshot-{part}", kind).filter(pick) for part, kind in TABLES.items())
    return newest["epoch"], versions, rows


def _applied(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Every applied version verdict and ledger row since the newest snapshot (snapshot included)."""
    attempts = committed(spark, out)
    versions, rows = (_chosen(saved(spark, f"{out}/{part}", kind), attempts) for part, kind in TABLES.items())
    snap = _newest_snapshot(spark, out)
    if snap is not None:
        epoch, snap_versions, snap_rows = snap
        versions = snap_versions.unionByName(versions.filter(F.col("epoch") > F.lit(epoch)))
        rows = snap_rows.unionByName(rows.filter(F.col("epoch") > F.lit(epoch)))
    return versions, rows


def _latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("path").agg(
        F.max_by(F.struct("modificationTime", "reason", "sheet", "epoch", "attempt"), "modificationTime").alias("v")
    ).select("path", "v.*")


def _current(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    versions, rows = _applied(spark, out)
    latest = _latest_versions(versions)
    accepted = latest.filter(F.col("reason").isNull()).select("path", "modificationTime", "epoch", "attempt")
    ledger = rows.join(accepted, ["path", "modificationTime", "epoch", "attempt"], "left_semi")
    return latest, ledger


def current_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger as of the last applied batch: rows of each path's newest accepted version."""
    _, ledger = _current(spark, out)
    return ledger.select("path", *DEFAULT_COLUMNS.names())


def current_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Paths whose newest version was rejected, with the reason and the sheet at fault."""
    latest, _ = _current(spark, out)
    return latest.filter(F.col("reason").isNotNull()).select("path", "modificationTime", "reason", "sheet")


def snapshot(spark: SparkSession, out: str) -> int | None:
    """Write the current state as a snapshot; later reads start from it.

    The snapshot holds each path's newest verdict and the rows of accepted
    newest versions, tagged with the newest applied epoch, so readers combine
    it with later epochs only instead of the whole history.  Older epochs stay
    on disk untouched.  Returns the epoch the snapshot covers,
    or None, having written nothing, if no version has been applied yet.
    """
    versions, _ = _applied(spark, out)
    top = versions.agg(F.max("epoch")).first()[0]
    if top is None:
        return None
    latest, ledger = _current(spark, out)
    tag = f"epoch={top:012d}/attempt=a{uuid.uuid4().hex}"
    ledger.drop("epoch", "attempt").write.parquet(f"{out}/snapshot-rows/{tag}")
    latest.drop("epoch", "attempt").write.parquet(f"{out}/snapshot-versions/{tag}")
    commit(spark, f"{out}/snapshot-versions", tag)
    return top
