"""Keep period nets current as workbooks arrive and are re-saved.

Every batch of file versions is reduced to daily totals for each workbook.
They are compared with those of the workbook's version before it, and only
the account, currency and day totals that differ are written anew.  Any
period's net follows from the daily totals, so a re-save costs as much as the
transactions it changed, not as much as the ledger.

Under ``<out>`` each batch adds a folder ``epoch=N/attempt=id`` to

* ``versions``: the applied versions, with the reject reason or null;
* ``workbook-days``: the daily totals of each accepted version;
* ``totals``: the new totals of the days that changed.

A batch reads what earlier batches have recorded as saved, never its own
earlier attempts, so a repeated batch gives the same totals again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkledger.functions.periods import ALL_GRAINS, Grain
from sparkledger.operators.ingest import DEFAULT_OPTIONS, IngestOptions
from sparkledger.operators.reports import net_all_grains
from sparkledger.schema import MONTH_SHEETS
from sparkledger.sources.storage import save_table
from sparkledger.streaming.commits import commit, committed, saved
from sparkledger.streaming.workbooks import TABLES, combined_versions, start_batches

DAY = ["Akaun", "Wang", "Tarikh"]
_BATCH = "epoch long, attempt string"
_TOTAL = "Akaun string, Wang string, Tarikh date, Jumlah decimal(20,2), n_rows long"
VERSIONS = TABLES["versions"]
WORKBOOK_DAYS = f"path string, {_TOTAL}, {_BATCH}"
TOTALS = f"{_TOTAL}, {_BATCH}"


def _earlier(spark: SparkSession, out: str, table: str, schema: str, epoch: int | None = None) -> DataFrame:
    """A table's rows from recorded attempts, those before ``epoch`` if one is given."""
    attempts = committed(spark, out)
    if epoch is not None:
        attempts = attempts.filter(F.col("epoch") < epoch)
    return saved(spark, f"{out}/{table}", schema).join(attempts, ["epoch", "attempt"], "left_semi")


def apply_changes(
    batch: DataFrame, out: str, epoch: int, sheets: Sequence[str] = MONTH_SHEETS, options: IngestOptions = DEFAULT_OPTIONS
) -> None:
    """Apply a batch of file versions to the stored daily totals; versions older than the one applied last are ignored."""
    spark, tag = batch.sparkSession, f"epoch={epoch:012d}/attempt=a{uuid.uuid4().hex}"
    versions, rows = combined_versions(batch, out, tag, sheets, options)
    last = _earlier(spark, out, "versions", VERSIONS, epoch).groupBy("path").agg(F.max(F.struct("modificationTime", "epoch")).alias("last"))
    before = save_table(versions.join(last, "path", "left"), "applied-versions")
    fresh = before.filter(F.coalesce(F.col("modificationTime") > F.col("last.modificationTime"), F.lit(True)))
    fresh.drop("last").write.parquet(f"{out}/versions/{tag}")

    totals = (F.sum("Jumlah").cast("decimal(20,2)").alias("Jumlah"), F.sum("n_rows").alias("n_rows"))
    new = rows.withColumn("n_rows", F.lit(1).cast("long")).groupBy("path", *DAY).agg(*totals)
    new.join(fresh.select("path"), "path", "left_semi").write.parquet(f"{out}/workbook-days/{tag}")
    new = spark.read.schema(f"path string, {_TOTAL}").parquet(f"{out}/workbook-days/{tag}").drop("path")
    replaced = fresh.select("path", F.col("last.epoch").alias("epoch"))
    old = _earlier(spark, out, "workbook-days", WORKBOOK_DAYS, epoch).join(replaced, ["path", "epoch"], "left_semi")
    old = old.select(*DAY, (-F.col("Jumlah")).alias("Jumlah"), (-F.col("n_rows")).alias("n_rows"))
    change = new.unionByName(old).groupBy(DAY).agg(*totals).filter("Jumlah != 0 or n_rows != 0")
    change = save_table(change, "changed-days")

    stored = _newest_totals(_earlier(spark, out, "totals", TOTALS, epoch).join(change.select(DAY), DAY, "left_semi"))
    change.unionByName(stored).groupBy(DAY).agg(*totals).write.parquet(f"{out}/totals/{tag}")
    commit(spark, out, tag)


def _newest_totals(totals: DataFrame) -> DataFrame:
    newest = totals.groupBy(DAY).agg(F.max(F.struct("epoch", "Jumlah", "n_rows")).alias("t"))
    return newest.select(*DAY, "t.Jumlah", "t.n_rows")


def start_nets(
    versions: DataFrame, out: str, checkpoint: str, sheets: Sequence[str] = MONTH_SHEETS, options: IngestOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Start applying the file-version stream ``versions`` to the totals under ``out``, up to what has arrived."""
    return start_batches(versions, checkpoint, lambda batch, epoch: apply_changes(batch, out, epoch, sheets, options))


def current_nets(spark: SparkSession, out: str, grains: Iterable[Grain | str] = ALL_GRAINS) -> DataFrame:
    """The nets of all periods as of the last applied batch; a period without a transaction has no row."""
    days = _newest_totals(_earlier(spark, out, "totals", TOTALS)).filter("n_rows > 0")
    return net_all_grains(days.drop("n_rows"), grains)


def rejected_workbooks(spark: SparkSession, out: str) -> DataFrame:
    """Paths whose newest version was rejected and so adds nothing, with the reason and the sheet at fault."""
    about = F.max(F.struct("modificationTime", "reason", "sheet")).alias("v")
    newest = _earlier(spark, out, "versions", VERSIONS).groupBy("path").agg(about)
    return newest.filter("v.reason is not null").select("path", "v.*")
