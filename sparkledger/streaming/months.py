"""Close each month's books as transactions stream in, and keep late arrivals apart.

A month closes on a fixed day of the next month.  Whether a transaction is in
time depends on its own date and arrival alone.  Each batch adds up what it
brings for every account, currency and month.  When a transaction arrives
after a month's closing time, the month's nets are published, once.
Later arrivals only count as late, and are listed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkledger.streaming.commits import commit, committed, saved

# Day of the next month on which a month closes, at midnight.
CLOSING_DAY = 6
KEYS = ["Akaun", "Wang", "Tarikh"]
_KEYS = "Akaun string, Wang string, Tarikh date"
_BATCH = "epoch long, attempt string"
PARTS = f"{_KEYS}, in_time boolean, Jumlah decimal(20,2), n_rows long, {_BATCH}"
CLOSED = f"{_KEYS}, Closed decimal(20,2), {_BATCH}"
NEWEST = f"arrived_at timestamp, {_BATCH}"


def closing_time(month: Column, day: int = CLOSING_DAY) -> Column:
    """When the month that starts on ``month`` closes, in microseconds since 1970 UTC."""
    return F.unix_date(F.date_add(F.add_months(month, 1), day - 1)).cast("long") * 86_400_000_000


def _recorded(spark: SparkSession, out: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    attempts = committed(spark, out)
    if before is not None:
        attempts = attempts.filter(F.col("epoch") < before)
    return saved(spark, f"{out}/{table}", schema).join(attempts, ["epoch", "attempt"], "left_semi")


def _newest_arrival(newest: DataFrame) -> int:
    """Microseconds since 1970, or a time before all others if nothing has arrived."""
    return newest.agg(F.coalesce(F.max(F.unix_micros("arrived_at")), F.lit(-(1 << 63)))).first()[0]


def apply_arrivals(batch: DataFrame, out: str, epoch: int, closing_day: int = CLOSING_DAY) -> None:
    """Add a batch of transactions (the ledger's columns and ``arrived_at``) and publish the months that have closed.

    Batches come in the order of ``arrived_at``.  Only earlier batches that
    were saved whole are read, so a repeated batch publishes the same again.
    """
    spark, tag = batch.sparkSession, f"epoch={epoch:012d}/attempt=a{uuid.uuid4().hex}"
    month = F.trunc("Tarikh", "month").cast("date")
    marked = batch.withColumn("in_time", F.unix_micros("arrived_at") < closing_time(month, closing_day))
    marked.filter("not in_time").drop("in_time").write.parquet(f"{out}/late-rows/{tag}")
    sums = F.sum("Jumlah").cast("decimal(20,2)").alias("Jumlah"), F.count("*").alias("n_rows")
    marked.groupBy("Akaun", "Wang", month.alias("Tarikh"), "in_time").agg(*sums).write.parquet(f"{out}/parts/{tag}")
    batch.agg(F.max("arrived_at").alias("arrived_at")).write.parquet(f"{out}/newest/{tag}")

    before = _newest_arrival(_recorded(spark, out, "newest", NEWEST, epoch))
    now = _newest_arrival(spark.read.schema("arrived_at timestamp").parquet(f"{out}/newest/{tag}"))
    closes = closing_time(F.col("Tarikh"), closing_day)
    due = (closes > before) & (closes <= now)
    own = spark.read.schema(PARTS.removesuffix(f", {_BATCH}")).parquet(f"{out}/parts/{tag}")
    parts = _recorded(spark, out, "parts", PARTS, epoch).drop("epoch", "attempt").unionByName(own)
    closed = parts.filter(due & F.col("in_time")).groupBy(KEYS).agg(F.sum("Jumlah").cast("decimal(20,2)").alias("Closed"))
    closed.write.parquet(f"{out}/closed/{tag}")
    commit(spark, out, tag)


def start_month_close(arrivals: DataFrame, out: str, checkpoint: str, closing_day: int = CLOSING_DAY) -> StreamingQuery:
    """Start closing months under ``out`` from the stream ``arrivals``, up to what has arrived."""
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, epoch: apply_arrivals(batch, out, epoch, closing_day)).trigger(availableNow=True).start()


def closed_months(spark: SparkSession, out: str, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Each closed month's published net, with the sum and number of the transactions that came late."""
    newest = _newest_arrival(_recorded(spark, out, "newest", NEWEST))
    late = _recorded(spark, out, "parts", PARTS).filter(~F.col("in_time") & (closing_time(F.col("Tarikh"), closing_day) <= newest))
    late = late.groupBy(KEYS).agg(F.sum("Jumlah").cast("decimal(20,2)").alias("Late"), F.sum("n_rows").alias("late_rows"))
    closed = _recorded(spark, out, "closed", CLOSED).select(*KEYS, "Closed")
    found = closed.join(late, KEYS, "full").withColumn("late_rows", F.coalesce("late_rows", F.lit(0).cast("long")))
    return found.select(*KEYS, "Closed", "Late", "late_rows")


def late_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The transactions that arrived after their month had closed; ``schema`` is that of the stream."""
    return _recorded(spark, out, "late-rows", f"{schema}, {_BATCH}").drop("epoch", "attempt")
