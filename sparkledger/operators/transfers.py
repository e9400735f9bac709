"""Match the two legs of transfers, also when they are days apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.schema import DEFAULT_COLUMNS, TRANSFER_CATEGORY, LedgerColumns
from sparkledger.sources.storage import save_table

MAX_DAYS = 3
# Parts in which equal legs are numbered, so that a very common amount isn't numbered by one task.
PARTS = 64


def paired_counts(counts: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Add ``sent`` and ``received`` to the counts (``out``, ``in``) of equal legs on each ``day``.

    Entry k of ``sent`` tells how many of the day's outgoing legs find their
    incoming leg k days later, entry k of ``received`` how many of its
    incoming legs were sent k days before.  Legs on one day are paired first,
    as many as possible, then those one day apart, and so on.
    """
    rows = counts.withColumns({"left_out": F.col("out"), "left_in": F.col("in")})
    group = Window.partitionBy("Wang", "size").orderBy("day")
    none = F.lit(0).cast("long")
    for k in range(max_days + 1):
        later, before = group.rangeBetween(k, k), group.rangeBetween(-k, -k)
        rows = rows.withColumn(f"sent{k}", F.least("left_out", F.coalesce(F.sum("left_in").over(later), none)))
        rows = rows.withColumn(f"received{k}", F.coalesce(F.sum(f"sent{k}").over(before), none))
        rows = rows.withColumns({"left_out": F.col("left_out") - F.col(f"sent{k}"), "left_in": F.col("left_in") - F.col(f"received{k}")})
    sides = [F.array(*(F.col(f"{side}{k}") for k in range(max_days + 1))).alias(side) for side in ("sent", "received")]
    return rows.select("Wang", "size", "day", *sides)


def match_transfers(
    ledger: DataFrame, max_days: int = MAX_DAYS, category: str = TRANSFER_CATEGORY, columns: LedgerColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """One row for each matched transfer and for each leg without a partner.

    A leg is a row of ``category`` with an amount other than 0.  A negative
    one pairs with a positive one of the same currency and size, on the same
    day or up to ``max_days`` later, nearest days first.  How many legs of each day pair with
    which day follows from counts alone; then equal legs are numbered and meet
    by number, so common amounts make no more pairs than there are transfers.
    """
    columns.require(ledger, "date", "category", "account", "currency", "amount")
    amount = F.col(columns.amount)
    legs = ledger.filter((F.col(columns.category) == category) & (amount != 0)).select(
        F.col(columns.currency).alias("Wang"),
        F.abs(amount).cast("decimal(10,2)").alias("size"),
        F.unix_date(columns.date).alias("day"),
        (amount < 0).alias("is_out"),
        F.col(columns.account).alias("account"),
        (F.monotonically_increasing_id() % PARTS).alias("part"),
    )
    legs = save_table(legs, "transfer-legs")
    same = ["Wang", "size", "day", "is_out"]
    parts = legs.groupBy(*same, "part").count()
    before = F.sum("count").over(Window.partitionBy(same).orderBy("part")) - F.col("count")
    starts = save_table(parts.select(*same, "part", before.alias("start"), "count"), "transfer-parts")
    counts = starts.groupBy("Wang", "size", "day").agg(
        *(F.sum(F.when(F.col("is_out") == side, F.col("count")).otherwise(0)).alias(name) for side, name in ((True, "out"), (False, "in")))
    )
    places = save_table(starts.join(paired_counts(counts, max_days), ["Wang", "size", "day"]), "transfer-places")

    within = F.row_number().over(Window.partitionBy(*same, "part").orderBy("account"))
    number = F.col("start") + F.col("within") - 1
    numbered = legs.withColumn("within", within).join(places, [*same, "part"]).withColumn("number", number)
    # Legs are dealt to the distances in turn: those of the same day, then of one day, and so on.
    mine = F.when(F.col("is_out"), F.col("sent")).otherwise(F.col("received"))
    upto = [sum((mine[j] for j in range(k)), F.lit(0)) for k in range(max_days + 2)]
    apart = F.coalesce(*(F.when(F.col("number") < upto[k + 1], F.lit(k)) for k in range(max_days + 1)))
    placed = numbered.select("Wang", "size", "day", "is_out", "account", apart.alias("apart"), "number", F.array(*upto).alias("upto"))
    placed = placed.withColumn("number", F.col("number") - F.get("upto", F.col("apart"))).drop("upto")
    placed = save_table(placed, "placed-legs")

    sent = placed.filter("is_out and apart is not null").select("Wang", "size", "day", "apart", "number", F.col("account").alias("out_account"))
    received = placed.filter("not is_out and apart is not null").select(
        "Wang", "size", (F.col("day") - F.col("apart")).alias("day"), "apart", "number", F.col("account").alias("in_account")
    )
    date = F.date_from_unix_date
    pairs = sent.join(received, ["Wang", "size", "day", "apart", "number"]).select(
        "Wang", "size", date("day").alias("out_date"), "out_account", date(F.col("day") + F.col("apart")).alias("in_date"), "in_account"
    )
    alone = placed.filter("apart is null").select(
        "Wang",
        "size",
        *(F.when(F.col("is_out") == side, value).alias(f"{name}_{what}")
          for side, name in ((True, "out"), (False, "in"))
          for what, value in (("date", date("day")), ("account", F.col("account")))),
    )
    return pairs.unionByName(alone).withColumnsRenamed({"Wang": columns.currency, "size": columns.amount})
