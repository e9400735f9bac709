"""Jobs that help people check and tidy their ledger.

Each job takes a session and the folder of the ledger tables.  Tables that a
job keeps go to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators import labels, sizes, transfers
from sparkledger.plans.reports import load
from sparkledger.sources.storage import save_table

LABELS = ("Akaun", "Kategori", "Wang")
# A tenth of the different details texts is kept from learning, to measure suggestions by.
CHECKED_PART, PARTS = 3, 10


def transfer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Where transferred money went, and the legs that are really missing."""
    return transfers.match_transfers(spark.read.parquet(f"{folder.rstrip('/')}/ledger_arrivals.parquet"))


def transaction_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of transaction sizes for every period, from stored daily summaries."""
    return sizes.period_sizes(save_table(sizes.daily_sizes(load(spark, folder)), "daily-sizes"))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with one spelling for each account, category and currency; replaced spellings are listed apart."""
    ledger = load(spark, folder)
    replaced = save_table(labels.replaced_spellings(ledger, LABELS), "replaced-spellings")
    return save_table(labels.with_main_spellings(ledger, replaced, LABELS), "clean-ledger")


def suggest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every transaction without one, and for those kept from learning."""
    ledger = load(spark, folder)
    kept = F.coalesce(F.crc32(F.col("Keterangan").cast("binary")) % PARTS == CHECKED_PART, F.lit(False))
    return labels.suggest_categories(ledger.filter(~kept), ledger.filter(kept | F.col("Kategori").isNull()))
