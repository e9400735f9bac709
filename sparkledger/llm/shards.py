"""Pack documents into shards of nearly equal size, copies of one text together.

Groups of equal texts are indivisible.  Sorted by size, largest first, each
enters the shard that it fits into most tightly; a balanced tree of the
shards' free space finds that shard.  Only groups that matter are packed one
by one: there can't be many large ones, as they share the total, and small
ones are tied into a bounded number of bundles.  A group larger than a whole
shard has to be cut.

Numbers within a shard come from prefix counts over the packed pieces, so no
task sees a whole shard.
"""

from __future__ import annotations

import random
import sys

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.tables import stored, unused_name
from sparkledger.session import ship_to_workers

SHARDS = 24
ROW_BYTES = 8
# Bundles of small groups for each shard; a group larger than a bundle's share of a shard is packed by itself.
BUNDLES = 512
# A group larger than this part of a shard is numbered in as many pieces, and one that no shard holds is cut into them.
PIECES = 64
# Shards of fixed capacity that one task packs; with more, groups are dealt to several tasks first.
SHARDS_AT_ONCE = 64


class FreeSpace:
    """The shards' free space in a balanced search tree: a treap, whose random priorities keep it shallow.

    A node is ``[(free, shard), priority, left, right]``.
    """

    def __init__(self):
        self.root, self.random = None, random.Random(5)

    def _split(self, node, key):
        """The nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, free: int, shard: int) -> None:
        low, high = self._split(self.root, (free, shard))
        self.root = self._join(self._join(low, [(free, shard), self.random.random(), None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least free space of at least ``size``, with its shard."""
        low, high = self._split(self.root, (size, -1))
        found = high
        while found is not None and found[2] is not None:
            found = found[2]
        if found is not None:
            high = self._split(high, (found[0][0], found[0][1] + 1))[1]
        self.root = self._join(low, high)
        return found and found[0]

    def take_most(self) -> tuple[int, int]:
        node = self.root
        while node[3] is not None:
            node = node[3]
        low, _ = self._split(self.root, node[0])
        self.root = low
        return node[0]


def best_fit(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """A shard for each size, given largest first: the fullest one with room for it, or a new one.

    With a fixed number of ``shards``, a size that fits nowhere goes where most space is free.
    """
    free, opened, found = FreeSpace(), shards or 0, []
    for shard in range(opened):
        free.add(capacity, shard)
    for size in sizes:
        best = free.take(size)
        if best is None and shards:
            best = free.take_most()
        elif best is None:
            best, opened = (capacity, opened), opened + 1
        free.add(best[0] - size, best[1])
        found.append(best[1])
    return found


def _packs(rows: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Add ``pack`` and ``part``, which name what is packed together, and ``piece``, a share of it that one task can number."""
    groups = rows.groupBy("same").agg(F.sum("size").alias("group_size"))
    # Their sizes add up to the total at most, so there are no more than shards * BUNDLES of them.
    rows = rows.join(stored(groups.filter(F.col("group_size") > capacity // BUNDLES), "large-groups"), "same", "left")
    large, cut = F.col("group_size").isNotNull(), F.col("group_size") > capacity
    piece = F.when(F.col("group_size") > capacity // PIECES, F.pmod(F.xxhash64("row"), F.lit(PIECES))).otherwise(0)
    return rows.withColumns(
        {
            "piece": piece,
            "pack": F.when(large, F.col("same")).otherwise(F.pmod("same", F.lit(BUNDLES * shards))),
            "part": F.when(cut, piece).when(large, -1).otherwise(-2),
        }
    )


def _packed(packs: DataFrame, capacity: int, shards: int | None, regions: int) -> DataFrame:
    """``pack``, ``part`` and ``shard`` by best fit; without a fixed number of shards each region opens its own."""

    def fit(packs: pd.DataFrame) -> pd.DataFrame:
        packs = packs.sort_values(["size", "pack", "part"], ascending=[False, True, True])
        return packs.assign(shard=best_fit(packs["size"].tolist(), capacity, shards)).drop(columns="size")

    ship_to_workers(sys.modules[__name__])
    dealt = packs.withColumn("region", F.pmod(F.xxhash64("pack", "part"), F.lit(regions)))
    packed = dealt.groupBy("region").applyInPandas(fit, "pack long, part long, region long, shard int")
    if regions == 1:
        return packed.drop("region")
    packed = stored(packed, "packed-groups")
    opened = dict(packed.groupBy("region").agg(F.max("shard") + 1).collect())
    before = [(r, sum(opened.get(q, 0) for q in range(r))) for r in range(regions)]
    starts = packed.sparkSession.createDataFrame(before, "region long, start int")
    return packed.join(starts, "region").select("pack", "part", (F.col("shard") + F.col("start")).alias("shard"))


def shard_documents(docs: DataFrame, shards: int | None = SHARDS, capacity: int | None = None) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a place in it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which
    counts each shard's rows from 0.  The size is the text's UTF-8 bytes and
    ``ROW_BYTES`` more.  Either the number of ``shards`` is fixed and their
    sizes are nearly equal, or ``capacity`` is, and as few shards as best fit
    needs are opened.  Rows with equal texts share a shard unless they exceed
    its capacity; then they are cut and fill as few as they need.  Null texts
    are one group, without bytes; a text larger than a shard has one to itself
    or goes where most space is free.  Repeated rows each take their own
    place, and an empty table opens no shard.  Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("same"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "document-sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    fixed = None if capacity else shards
    capacity = capacity or max(1, -(-total // shards))
    expected = fixed or max(1, -(-total // capacity))
    rows = _packs(rows, capacity, expected)
    unit = ["pack", "part", "piece"]
    units = stored(rows.groupBy(unit).agg(F.sum("size").alias("size"), F.count("*").alias("n")), "packed-pieces")
    regions = 1 if fixed else -(-expected // SHARDS_AT_ONCE)
    packed = _packed(units.groupBy("pack", "part").agg(F.sum("size").alias("size")), capacity, fixed, regions)
    earlier = Window.partitionBy("shard").orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    places = stored(units.join(packed, ["pack", "part"]).select(*unit, "shard", start), "shard-places")
    within = F.row_number().over(Window.partitionBy(unit).orderBy("row"))
    return (
        rows.withColumn("within", within)
        .join(places, unit)
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int | None = SHARDS, capacity: int | None = None) -> None:
    """Write ``docs`` with all their columns to a new folder, one subfolder ``shard=N`` for each shard."""
    key, shard = unused_name(docs, "place"), unused_name(docs, "shard")
    text = F.coalesce("text", F.lit(""))
    name = F.struct("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_documents(docs, shards, capacity).groupBy(F.struct("doc_id", "text_crc32").alias(key)).agg(F.min("shard").alias(shard))
    docs.withColumn(key, name).join(placed, key).drop(key).repartitionByRange(shard).write.partitionBy(shard).parquet(path)
