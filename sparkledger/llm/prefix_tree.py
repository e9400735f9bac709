"""The tree of all beginnings of conversations, with what shared beginnings save.

Each different sequence of first turns is a node.  Nodes are found by chained
digests of the turns.  The tree is cut into subtrees of bounded size, and
their nodes are dealt to tasks.  There every node gets a slot by a minimal
perfect hash, its counts go into flat arrays at that slot, and totals move
from the deepest nodes up along an array of parent slots.  The few nodes above
all cuts, which very common beginnings have, are added up last in the same way.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm import hashing, slot_table
from sparkledger.llm.slot_table import SlotTable
from sparkledger.llm.tables import stored
from sparkledger.session import ship_to_workers

WORD = r"[^\x20\x09-\x0D]+"
# Turns, with copies, that a subtree may hold to be worked on in one task.
SUBTREE_TURNS = 1 << 16
# Conversation ids from a range of this size are joined to one text before a checksum is taken.
ID_RANGE = 4096
ROOT = bytes(16)
NODE = ["high", "low", "parent_high", "parent_low", "depth", "words"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class Tree(NamedTuple):
    """``nodes``, and in ``ends`` the node (``high``, ``low``) where each conversation (``conv_id``) ends."""

    nodes: DataFrame
    ends: DataFrame


def _conversations(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """``conv_id`` with the digests and word counts of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    one = F.struct(
        "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.filter("conv_id is not null").select("conv_id", one.alias("one"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.filter("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return lists.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))


def _steps(conversations: DataFrame, top: dict[tuple[int, int], int] | None = None, tasks: int = 1) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included.

    ``below`` counts the beginnings from this one to the whole.  With the
    nodes above all cuts in ``top``, ``task`` tells which task gets the
    subtree that the node is in; the nodes of ``top`` have -1.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.compute.list_value_length(batch["digests"]).to_numpy() + 1
            digests, chain = iter(batch["digests"].flatten().to_pylist()), bytearray()
            for n in size.tolist():
                chain += (last := ROOT)
                for _ in range(n - 1):
                    chain += (last := hashlib.blake2b(last + next(digests), digest_size=16).digest())
            key = np.frombuffer(bytes(chain), np.int64).reshape(-1, 2)
            first = np.cumsum(size) - size
            depth = np.arange(len(key)) - np.repeat(first, size)
            parent = np.where(depth[:, None] > 0, np.roll(key, 1, axis=0), 0)
            words = np.zeros(len(key), np.int64)
            words[depth > 0] = batch["words"].flatten().to_numpy()
            task = np.full(len(key), -1)
            if top is not None:
                below_top = np.array([k not in top for k in map(tuple, key.tolist())])
                cut = np.flatnonzero(below_top & ~np.roll(below_top, 1))
                task[cut] = key[cut, 0] % tasks
                task = np.where(below_top, task[np.maximum.accumulate(np.where(task >= 0, np.arange(len(key)), 0))], -1)
            columns = [np.repeat(batch["conv_id"].to_numpy(), size), *key.T, *parent.T, depth, words, np.repeat(size, size) - depth, task]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["conv_id", *NODE, "below", "task"])

    ship_to_workers(sys.modules[__name__], slot_table, hashing)
    return conversations.mapInArrow(walk, ", ".join(f"{c} long" for c in ["conv_id", *NODE, "below", "task"]))


def add_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add to each node's totals those of all nodes below it, and the parent's ``conv_id`` where the parent is among ``nodes``.

    The totals given are those of children that are not among ``nodes``.
    """
    table = SlotTable(nodes["high"].to_numpy(), nodes["low"].to_numpy())
    slot = table.lookup(nodes["high"].to_numpy(), nodes["low"].to_numpy())
    flat = {c: np.zeros(len(nodes), np.int64) for c in [*TOTALS, "depth", "conv_id", "parent"]}
    for name in [*TOTALS, "depth", "conv_id"]:
        flat[name][slot] = nodes[name]
    flat["parent"][slot] = np.where(nodes["depth"] > 0, table.lookup(nodes["parent_high"].to_numpy(), nodes["parent_low"].to_numpy()), -1)
    flat["saved_tokens"][slot] += ((nodes["n_convs"] - 1) * nodes["words"]).to_numpy()
    inside = flat["parent"] >= 0
    flat["n_children"] += np.bincount(flat["parent"][inside], minlength=len(nodes))
    flat["n_leaves"][flat["n_children"] == 0] = 1
    deepest_first = np.argsort(-flat["depth"], kind="stable")
    levels = np.split(deepest_first, np.flatnonzero(np.diff(flat["depth"][deepest_first])) + 1)
    for level in levels:
        level = level[inside[level]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(flat[name], flat["parent"][level], flat[name][level])
    parent = flat["parent"][slot]
    found = pd.Series(flat["conv_id"][parent], nodes.index, "Int64").where(parent >= 0)
    return nodes.assign(parent_conv_id=found, **{c: flat[c][slot] for c in TOTALS})


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS) -> Tree:
    """The tree of beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Its ``nodes`` have ``conv_id``, the smallest conversation that begins so,
    ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, or the node itself) and
    ``saved_tokens``: the words that need not be read again if each node's last
    turn is read once, for the node and all below.

    Turns are ordered by number, null first, and by content on a tie; a repeated row is a
    turn of its own.  Null roles and texts are empty, rows without a
    ``conv_id`` are left out.  ``conv_ids`` may list further conversations:
    those without a turn belong to the root alone.  Without any conversation
    there is no node.  A task holds the digests of a whole conversation, not
    its texts.  Other columns are left out.
    """
    conversations = stored(_conversations(turns, conv_ids), "turn-digests")
    plain = _steps(conversations)
    sums = plain.groupBy("high", "low").agg(F.sum("below").alias("turns"), F.min("conv_id").alias("conv_id"))
    # On each depth these nodes share all turns, so there are at most turns / subtree_turns of them.
    common = sums.filter((F.col("turns") > subtree_turns) | ((F.col("high") == 0) & (F.col("low") == 0))).collect()
    top = {(r["high"], r["low"]): r["conv_id"] for r in common}
    tasks = 1 + 4 * max((r["turns"] for r in common), default=0) // subtree_turns
    found = _steps(conversations, top, tasks).groupBy("task", *NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    found = stored(found.withColumns({c: F.lit(0).cast("long") for c in TOTALS}), "tree-nodes")

    def below_top(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = add_up(nodes)
        outside = nodes["parent_conv_id"].isna()
        parents = zip(nodes["parent_high"][outside], nodes["parent_low"][outside])
        nodes.loc[outside, "parent_conv_id"] = [top[p] for p in parents]
        return nodes.assign(cut=outside)

    schema = ", ".join(f"{c} long" for c in [*found.columns, "parent_conv_id"])
    lower = stored(found.filter("task >= 0").groupBy("task").applyInPandas(below_top, f"{schema}, cut boolean"), "tree-subtrees")
    sums = [F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    cut = lower.filter("cut").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(*sums)
    upper = found.filter("task < 0").drop(*TOTALS).join(cut, ["high", "low"], "left").fillna(0, TOTALS)
    upper = upper.select(found.columns).groupBy("task").applyInPandas(add_up, schema)
    columns = ["high", "low", "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS]
    return Tree(lower.select(columns).unionByName(upper.select(columns)), plain.filter("below = 1").select("high", "low", "conv_id"))


def end_checksums(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each node of ``ends``: the SHA-256 of the ids that end there, in order and joined by commas.

    Ids are put together range by range first, so the task that takes a
    common node's checksum reads few rows, and holds only one batch of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids"))):
                if node != (high, low):
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (high, low), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(kind.names, d)) for d in done], kind)

    kind = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("high", "low", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids.alias("ids"))
    ordered = parts.repartition("high", "low").sortWithinPartitions("high", "low", "part")
    return ordered.mapInArrow(digest, "high long, low long, ends_sha256 string")
