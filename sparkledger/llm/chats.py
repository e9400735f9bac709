"""Format logged chats for training, each conversation once and at its full length.

Chat services log a conversation again after every turn, so a log holds many
snapshots that are the beginning of a longer one.  Every turn gets a hash of
its number, role and text; the exclusive-or of a conversation's hashes up to
a turn identifies that beginning.  A conversation whose whole hash equals a
beginning of a longer one is left out by an anti-join, and of equal
conversations the one with the smallest id stays.  The rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns in one part of a rendered conversation, and in one group while hashes are added up.
PART_TURNS = 256
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turns(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Each different row once, with the part of the conversation it falls in and two hashes."""
    role = F.lower(F.trim(F.coalesce("role", F.lit("unknown"))))
    named = F.coalesce(F.create_map(*(F.lit(x) for kv in ROLE_NAMES.items() for x in kv))[role], role)
    rows = conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long")).alias("turn"),
        named.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    return rows.select(
        "*",
        F.floor(F.col("turn") / part_turns).cast("long").alias("part"),
        F.xxhash64("turn", "role", "text").alias("h1"),
        F.xxhash64(F.lit("second"), "text", "role", "turn").alias("h2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that aren't the beginning of another, with ``n_copies`` of equal ones."""
    sums = (F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("n"))
    parts = turns.groupBy("conv_id", "part").agg(*sums)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        F.col("conv_id").alias("c"),
        F.col("part").alias("p"),
        *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0).cast("long")).alias(f"{h}_before") for h in ("h1", "h2")),
        F.coalesce(F.sum("n").over(earlier), F.lit(0).cast("long")).alias("n_before"),
    )
    # Turns with one number belong to one beginning, so the frame is by value.
    within = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    running = turns.select(
        "conv_id",
        "part",
        *(F.bit_xor(h).over(within).alias(h) for h in ("h1", "h2")),
        F.count("*").over(within).alias("n"),
    )
    beginnings = (
        running.join(before, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
        .select(
            F.col("h1").bitwiseXOR(F.col("h1_before")).alias("h1"),
            F.col("h2").bitwiseXOR(F.col("h2_before")).alias("h2"),
            (F.col("n") + F.col("n_before")).alias("n"),
            "conv_id",
        )
    )
    whole = turns.groupBy("conv_id").agg(*sums)
    different = whole.groupBy("h1", "h2", "n").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    total = whole.select(F.col("conv_id").alias("c"), F.col("n").alias("n_all"))
    shorter = (
        beginnings.join(total, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("n") < F.col("n_all")))
        .select("h1", "h2", "n")
        .distinct()
    )
    return different.join(shorter, ["h1", "h2", "n"], "left_anti").select("conv_id", "n_copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between markers; a marker's opening inside the text is broken up so that it can't end the turn."""
    return F.concat(
        F.lit("<|im_start|>"), role, F.lit("\n"), F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n")
    )


def format_chats(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render the maximal conversations of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``text``.  A
    conversation of up to ``part_turns`` turns is one row with part 0; a
    longer one continues in further parts, so no row grows without bound.
    Repeated rows count once.  A null text is an empty turn, a null role is
    ``unknown``, a null turn comes first (part -1), and rows with a null
    ``conv_id`` form one conversation.  Other columns are left out.
    """
    turns = _turns(conversations, part_turns)
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    lines = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "part", "n_copies")
        .agg(lines.alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            "n_copies",
            F.array_join(F.transform("turns", lambda t: rendered_turn(t["role"], t["text"])), "").alias("text"),
        )
    )
