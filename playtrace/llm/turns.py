"""Helpers for transcripts, which have one row per ``conv_id`` and ``turn`` with a ``role`` and a ``text``.

A single long conversation can skew the data, so each one is partitioned into blocks by turn number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.columns import or_empty

TURNS_PER_BLOCK = 1024
BLOCK_KEY = ("conv_id", "block")

_NULL_TURN_BLOCK = -(2**63)


def assign_blocks(
    turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Select the four transcript columns and add a ``block`` that increases with the turn, nulls first.

    A null role or text becomes an empty string. Rows with a null ``conv_id`` belong to no conversation and are dropped.
    """
    turn = F.col("turn").cast("long")
    return turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        F.coalesce(
            F.call_function("div", turn, F.lit(turns_per_block)),
            F.lit(_NULL_TURN_BLOCK),
        ).alias("block"),
        turn,
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )


def add_turn_positions(blocks: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's zero-based position in its conversation, by turn (nulls first) and ``tiebreak_cols``.

    Rows are numbered within each block, then offset by the row count of earlier blocks. The input is scanned twice.
    """
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("block"))
    offsets = (
        blocks.groupBy(*BLOCK_KEY)
        .count()
        .select(*BLOCK_KEY, (running_count - F.col("count")).alias("before"))
    )
    numbered = blocks.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(*BLOCK_KEY).orderBy("turn", *tiebreak_cols)
        ),
    )
    return (
        numbered.join(offsets, list(BLOCK_KEY))
        .withColumn("place", F.col("before") + F.col("place") - 1)
        .drop("before")
    )
