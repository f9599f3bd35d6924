"""Pairwise defeats: rows ``(tag, src, tar, weight)`` counting entry pairs where ``tar`` strictly outranks ``src``.

These pairs form the edge table, so the output is inherently quadratic in contest size. Two steps limit the cost.
A user's tied entries are first aggregated into one row (a *place*) with a count. These rows are then hashed
into blocks of bounded size, and the block pairs (*tiles*) are distributed across the cluster before being
expanded into entry pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from greenhorn.operators.contests import per_tag
from greenhorn.operators.partitioning import repartition_evenly

RANK_BLOCK_SIZE = 256


def build_pairwise_defeats(
    entries: DataFrame,
    sort_key: Column,
    *carried: str,
    block_places: int = RANK_BLOCK_SIZE,
) -> DataFrame:
    """Build weighted loser-to-winner pairs from one row per entry, where a smaller ``sort_key`` is better.

    Entries are collected per block, never per contest, however large the contest is. ``entries`` is read twice.
    """
    contest_keys = ["question_id", "tags", *carried]
    tile_keys = [*contest_keys, "loser_block", "winner_block"]
    entry_counts = entries.groupBy(
        *contest_keys, sort_key.alias("standing"), "user_id"
    ).agg(count("*").alias("copies"))
    block_counts = entry_counts.groupBy("question_id").agg(
        ceil(count("*") / block_places).cast("int").alias("blocks")
    )
    blocks = (
        entry_counts.join(block_counts.filter(col("blocks") > 1), "question_id", "left")
        .fillna(1, "blocks")
        .groupBy(
            *contest_keys,
            "blocks",
            pmod(F.hash("standing", "user_id"), "blocks").alias("block"),
        )
        .agg(collect_list(struct("standing", "user_id", "copies")).alias("places"))
    )

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        side_cols = [
            col("block").alias(f"{side}_block"),
            col("places").alias(f"{side}s"),
        ]
        other_block = explode(sequence(lit(0), col("blocks") - 1)).alias(
            f"{other_side}_block"
        )
        return repartition_evenly(
            blocks.select(*contest_keys, *side_cols, other_block), tile_keys
        )

    tiles = replicate_blocks("loser", "winner").join(
        replicate_blocks("winner", "loser").hint("merge"), tile_keys
    )
    loser_cols = ["src_standing", "src", "src_copies"]
    winner_cols = ["tar_standing", "tar", "tar_copies"]
    pairs = (
        tiles.select("tags", *carried, "winners", inline("losers").alias(*loser_cols))
        .select("tags", *carried, *loser_cols, inline("winners").alias(*winner_cols))
        .filter(col("tar_standing") < col("src_standing"))
    )
    weight = (col("src_copies") * col("tar_copies")).alias("weight")
    return per_tag(pairs).select("tag", *carried, "src", "tar", weight)
