"""Distribute pairwise computation on a large group across many tasks.

A group's items are hash-partitioned into blocks, and each pair of blocks forms a tile. Each pair of
items belongs to exactly one tile, with one item from its low block and one from its high block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.operators.skew import join_summary, spread

TILE = ["low_block", "high_block"]


def block_id(item_col: str, num_blocks: Column | str) -> Column:
    """Return the zero-based block id that an item hashes to."""
    return F.pmod(F.xxhash64(item_col), num_blocks).cast("int")


def assign_tiles(
    df: DataFrame, group_col: str, item_col: str, block_size: int
) -> DataFrame:
    """Assign each row a ``block`` and replicate it to every tile of its group with that block."""
    block_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    return (
        join_summary(df, block_counts, [group_col])
        .withColumn("block", block_id(item_col, "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def pairs_within_group(
    df: DataFrame, group_col: str, item_col: str, block_size: int = 256
) -> DataFrame:
    """Return each unordered pair of distinct items in a group once, as ``first`` and ``second``."""

    def collect_block_items(block_col: str) -> Column:
        return F.collect_list(
            F.when(F.col("block") == F.col(block_col), F.col(item_col))
        )

    # Within one block, pair an item only with subsequent items to avoid duplicates and self-pairs.
    subsequent_items = F.slice("lows", F.col("place") + 2, F.size("lows"))
    paired_items = F.when(
        F.col("low_block") == F.col("high_block"), subsequent_items
    ).otherwise(F.col("highs"))
    return (
        spread(assign_tiles(df, group_col, item_col, block_size), group_col, *TILE)
        .groupBy(group_col, *TILE)
        .agg(
            collect_block_items("low_block").alias("lows"),
            collect_block_items("high_block").alias("highs"),
        )
        .select("*", F.posexplode("lows").alias("place", "first"))
        .select(group_col, "first", F.explode(paired_items).alias("second"))
    )


def ordered_pair(first: Column | str, second: Column | str) -> list[Column]:
    """Return the smaller value as ``first`` and the larger value as ``second``."""
    return [
        F.least(first, second).alias("first"),
        F.greatest(first, second).alias("second"),
    ]
