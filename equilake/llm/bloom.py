"""A blocked Bloom filter, built and probed using only Spark SQL functions.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and
Singler, 2007). The filter is a table with one row per block, so building it takes one aggregation
and probing it takes one lookup in a broadcast hash join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.columns import temp_column_name
from equilake.session import materialize

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), block_count)


def _bit_mask(key: str, word_index: int) -> Column:
    bit_index = F.shiftrightunsigned(
        F.xxhash64(key, F.lit(1)), 6 * word_index
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


@dataclass(frozen=True)
class BlockedBloom:
    """A Bloom filter stored as its non-empty blocks and the total block count."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_blocks: int = 1 << 20,
    ) -> BlockedBloom:
        """Build a Bloom filter from the ``key`` column.

        At 16 bits per key the false positive rate is about 0.1%. The filter is broadcast, so its
        size is capped at ``max_blocks`` (64 MB of bits by default). Exceeding that capacity raises
        the false positive rate but never causes false negatives.
        """
        block_count = min(
            max(math.ceil(keys.count() * bits_per_key / BLOCK_BITS), 1), max_blocks
        )
        words = [
            F.bit_or(_bit_mask(key, i)).alias(f"word_{i}")
            for i in range(WORDS_PER_BLOCK)
        ]
        blocks = keys.groupBy(_block_index(key, block_count).alias("block")).agg(*words)
        return cls(materialize(blocks, "bloom"), block_count)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true where ``key`` may be in the filter."""
        block_col, *word_cols = (temp_column_name(name) for name in self.blocks.columns)
        blocks = F.broadcast(self.blocks.toDF(block_col, *word_cols))
        bit_checks = [
            F.col(name).bitwiseAND(_bit_mask(key, i)) != 0
            for i, name in enumerate(word_cols)
        ]
        return (
            df.join(
                blocks, _block_index(key, self.block_count) == F.col(block_col), "left"
            )
            .withColumn(
                output_col,
                F.col(key).isNotNull() & reduce(and_, bit_checks).eqNullSafe(True),
            )
            .drop(block_col, *word_cols)
        )
