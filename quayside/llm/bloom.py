"""A blocked Bloom filter, built with an aggregation and probed with a broadcast join.

A key sets one bit in each of the eight words of one 512-bit block, so a probe reads a single row (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quayside.scaling.scratch import materialize

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 18
_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks that stores only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column of a materialized table.

        Size is capped at ``max_blocks`` blocks (16 MiB of bits by default), so it is always safe to broadcast. The
        false positive rate is about 0.1% at 32 keys per block and rises as the filter fills.
        """
        n_blocks = max(
            1,
            min(
                max_blocks,
                math.ceil(df.count() * BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)),
            ),
        )
        words = array(*map(bit_or, _bit_masks(key))).alias("_words")
        return cls(
            materialize(
                df.groupBy(_block_index(key, n_blocks).alias("_block")).agg(words)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, which is false only if the row's ``key`` is definitely absent."""
        words = col("_words")
        all_bits_set = reduce(
            and_,
            (words[i].bitwiseAND(mask) != 0 for i, mask in enumerate(_bit_masks(key))),
        )
        joined = df.withColumn("_block", _block_index(key, self.n_blocks)).join(
            broadcast(self.blocks), "_block", "left"
        )
        return joined.withColumn(flag_col, words.isNotNull() & all_bits_set).drop(
            "_block", "_words"
        )


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(F.hash(key), lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask for each word of a block, each selected by six bits of the key's hash."""
    bit_positions = (
        shiftright(xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
