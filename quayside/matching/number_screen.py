"""A Bloom filter over stored purchase order numbers, persisted as a table so that no process has to load all of it.

Each number sets a few bits within one 64-bit word. The filter is built with a ``bit_or`` per word and probed with an
equi-join on the word. At three numbers per word, the false positive rate is about 0.2%, with no false negatives.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from quayside.schemas import ORDER_NUMBER

NUMBERS_PER_WORD = 3
BITS_PER_NUMBER = 7


def save_bloom_filter(stored_orders: DataFrame, path: str) -> None:
    """Build the filter and write it as (word, bits, n_words) rows. The order numbers themselves are not written."""
    n_words = max(1, math.ceil(stored_orders.count() / NUMBERS_PER_WORD))
    words = stored_orders.groupBy(_word_index(n_words).alias("word")).agg(
        bit_or(_bit_mask()).alias("bits")
    )
    words.withColumn("n_words", lit(n_words).cast("bigint")).write.parquet(path)


def load_bloom_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read a filter written by :func:`save_bloom_filter`."""
    return spark.read.schema("word bigint, bits bigint, n_words bigint").parquet(path)


def probe_bloom_filter(lines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct incoming order number with ``maybe_stored``, which is true if it needs an exact lookup."""
    first_row = bloom_filter.first()
    numbers = lines.select(ORDER_NUMBER).filter(f"{ORDER_NUMBER} != ''").distinct()
    probed = numbers.withColumn(
        "word", _word_index(first_row.n_words if first_row else 1)
    ).join(bloom_filter, "word", "left")
    return probed.select(
        ORDER_NUMBER,
        col("bits")
        .bitwiseAND(_bit_mask())
        .eqNullSafe(_bit_mask())
        .alias("maybe_stored"),
    )


def _word_index(n_words: int) -> Column:
    return pmod(xxhash64(ORDER_NUMBER), lit(n_words))


def _bit_mask() -> Column:
    # Each bit position needs six bits, so a single 64-bit hash supplies all of them.
    positions = (
        f"int(xxhash64(1, {ORDER_NUMBER}) >> {6 * index} & 63)"
        for index in range(BITS_PER_NUMBER)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
