"""Set fingerprints for comparing the values of two groups without collecting them."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def set_fingerprint(*columns: str) -> Column:
    """Aggregate already distinct rows into a row count (``size``) and an order-independent 128-bit digest.

    It supports map-side partial aggregation, so the state is three numbers regardless of set size.
    """
    return struct(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), *columns)).alias("high"),
        bit_xor(xxhash64(lit(2), *columns)).alias("low"),
    )
