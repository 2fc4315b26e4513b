"""Size estimation helpers for choosing broadcast joins and partition counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quayside.scaling.scratch import materialize

LOOKUP_SOURCE_BYTES = 4 << 20
BROADCAST_BYTES = 16 << 20
_BYTES_PER_HASHED_ROW = 32
# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 << 20
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a file scan, or a very large value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the stored tables are small enough to broadcast any lookup derived from them."""
    return sum(map(estimated_bytes, tables)) <= LOOKUP_SOURCE_BYTES


def build_lookup(transform: Callable[..., DataFrame], *tables: DataFrame) -> DataFrame:
    """Build a lookup by applying ``transform`` to stored tables, with a broadcast hint if those tables are small.

    Small tables are also coalesced to one partition, which avoids shuffles in ``transform``. If their size exceeds
    the threshold or is unknown, the result is materialized and measured instead.
    """
    if not fits_broadcast(*tables):
        return broadcast_if_small(materialize(transform(*tables)))
    return broadcast(transform(*(table.coalesce(1) for table in tables)))


def measure_broadcast_size(rows: DataFrame) -> int | None:
    """Return the broadcast size in bytes, or None if it exceeds ``BROADCAST_BYTES``.

    This scans the input, so it should be materialized or derived directly from a materialized DataFrame. Each task
    stops reading once it has seen more rows than could fit.
    """
    row_sizes = rows.select(
        (_estimate_value_bytes(struct("*"), rows.schema) + _BYTES_PER_HASHED_ROW).alias(
            "size"
        )
    )
    row_limit = max(BROADCAST_BYTES, 0) // _BYTES_PER_HASHED_ROW + 1
    total_bytes = row_sizes.limit(row_limit).agg(F.sum("size")).first()[0] or 0
    return total_bytes if total_bytes <= BROADCAST_BYTES else None


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, according to :func:`measure_broadcast_size`."""
    return measure_broadcast_size(rows) is not None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_broadcastable` is true; otherwise fall back to a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )


def repartition_if_small(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition an input that is too small to keep all cores busy. Larger inputs are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if estimated_bytes(rows) < cores * SMALLEST_SPLIT_BYTES
        else rows
    )


def coalesce_if_tiny(stored: DataFrame) -> DataFrame:
    """Coalesce a tiny stored table to one partition, so that grouping it needs no shuffle or extra job."""
    return (
        stored.coalesce(1)
        if estimated_bytes(stored) <= LOOKUP_SOURCE_BYTES // 16
        else stored
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size within a row: an 8-byte word plus any variable-length data."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word_size,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            ),
            word_size,
        )
    if isinstance(kind, StringType | BinaryType | MapType):
        return coalesce(word_size + octet_length(value.cast("string")), word_size)
    return word_size
