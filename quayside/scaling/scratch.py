"""Materialize intermediate results in the shared checkpoint directory, so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from quayside.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_for_grouping(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but mark a single-partition result so that Spark can group it without a shuffle."""
    materialized = materialize(df)
    return (
        materialized.coalesce(1)
        if materialized.rdd.getNumPartitions() == 1
        else materialized
    )


def materialize_as_parquet(
    df: DataFrame, prefix: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet with the given ``options`` and read it back.

    Unlike a checkpoint, Parquet supports column pruning. It also has accurate size statistics, whereas a
    checkpoint keeps its plan's estimate, which every self-join squares until query planning stalls. Iterative
    algorithms must therefore go through Parquet on each iteration.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_unique_id(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but add a unique, 1-based ``serial`` column that is stable across retries.

    Ids are assigned round-robin across partitions, so they are nearly dense without a global sort or count.
    """
    materialized = materialize_for_grouping(
        df.withColumn("serial", monotonically_increasing_id())
    )
    n_partitions = materialized.rdd.getNumPartitions()
    return materialized.withColumn(
        "serial",
        expr(
            f"serial % {1 << _ROW_BITS} * {n_partitions} + (serial >> {_ROW_BITS}) + 1"
        ),
    )


def materialize_with_row_number(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but add ``column`` with consecutive, 1-based row numbers in the current row order."""
    materialized = materialize(df.withColumn(column, monotonically_increasing_id()))
    with_partition_id = materialized.withColumn("_part", shiftright(column, _ROW_BITS))
    partition_offsets = (
        with_partition_id.groupBy("_part")
        .count()
        .selectExpr(
            "_part",
            f"sum(count) OVER (ORDER BY _part) - count - (_part << {_ROW_BITS}) + 1 AS _shift",
        )
    )
    with_offsets = with_partition_id.join(
        broadcast(materialize(partition_offsets)), "_part"
    )
    return with_offsets.withColumn(column, col(column) + col("_shift")).select(
        materialized.columns
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
        or _create_local_checkpoint_dir(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_local_checkpoint_dir(spark: SparkSession) -> str:
    """Create a temporary directory that is removed when the process exits."""
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="quayside-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
