"""Skew-safe running aggregates over ordered groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from quayside.scaling.groups import has_skewed_group
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import get_task_count

_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be combined with ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def highest(value: Column) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls. For a struct starting with the sort key, it gives the previous row."""
    return MergeableAggregate(value, F.max, greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls."""
    return MergeableAggregate(value, F.min, least)


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that ignores nulls."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: MergeableAggregate
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows of the group, or null if there are none.

    This is equivalent to a window frame from the start of the group to the previous row. If any group is skewed,
    the rows are first range-partitioned by (keys, order_by), so that it spans many tasks. The window then runs
    within each partition, and partial aggregates of its first and last groups are merged into later partitions.
    """
    df = materialize(df)
    if not has_skewed_group(df, keys):
        return _aggregate_over_window(
            df, Window.partitionBy(*keys).orderBy(*order_by), aggs
        )

    partitioned = df.repartitionByRange(
        _SLICES_PER_TASK * get_task_count(df.sparkSession), *keys, *order_by
    )
    with_partition_id = materialize(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    group_key = struct(*keys)

    boundary_keys = with_partition_id.groupBy("_slice").agg(
        array(F.min(group_key), F.max(group_key)).alias("_ends")
    )
    # Both broadcasts hold at most two groups per partition.
    partial_aggs = (
        with_partition_id.join(broadcast(boundary_keys), "_slice")
        .filter(array_contains("_ends", group_key))
        .groupBy("_slice", group_key.alias("_group"))
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )
    preceding_window = _before(Window.partitionBy("_group").orderBy("_slice"))
    prefix_struct = struct(
        *(
            agg.aggregate(col(name)).over(preceding_window).alias(name)
            for name, agg in aggs.items()
        )
    )
    prefix_aggs = partial_aggs.select(
        "_slice", "_group", prefix_struct.alias("_carried")
    )

    return (
        _aggregate_over_window(
            with_partition_id,
            Window.partitionBy("_slice", *keys).orderBy(*order_by),
            aggs,
        )
        .withColumn("_group", group_key)
        .join(broadcast(prefix_aggs), ["_slice", "_group"], "left")
        .withColumns(
            {
                name: agg.merge(col(name), col("_carried")[name])
                for name, agg in aggs.items()
            }
        )
        .drop("_slice", "_group", "_carried")
    )


def _aggregate_over_window(
    df: DataFrame, window: WindowSpec, aggs: dict[str, MergeableAggregate]
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(_before(window))
            for name, agg in aggs.items()
        }
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
