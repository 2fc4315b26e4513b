"""Skew-safe group aggregates. These avoid window functions, which would send an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from quayside.scaling.joins import semi_join
from quayside.scaling.scratch import materialize

HOT_GROUP_ROWS = 50_000
_MAX_BROADCAST_GROUPS = 1_000


def has_skewed_group(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any group is too large for a single task."""
    return (
        not df.groupBy(xxhash64(*key))
        .count()
        .filter(col("count") > HOT_GROUP_ROWS)
        .isEmpty()
    )


def filter_varying_groups(
    df: DataFrame, key: Sequence[Column | str], value: Column | str
) -> DataFrame:
    """Keep the groups with more than one distinct integer ``value``, as a cheap prefilter for expensive steps.

    Only key hashes are shuffled to find these groups, so a rare hash collision may let all rows of another group
    through. The input is scanned twice.
    """
    hashed = df.withColumn("_group", xxhash64(*key))
    groups = hashed.groupBy("_group").agg(
        (F.min(value) != F.max(value)).alias("is_mixed")
    )
    return semi_join(
        hashed, materialize(groups.filter("is_mixed").select("_group"))
    ).drop("_group")


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], *agg_exprs: str, having: str = "true"
) -> DataFrame:
    """Add the group's ``n_rows`` and SQL ``agg_exprs`` to each row, keeping only groups that satisfy ``having``.

    The input is scanned more than once. Rows of the most skewed groups are never shuffled: their aggregates are
    joined by a broadcast of bounded size. The rest use a regular join, where AQE handles any remaining skew.
    """
    key = list(key)
    groups = materialize(
        df.groupBy(*key)
        .agg(expr("count(*) AS n_rows"), *map(expr, agg_exprs))
        .filter(having)
    )
    skewed_groups = groups.filter(col("n_rows") > HOT_GROUP_ROWS)
    if skewed_groups.isEmpty():
        return df.join(groups, key)
    largest_groups = broadcast(
        materialize(skewed_groups.orderBy(desc("n_rows")).limit(_MAX_BROADCAST_GROUPS))
    )
    return df.join(largest_groups, key).union(
        df.join(largest_groups, key, "left_anti").join(groups, key)
    )
