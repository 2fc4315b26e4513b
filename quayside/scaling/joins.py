"""Joins that broadcast one side when it is small, and handle skew when a shuffle is required."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import (
    broadcast_if_small,
    fits_broadcast,
    is_broadcastable,
    build_lookup,
    measure_broadcast_size,
    get_task_count,
)

TILE_ROWS = 256
ROWS_PER_SALT = 50_000
_MAX_SALTED_KEYS = 100_000


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match ``keys``, which is scanned to measure its broadcast size.

    A small key set is broadcast, so the table isn't shuffled. A larger one is deduplicated, so that only one side
    can be skewed, and materialized, because AQE can't split a skewed join directly on top of an aggregate.
    """
    lookup_keys = (
        broadcast(keys)
        if is_broadcastable(keys)
        else broadcast_if_small(materialize(keys.distinct()))
    )
    return df.join(lookup_keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows of a wide, materialized DataFrame whose key is not in ``history``.

    Only the key columns are compared at first. Full rows aren't shuffled if either the matched or the unmatched
    keys are small enough to broadcast.
    """
    if history.isEmpty():
        return df
    key = history.columns
    matched_keys = materialize(semi_join(history, df.select(key)))
    if is_broadcastable(matched_keys):
        return df.join(broadcast(matched_keys), key, "left_anti")
    return semi_join(
        df, materialize(df.select(key).join(matched_keys, key, "left_anti"))
    )


def mark_matches(
    df: DataFrame, history: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's ``key`` exists in the stored table ``history``.

    A large history is first filtered to the keys in ``df``, so that a small batch never shuffles all of it.
    """

    def build_flags(keys: DataFrame) -> DataFrame:
        return keys.select(key, lit(True).alias(flag_column)).distinct()

    if fits_broadcast(history):
        flags = build_lookup(build_flags, history)
    else:
        df = materialize(df)
        flags = broadcast_if_small(
            materialize(build_flags(semi_join(history, df.select(key))))
        )
    return df.join(flags, key, "left").fillna({flag_column: False})


def build_reusable_joins(
    side: DataFrame, on: str, how: Literal["left", "left_anti"], *tables: DataFrame
) -> list[DataFrame]:
    """Join each materialized table to the materialized ``side``, for results that are read several times.

    If ``side`` is small, each consumer recomputes a broadcast join, which is cheaper than materializing the result;
    if it is empty, the join is optimized away. Otherwise each join is shuffled once and materialized.
    """
    size = measure_broadcast_size(side)
    if size is None:
        return [materialize(df.join(side, on, how)) for df in tables]
    return [
        df.join(broadcast(side) if size else side.limit(0), on, how) for df in tables
    ]


def skew_safe_join(
    df: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join a materialized ``side`` to a DataFrame whose join keys may be arbitrarily skewed.

    ``side`` is broadcast if it is small enough. Otherwise rows are counted per key, skewed keys are salted with a
    hash of the ``salt_by`` column, and the matching rows of ``side`` are replicated for every salt. Both sides are
    then shuffled and joined using ``strategy`` as the join hint.
    """
    on = list(on)
    if is_broadcastable(side):
        return df.join(broadcast(side), on, how)

    key_hash = xxhash64(*on)
    salts_per_key = ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    skewed_keys = (
        df.groupBy(key_hash.alias("_digest")).agg(salts_per_key).filter("_salts > 1")
    )
    top_skewed_keys = broadcast(
        materialize(skewed_keys.orderBy(desc("_salts")).limit(_MAX_SALTED_KEYS))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = table.withColumn("_digest", key_hash).join(
            top_skewed_keys, "_digest", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_digest", "_salts")

    df = add_salt(df, pmod(xxhash64(salt_by), n_salts))
    side = add_salt(side, explode(sequence(lit(0), n_salts - 1)))
    return df.join(side.hint(strategy), [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, size: str, member: str
) -> DataFrame:
    """Inner-join on ``key``, splitting each group's right side into tiles of about ``TILE_ROWS`` rows.

    Both sides must have the ``size`` column, the group's right-side row count; ``member`` identifies those rows.
    AQE only sees a join's input size, so it would leave a group with a huge output in a single task.
    """
    n_tiles = ceil(col(size) / TILE_ROWS)
    n_tasks = get_task_count(left.sparkSession)
    left = left.withColumn("_tile", explode(sequence(lit(0), n_tiles - 1)))
    right = right.withColumn("_tile", pmod(xxhash64(member), n_tiles)).drop(size)
    on = [key, "_tile"]
    return (
        left.repartition(n_tasks, *on)
        .join(right.repartition(n_tasks, *on).hint("merge"), on)
        .drop("_tile")
    )
