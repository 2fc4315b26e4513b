"""Tests that the operators for large, skewed data match their simple equivalents."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, spark_partition_id

from quayside.operators.orders import format_order_items, nest_items
from quayside.queries import imports
from quayside.queries.catalogue import all_queries
from quayside.queries.statements import load_statement
from quayside.reports.baskets import find_frequent_pairs
from quayside.scaling import sizing
from quayside.scaling.components import connected_components
from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.joins import skew_safe_join, anti_join
from quayside.scaling.ordered import (
    with_preceding_aggregates,
    highest,
    min_aggregate,
    total,
)
from quayside.scaling.scratch import materialize_with_unique_id, scratch_folder
from quayside.schemas import SCHEMAS
from tests.support import assert_same_rows, find_components, collect_rows, run_sql


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and some values are null."""
    key_expr = "IF(id % 3 = 0, 50, id % 101) AS key"
    value_expr = "IF(id % 7 < 3, NULL, hash(id) % 1000) AS value"
    return spark.range(3000).selectExpr("id", key_expr, value_expr)


def test_running_aggregates_match_window_across_partitions(skewed, as_if_huge):
    df = skewed.withColumn("key", nullif("key", lit(50)))
    value, order_by = col("value"), [desc("id")]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", *(agg_fn(value).over(preceding_window) for agg_fn in (F.max, F.min, F.sum))
    )
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        order_by,
        high=highest(value),
        low=min_aggregate(value),
        total=total(value),
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_group_aggregates_match_window_for_hot_and_regular_keys(skewed, as_if_huge):
    df = skewed.filter("id < 700")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "key",
        "id",
        "value",
        count("*").over(window).alias("n"),
        F.max("value").over(window),
    )
    actual_df = with_group_aggregates(
        df, ["key"], "max(value) AS top", having="n_rows != 4"
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.filter("n != 4"))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(-500, 500)] + [
        (1000, n) for n in range(1001, 1600)
    ]
    edges += [
        (rng.randrange(2000, 2900), rng.randrange(2000, 2900)) for _ in range(500)
    ]
    component_by_node = find_components(edges)
    sizes = Counter(component_by_node.values())
    actual_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint"), edges_per_task=60
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(node, min_id, sizes[min_id]) for node, min_id in component_by_node.items()],
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 4])
def test_frequent_pair_counts_are_exact_with_large_baskets(
    spark, as_if_huge, min_baskets
):
    rng = random.Random(9)
    sizes = [60, 55, 30, 30, 12] + [2, 3, 6] * 40
    baskets = [sorted(f"K{n}" for n in rng.sample(range(60), size)) for size in sizes]
    items = [
        (basket_id, sku, 1) for basket_id, skus in enumerate(baskets) for sku in skus
    ]
    pair_counts = Counter(pair for skus in baskets for pair in combinations(skus, 2))
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(items, SCHEMAS["purchase_order_items"]),
        min_baskets,
        small_basket=5,
    )
    expected = [(*pair, n) for pair, n in pair_counts.items() if n >= min_baskets]
    assert_same_rows(collect_rows(pairs_df, "sku_a", "sku_b", "n_together"), expected)


def test_large_order_is_paginated_and_formatted_with_all_items(spark, skewed):
    items_df = skewed.selectExpr(
        "key AS id", "string(id % 400) AS sku", "id % 2 AS quantity"
    )
    nested_df = nest_items(spark.range(102), items_df, ["id"], page_size=100)
    assert nested_df.agg(F.max(F.size("items"))).first()[0] < 200

    items_by_order = defaultdict(list)
    for order_id, sku, quantity in sorted(collect_rows(items_df)):
        items_by_order[order_id].append(f"{sku}:{quantity}")
    expected = [
        (n, len(items_by_order[n]), ",".join(items_by_order[n])) for n in range(102)
    ]
    assert_same_rows(collect_rows(format_order_items(nested_df, ["id"])), expected)


def test_generated_ids_are_unique_nearly_dense_and_stable(skewed):
    materialized_df = materialize_with_unique_id(skewed.repartition(7, "id"))
    serials = dict(collect_rows(materialized_df, "id", "serial"))
    assert (
        len(set(serials.values())) == 3000
        and min(serials.values()) == 1
        and max(serials.values()) < 4000
    )
    assert (
        dict(collect_rows(materialized_df.filter("id % 5 = 0"), "id", "serial")).items()
        <= serials.items()
    )


def test_broadcast_hint_is_applied_only_below_size_threshold(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for width, expect_broadcast in ((10, True), (sizing.BROADCAST_BYTES // 10, False)):
        right_df = sizing.broadcast_if_small(
            spark.range(10).selectExpr("id", f"repeat(string(id), {width})")
        )
        spark.range(10).join(right_df, "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast


@pytest.mark.parametrize("n_known", [0, 5, 500, 995])
def test_anti_join_returns_unmatched_rows_at_any_match_rate(
    spark, monkeypatch, n_known
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    df = spark.range(1000).selectExpr("id", "string(id) AS content")
    history_df = spark.range(n_known).union(spark.range(-n_known, n_known))
    assert_same_rows(
        collect_rows(anti_join(df, history_df)),
        [(n, str(n)) for n in range(n_known, 1000)],
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "x")
    second_path = scratch_folder(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and second_path.startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "name",
    [
        "append_new_orders",
        "dedupe_stored_orders",
        "filter_allowed_skus",
        "identical_files",
        "near_duplicate_files",
        "order_header_conflicts",
        "order_version_history",
        "overwritten_quantities",
        "po_number_collisions",
        "probable_double_orders",
        "rejected_line_recovery",
        "trace_orders_to_files",
        "upsert_orders",
    ],
)
def test_large_table_code_paths_match_reference_sql(spark, odd_dir, as_if_huge, name):
    assert_same_rows(
        collect_rows(all_queries()[name](spark, odd_dir)),
        run_sql(odd_dir, load_statement(name))[1],
    )


def test_import_result_is_unchanged_without_broadcast(spark, odd_dir, request):
    expected = collect_rows(imports.import_reconciliation(spark, odd_dir))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        collect_rows(imports.import_reconciliation(spark, odd_dir)), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, as_if_huge, how):
    left_df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 200, 7)) AS k"
    )
    right_df = spark.range(150).selectExpr("id % 100 AS k", "id AS v")
    joined_df = skew_safe_join(left_df, right_df, ["k"], "id", how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "k", how))
    )
    key_partitions = collect_rows(
        joined_df.withColumn("task", spark_partition_id()), "k", "task"
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 6
