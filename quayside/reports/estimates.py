"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from quayside.functions.items import safe_long_sum
from quayside.functions.text import without_spaces
from quayside.functions.times import format_month

# 2^14 registers give a standard error below 1%.
_HLL_BITS = 14
_MERGE_BRANCHES = 1024


def estimate_partner_reach(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct (address, zip) pairs for each account, per month and for 'all' months."""
    destination_hash = expr(
        "IF(address IS NULL OR zip IS NULL, NULL, xxhash64(address, zip))"
    )
    monthly = orders.groupBy(
        "partner_id", format_month(col("date_added")).alias("month")
    ).agg(
        count("*").alias("n_orders"),
        hll_sketch_agg(destination_hash, _HLL_BITS).alias("sketch"),
    )
    periods = monthly.withColumn("month", explode(array("month", lit("all"))))
    return periods.groupBy("partner_id", "month").agg(
        F.sum("n_orders").alias("n_orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_destinations"),
    )


def estimate_order_size_quantiles(
    orders: DataFrame,
    items: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of units per order for each account, with a relative rank error of at most ``rank_error``.

    The sketch stores doubles, so order sizes above 2**53 lose precision.
    """
    order_sizes = items.groupBy(col("purchase_order_id").alias("id")).agg(
        safe_long_sum("quantity").alias("units")
    )
    quantiles = percentile_approx(
        "units", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    orders_with_size = orders.join(order_sizes, "id")
    per_account = orders_with_size.groupBy("partner_id").agg(
        count("*").alias("n_orders"), quantiles.alias("sizes")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "sizes")).alias(
        "percentile", "units"
    )
    return per_account.select("*", by_percentile).select(
        "partner_id", "percentile", "n_orders", "units"
    )


def estimate_frequent_skus(
    lines: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find frequent SKUs (heavy hitters) using an approximate top-k sketch.

    Returns every SKU whose share of the lines is at least ``min_share``, and none below ``min_share - 2 * error``.
    Counts are accurate to within ``error`` times the total line count.
    """
    # The sketch's count error is at most 3.5 / max_tracked of the total.
    max_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    skus = lines.select(without_spaces("sku").alias("sku")).filter("sku != ''")
    # Merge sketches in two stages so that no single task receives a sketch from every partition.
    partial_sketches = skus.groupBy(spark_partition_id() % _MERGE_BRANCHES).agg(
        count("*").alias("n_lines"),
        expr(f"approx_top_k_accumulate(sku, {max_tracked}) AS sketch"),
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Combining zero sketches raises an error; grouping by a constant makes empty input return no rows instead.
    summary = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_lines").alias("n_all"), expr(top_k_expr).alias("leaders")
    )
    top_skus = summary.selectExpr("n_all", "inline(leaders) AS (sku, n_lines)")
    return top_skus.filter(col("n_lines") >= col("n_all") * (min_share - error)).drop(
        "n_all"
    )
