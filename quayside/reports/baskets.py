"""Market basket analysis: exact SKU co-occurrence counts without enumerating every pair in a very large basket.

A pair that occurs in ``min_baskets`` baskets still occurs in at least one after excluding each SKU's
``min_baskets - 1`` largest baskets. Candidate pairs are therefore generated without those baskets, then looked up
in them to complete the counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    row_number,
)

from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.joins import tiled_join
from quayside.scaling.scratch import materialize

# Up to this size, enumerating a basket's pairs is cheaper than deferring it to the lookup step.
MAX_SMALL_BASKET_SIZE = 128


def find_frequent_pairs(
    items: DataFrame, min_baskets: int = 3, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the SKU pairs that occur together in at least ``min_baskets`` orders, with their lift."""
    basket_items = (
        items.filter("quantity > 0 AND sku != ''")
        .selectExpr("purchase_order_id AS basket", "sku")
        .distinct()
    )
    basket_items = materialize(basket_items)
    support = materialize(
        basket_items.groupBy("sku").count().filter(col("count") >= min_baskets)
    )
    frequent = basket_items.join(support, "sku", "left_semi")
    sized_items = materialize(
        with_group_aggregates(
            frequent, ["basket"], having="n_rows > 1"
        ).withColumnRenamed("n_rows", "size")
    )

    large_baskets = sized_items.filter(col("size") > small_basket)
    pairs = (
        _count_pairs(sized_items)
        if large_baskets.isEmpty()
        else _count_candidate_pairs(sized_items, large_baskets, min_baskets)
    )
    n_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    return (
        pairs.filter(col("n_together") >= min_baskets)
        .join(support.toDF("sku_b", "n_b"), "sku_b")
        .join(support.toDF("sku_a", "n_a"), "sku_a")
        .withColumn(
            "lift",
            col("n_together") * n_baskets / (col("n_a").cast("double") * col("n_b")),
        )
        .select("sku_a", "sku_b", "n_together", "n_a", "n_b", "lift")
    )


def _count_pairs(sized_items: DataFrame) -> DataFrame:
    left = sized_items.withColumnRenamed("sku", "sku_a")
    right = sized_items.withColumnRenamed("sku", "sku_b")
    pairs = tiled_join(left, right, key="basket", size="size", member="sku_b").filter(
        "sku_a < sku_b"
    )
    return pairs.groupBy("sku_a", "sku_b").agg(count("*").alias("n_together"))


def _count_candidate_pairs(
    sized_items: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return exact co-occurrence counts for all pairs that can reach ``min_baskets``."""
    largest_first = Window.partitionBy("sku").orderBy(desc("size"), "basket")
    ranked = large_baskets.withColumn("rank", row_number().over(largest_first))
    deferred = materialize(
        ranked.filter(col("rank") < min_baskets).select("basket", "sku")
    )
    candidates = materialize(
        _count_pairs(
            materialize(sized_items.join(deferred, ["basket", "sku"], "left_anti"))
        )
    )

    deferred_by_sku = deferred.groupBy("sku").agg(collect_list("basket"))
    uncounted_baskets = (
        "array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"
    )
    deferred_matches = (
        candidates.join(deferred_by_sku.toDF("sku_a", "aside_a"), "sku_a", "left")
        .join(deferred_by_sku.toDF("sku_b", "aside_b"), "sku_b", "left")
        .filter(f"n_together + size({uncounted_baskets}) >= {min_baskets}")
        .selectExpr("sku_a", "sku_b", f"explode({uncounted_baskets}) AS basket")
        .join(
            large_baskets.selectExpr("basket", "sku AS sku_a"),
            ["basket", "sku_a"],
            "left_semi",
        )
        .join(
            large_baskets.selectExpr("basket", "sku AS sku_b"),
            ["basket", "sku_b"],
            "left_semi",
        )
        .selectExpr("sku_a", "sku_b", "1L AS n_together")
    )
    return (
        candidates.union(deferred_matches)
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("n_together").alias("n_together"))
    )
