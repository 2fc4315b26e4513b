"""Demand reports by SKU, week, account and destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    unix_date,
)

from quayside.functions.items import base_sku, decimal_sum
from quayside.functions.times import week_start
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import repartition_if_small


def aggregate_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate positive-quantity items into ``units`` and ``n_rows`` per order and non-empty SKU, joined to orders."""
    sales = (
        items.filter("quantity > 0 AND sku != ''")
        .groupBy(col("purchase_order_id").alias("id"), "sku")
        .agg(F.sum("quantity").alias("units"), count("*").alias("n_rows"))
    )
    return sales.join(orders, "id")


def compute_weekly_demand(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count units, orders and partners per base SKU and week, with a rolling four-week sum of units."""
    sales = aggregate_sales(
        orders, repartition_if_small(items).withColumn("sku", base_sku("sku"))
    )
    weekly = sales.groupBy(
        col("sku").alias("base_sku"), week_start(col("date_added")).alias("week_start")
    ).agg(
        F.sum("units").alias("units"),
        count("*").alias("n_orders"),
        count_distinct("partner_id").alias("n_partners"),
    )
    four_week_window = (
        Window.partitionBy("base_sku")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly.withColumn("units_4_weeks", F.sum("units").over(four_week_window))


def rank_best_sellers(
    orders: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each account's ``top_n`` SKUs by units, with their share of the account's total units."""
    per_sku = (
        aggregate_sales(orders, items)
        .groupBy("partner_id", "sku")
        .agg(F.sum("units").alias("units"))
    )
    totals = per_sku.groupBy("partner_id").agg(F.sum("units").alias("all_units"))
    # Spark also applies the rank limit before the shuffle, so each task shuffles at most top_n rows per account.
    rank = row_number().over(
        Window.partitionBy("partner_id").orderBy(desc("units"), "sku")
    )
    top_skus = per_sku.withColumn("sku_rank", rank).filter(col("sku_rank") <= top_n)
    return top_skus.join(totals, "partner_id").selectExpr(
        "partner_id", "sku_rank", "sku", "units", "units / all_units AS share"
    )


def rollup_by_destination(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders, accounts and units per state, per country and overall."""
    order_sizes = items.groupBy(col("purchase_order_id").alias("id")).agg(
        decimal_sum("quantity").alias("units")
    )
    preaggregated = (
        orders.join(order_sizes, "id", "left")
        .groupBy("country_id", "state_id", "partner_id")
        .agg(count("*").alias("n_orders"), F.sum("units").alias("units"))
    )
    preaggregated = materialize(preaggregated)
    metrics = (
        expr("coalesce(sum(n_orders), 0) AS n_orders"),
        expr("count(DISTINCT partner_id) AS n_partners"),
        expr("try_cast(coalesce(sum(units), 0) AS bigint) AS units"),
    )
    subtotals = preaggregated.groupingSets(
        [["country_id", "state_id"], ["country_id"]], "country_id", "state_id"
    ).agg(expr("IF(grouping(state_id) = 0, 'state', 'country') AS level"), *metrics)
    # Unlike a rollup, a global aggregate returns the grand total row even when there are no orders.
    all_levels = subtotals.unionByName(
        preaggregated.agg(lit("all").alias("level"), *metrics), allowMissingColumns=True
    )
    return all_levels.select(
        "level", "country_id", "state_id", "n_orders", "n_partners", "units"
    )
