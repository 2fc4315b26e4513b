"""Queries that aggregate the staged lines into orders, route the orders and audit the aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from quayside.functions.contact import format_zip, concat_address_lines
from quayside.functions.text import title_case
from quayside.operators.admission import QUARANTINED, TABLE_CONSTRAINTS
from quayside.operators.allow_list import NOT_ALLOWED, build_checked_items
from quayside.operators.orders import (
    BY_NUMBER,
    BY_PARTNER_AND_NUMBER,
    build_order_headers,
    deduplicate_items,
    summarize_orders,
)
from quayside.operators.routing import UNABLE
from quayside.operators.rules import Rule
from quayside.plans.merges import append_orders
from quayside.plans.staged_lines import foldable_lines, build_shipping_plan
from quayside.queries.dataset import RUN, RUN_TIME, Dataset
from quayside.reports import incoming_orders as reports
from quayside.schemas import ORDER_NUMBER


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accepted lines by order number, taking each order's header from its first line."""
    return build_order_headers(
        Dataset(spark, data_dir).foldable_lines(), BY_NUMBER, extra=["line_id"]
    ).selectExpr(
        ORDER_NUMBER,
        "partner_id",
        "purchase_order_date",
        "customer_first_name",
        "customer_last_name",
        "address",
        "city",
        "country_code AS country",
        "state_code AS state",
        "zip",
        "phone",
        "line_id AS first_line_id",
    )


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items by order number and SKU, keeping the quantity from the last line."""
    return deduplicate_items(Dataset(spark, data_dir).foldable_lines(), BY_NUMBER)


def orders_per_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accepted lines by partner and order number, so that numbers don't collide across partners."""
    lines = foldable_lines(Dataset(spark, data_dir).screened_lines(), RUN_TIME)
    header_columns = ("line_id", "customer_first_name", "address_1", "address_2", "zip")
    return summarize_orders(lines, BY_PARTNER_AND_NUMBER, header_columns).select(
        *BY_PARTNER_AND_NUMBER,
        col("line_id").alias("first_line_id"),
        title_case("customer_first_name").alias("customer_first_name"),
        concat_address_lines("address_1", "address_2").alias("address"),
        format_zip("zip").alias("zip"),
        "n_items",
        "total_quantity",
    )


def route_shipping(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Route orders to shipping accounts and split them into ``shippable_orders`` and ``unshippable_orders``."""
    dataset = Dataset(spark, data_dir)
    shipping_plan = build_shipping_plan(dataset.foldable_lines(), dataset.config)
    return dataset.split(
        output,
        batch_id,
        shipping_plan,
        unshippable_orders=col("route") == UNABLE,
        shippable_orders=lit(True),
    )


def filter_allowed_skus(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Check every item against its partner's allow-list, and write those that fail to ``removed_items``."""
    dataset = Dataset(spark, data_dir)
    items = build_checked_items(
        dataset.foldable_lines(), BY_NUMBER, dataset.config.allow_list
    )
    removed_items = items.filter("NOT is_allowed").drop("is_allowed")
    dataset.save(
        output,
        batch_id,
        removed_items=removed_items.withColumn("reason", lit(NOT_ALLOWED)),
    )
    return items


def allow_list_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that fail the allow-list check only because of a minor spelling difference."""
    dataset = Dataset(spark, data_dir)
    items = build_checked_items(
        dataset.foldable_lines(), BY_NUMBER, dataset.config.allow_list
    )
    return reports.find_allow_list_near_misses(items, dataset.config)


def quarantine_failed_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: str = RUN,
    constraints: Sequence[Rule] = TABLE_CONSTRAINTS,
) -> DataFrame:
    """Store the shippable orders that satisfy the constraints, and return those written to ``quarantined_orders``."""
    dataset = Dataset(spark, data_dir)
    staged_orders = dataset.staged_orders(constraints=constraints)
    store = dataset.store(output)
    append_orders(
        staged_orders,
        store,
        batch_id,
        quarantined_orders=staged_orders.held(QUARANTINED),
    )
    quarantined = store.read("quarantined_orders", [batch_id])
    return quarantined.groupBy(
        ORDER_NUMBER, col("account_id").alias("partner_id"), "reason"
    ).agg(count("*").alias("n_items"))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming order numbers that are already stored."""
    dataset = Dataset(spark, data_dir)
    return reports.find_already_stored_orders(
        dataset["order_lines"], dataset["purchase_orders"]
    )


def po_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers used by multiple partners, whose orders the import merges into one."""
    return reports.find_order_number_collisions(
        Dataset(spark, data_dir).foldable_lines(reports.lines_with_several_senders)
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that would ship to the wrong recipient because they conflict with the order header."""
    return reports.find_recipient_conflicts(
        Dataset(spark, data_dir).foldable_lines(reports.lines_with_several_recipients)
    )


def overwritten_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units lost when a duplicate SKU overwrites the earlier quantity."""
    return reports.find_overwritten_items(
        Dataset(spark, data_dir).foldable_lines(reports.lines_of_repeated_items)
    )


def partial_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that would ship incomplete, or not at all, because lines were rejected."""
    return reports.find_incomplete_orders(Dataset(spark, data_dir).screened_lines())


def exclusion_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that ship to an excluded state because its full name wasn't recognised."""
    dataset = Dataset(spark, data_dir)
    return reports.find_missed_exclusions(dataset.foldable_lines(), dataset.config)
