"""Aggregate accepted lines into orders.

First and last lines are found by aggregating over ``line_order`` instead of sorting each order. Partial aggregation
runs before the shuffle, so a skewed key, such as a placeholder number on a third of all lines, costs no more than
any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    size,
    spark_partition_id,
    xxhash64,
)

from quayside.functions.items import format_items, safe_long_sum
from quayside.functions.sets import set_fingerprint
from quayside.operators.lines import cleanse_recipients
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER

BY_NUMBER = (ORDER_NUMBER,)
BY_PARTNER_AND_NUMBER = ("partner_id", ORDER_NUMBER)

ITEMS_PER_PAGE = 10_000

_RAW_HEADER_COLUMNS = (
    "partner_id",
    "run_time",
    "purchase_order_date",
    "customer_first_name",
    "customer_last_name",
    "address_1",
    "address_2",
    "city",
    "country_id",
    "country_code",
    "state_code",
    "zip",
    "phone",
)
# All line columns that the aggregations read.
AGGREGATION_INPUT_COLUMNS = (
    ORDER_NUMBER,
    "sku",
    "quantity",
    "line_order",
    *_RAW_HEADER_COLUMNS,
)


def get_first_lines(
    lines: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per order with the given columns from its first line, including nulls."""
    value_cols = ", ".join(name for name in columns if name not in key)
    return (
        lines.groupBy(*key)
        .agg(expr(f"min_by(struct({value_cols}), line_order) AS line"))
        .select(*key, "line.*")
    )


def build_order_headers(
    lines: DataFrame, key: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Return one row per order with the cleansed header fields and ``extra`` columns from its first line."""
    first_lines = get_first_lines(lines, key, (*_RAW_HEADER_COLUMNS, *extra))
    return cleanse_recipients(first_lines, col("run_time")).drop(
        "address_1", "address_2"
    )


def deduplicate_items(
    lines: DataFrame,
    key: Sequence[str],
    first_line: Sequence[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """Return one row per order and ``sku``. A repeated SKU is a correction, so the last ``quantity`` is kept.

    If ``first_line`` lists columns, add a ``line`` struct with the sort key followed by those columns, taken from the
    item's first line. If ``keep_order`` is set, add the ``line_order`` of its last line.
    """
    line_agg = (
        [expr(f"min(struct(line_order, {', '.join(first_line)})) AS line")]
        if first_line
        else []
    )
    sort_key_agg = [expr("max(line_order) AS line_order")] if keep_order else []
    return lines.groupBy(*key, "sku").agg(
        expr("max_by(quantity, line_order) AS quantity"), *line_agg, *sort_key_agg
    )


def summarize_orders(
    lines: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the results of :func:`get_first_lines` and :func:`aggregate_item_totals` in a single pass over the lines."""
    items = deduplicate_items(lines, key, first_line=columns)
    orders = items.groupBy(*key).agg(expr("min(line) AS line"), *_total_aggregates())
    return orders.select(*key, "line.*", "n_items", "total_quantity").drop("line_order")


def aggregate_item_totals(items: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``n_items`` and ``total_quantity`` per order. On 64-bit overflow, the total is null and no error is raised."""
    return items.groupBy(*key).agg(*_total_aggregates())


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``n_items`` and ``total_quantity`` to stored orders. Both are 0 for an order with no stored items."""
    totals = aggregate_item_totals(
        items.withColumnRenamed("purchase_order_id", "id"), ["id"]
    )
    return orders.join(totals, "id", "left").withColumns(
        {
            "n_items": expr("coalesce(n_items, 0)"),
            "total_quantity": expr("nvl2(n_items, total_quantity, 0)"),
        }
    )


def nest_items(
    orders: DataFrame,
    items: DataFrame,
    key: Sequence[str],
    page_size: int = ITEMS_PER_PAGE,
) -> DataFrame:
    """Add ``items``, an array of (sku, quantity), to each order.

    An order with more than ``page_size`` items is split into up to ``n_pages`` rows, identified by ``page``, so that
    no single row or task has to hold the entire order.
    """
    key = list(key)
    oversized = (
        items.groupBy(*key)
        .agg(ceil(count("*") / page_size).alias("n_pages"))
        .filter("n_pages > 1")
    )
    pages = (
        items.withColumn("salt", xxhash64("sku", "quantity", spark_partition_id()))
        .join(broadcast_if_small(materialize(oversized)), key, "left")
        .groupBy(*key, "n_pages", expr("pmod(salt, n_pages) AS page"))
        .agg(expr("sort_array(collect_list(struct(sku, quantity))) AS items"))
    )
    nested_orders = orders.join(pages, key, "left").fillna({"n_pages": 1, "page": 0})
    return nested_orders.withColumn("items", expr("coalesce(items, array())"))


def compute_item_fingerprints(items: DataFrame) -> DataFrame:
    """Return each stored order's ``id`` with ``goods``, a fingerprint of its set of (sku, quantity) pairs."""
    distinct_items = items.selectExpr(
        "purchase_order_id AS id", "sku", "quantity"
    ).distinct()
    return distinct_items.groupBy("id").agg(
        set_fingerprint("sku", "quantity").alias("goods")
    )


def format_order_items(nested_orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format :func:`nest_items` output for display: one row per order, with ``n_items`` and an ``items`` string."""
    single_page = nested_orders.filter("n_pages = 1").select(*columns, "items")
    multi_page = (
        nested_orders.filter("n_pages > 1")
        .groupBy(*columns)
        .agg(flatten(collect_list("items")))
    )
    return single_page.union(multi_page).select(
        *columns,
        size("items").cast("bigint").alias("n_items"),
        format_items("items").alias("items"),
    )


def _total_aggregates() -> tuple[Column, Column]:
    return count("*").alias("n_items"), safe_long_sum("quantity").alias(
        "total_quantity"
    )
