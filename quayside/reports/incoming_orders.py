"""Reports on data that is merged, overwritten, dropped or misrouted when lines are aggregated into orders.

Unless documented otherwise, ``lines`` are the staged lines eligible for aggregation. A redelivered line counts once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    struct,
    try_subtract,
    upper,
    xxhash64,
)

from quayside.config import Config
from quayside.functions.items import base_sku, safe_long_sum, decimal_sum
from quayside.functions.text import or_empty, without_spaces
from quayside.operators.geography import resolve_places
from quayside.operators.lines import cleanse_items, cleanse_recipients
from quayside.operators.orders import BY_NUMBER, get_first_lines
from quayside.operators.routing import SHIP, route_orders
from quayside.scaling.groups import filter_varying_groups, with_group_aggregates
from quayside.scaling.joins import semi_join
from quayside.scaling.scratch import materialize
from quayside.schemas import ORDER_NUMBER

_RAW_RECIPIENT_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "address_1",
    "address_2",
    "city",
    "country",
    "state",
    "zip",
)
# Maps each compared recipient field to its column name.
_RECIPIENT_FIELDS = {
    "customer_first_name": "customer_first_name",
    "customer_last_name": "customer_last_name",
    "address": "address",
    "city": "city",
    "country": "country_code",
    "state": "state_code",
    "zip": "zip",
}


def find_already_stored_orders(
    raw_lines: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Find incoming order numbers that are already stored, with row counts for both sides, including duplicates."""
    incoming = (
        raw_lines.filter(f"{ORDER_NUMBER} != ''")
        .groupBy(ORDER_NUMBER)
        .agg(count("*").alias("n_lines"))
    )
    stored = stored_orders.groupBy(ORDER_NUMBER).agg(
        count("*").alias("n_stored"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
    )
    return incoming.join(stored, ORDER_NUMBER)


def lines_with_several_senders(raw_lines: DataFrame) -> DataFrame:
    """Prefilter lines for :func:`find_order_number_collisions`, keeping order numbers sent by multiple partners."""
    return filter_varying_groups(raw_lines, BY_NUMBER, "partner_id")


def find_order_number_collisions(lines: DataFrame) -> DataFrame:
    """Return each partner that shares an order number with another, and whether it owns the merged order."""
    per_partner = lines.groupBy(ORDER_NUMBER, "partner_id").agg(
        count_distinct("line_id").alias("n_lines"),
        F.min("line_order").alias("line_order"),
    )
    owner_expr = "min_by(partner_id, line_order) AS owner_id"
    return with_group_aggregates(
        materialize(per_partner), BY_NUMBER, owner_expr, having="n_rows > 1"
    ).selectExpr(
        ORDER_NUMBER,
        "partner_id",
        "n_lines",
        "n_rows AS n_partners",
        "partner_id = owner_id AS owns_order",
    )


def lines_with_several_recipients(raw_lines: DataFrame) -> DataFrame:
    """Prefilter lines for :func:`find_recipient_conflicts`, keeping order numbers with multiple raw recipients."""
    return filter_varying_groups(
        raw_lines, BY_NUMBER, xxhash64(*map(or_empty, _RAW_RECIPIENT_COLUMNS))
    )


def find_recipient_conflicts(lines: DataFrame) -> DataFrame:
    """Find lines whose recipient differs from that of the order's first line, and list the differing columns."""
    recipients = cleanse_recipients(lines, col("run_time")).select(
        ORDER_NUMBER,
        "line_id",
        "line_order",
        struct(*_RECIPIENT_FIELDS.values()).alias("own"),
    )
    first_line = "min(struct(line_order, line_id, own)) AS first"
    diff_exprs = (
        f"IF(own.{column} <=> first.own.{column}, NULL, '{field}')"
        for field, column in _RECIPIENT_FIELDS.items()
    )
    compared = with_group_aggregates(
        materialize(recipients), BY_NUMBER, first_line, having="min(own) != max(own)"
    ).selectExpr(
        "line_id",
        ORDER_NUMBER,
        "first.line_id AS first_line_id",
        f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns",
    )
    return compared.filter("differing_columns != ''").distinct()


def lines_of_repeated_items(raw_lines: DataFrame) -> DataFrame:
    """Prefilter lines for :func:`find_overwritten_items`, keeping (order number, SKU) pairs with multiple lines."""
    return filter_varying_groups(
        raw_lines, [ORDER_NUMBER, without_spaces("sku")], "line_id"
    )


def find_overwritten_items(lines: DataFrame) -> DataFrame:
    """Find items with multiple lines, and the units lost because the last quantity overwrites earlier ones."""
    deduplicated = lines.select(
        ORDER_NUMBER, "sku", "partner_id", "quantity", "line_order"
    ).distinct()
    per_file = deduplicated.groupBy(
        ORDER_NUMBER, "sku", "partner_id", "line_order.file_name"
    ).agg(
        count("*").alias("n_lines"),
        decimal_sum("quantity").alias("summed_quantity"),
        F.max(struct("line_order", "quantity")).alias("last_line"),
    )
    items = per_file.groupBy(ORDER_NUMBER, "sku").agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_files"),
        F.max("last_line")["quantity"].alias("kept_quantity"),
        safe_long_sum("summed_quantity").alias("summed_quantity"),
    )
    return items.filter("n_lines > 1").withColumn(
        "lost_quantity", try_subtract("summed_quantity", "kept_quantity")
    )


def find_incomplete_orders(validated_lines: DataFrame) -> DataFrame:
    """Classify orders with a rejected line as 'lost' (no accepted lines), 'partial' (a SKU is missing) or 'complete'."""
    lines = cleanse_items(validated_lines.filter(f"{ORDER_NUMBER} != ''"))
    lines = materialize(
        lines.selectExpr(
            ORDER_NUMBER, "sku", "line_id", "reason IS NULL AS is_accepted"
        )
    )
    affected_lines = semi_join(
        lines, lines.filter("NOT is_accepted").select(ORDER_NUMBER)
    ).distinct()
    per_sku = affected_lines.groupBy(ORDER_NUMBER, "sku").agg(
        expr("count_if(is_accepted) AS n_accepted"),
        expr("count_if(NOT is_accepted) AS n_rejected"),
    )
    per_order = per_sku.groupBy(ORDER_NUMBER).agg(
        F.sum("n_accepted").alias("n_accepted"),
        F.sum("n_rejected").alias("n_rejected"),
        expr("count_if(n_accepted = 0) AS n_lost_skus"),
    )
    status_expr = "CASE WHEN n_accepted = 0 THEN 'lost' WHEN n_lost_skus > 0 THEN 'partial' ELSE 'complete' END"
    return per_order.withColumn("status", expr(status_expr))


def find_missed_exclusions(lines: DataFrame, config: Config) -> DataFrame:
    """Find orders that ship only because the full name of an excluded destination was not recognized."""
    orders = get_first_lines(
        lines, BY_NUMBER, ("partner_id", "country", "state", "state_code")
    )
    shipped = orders.join(config.excluded_states, "state_code", "left_anti")
    resolved = resolve_places(
        shipped.withColumnRenamed("state_code", "shipped_state"),
        config.multiword_gazetteer,
    )
    return (
        route_orders(resolved, config.excluded_states, config.accounts)
        .filter(f"route != '{SHIP}'")
        .selectExpr(
            ORDER_NUMBER,
            "partner_id",
            "shipped_state",
            "state_code AS actual_state",
            "route AS proper_route",
        )
    )


def find_allow_list_near_misses(checked_items: DataFrame, config: Config) -> DataFrame:
    """Find removed SKUs that match the partner's allow list when case, spaces and channel markers are ignored."""
    normalized_sku = base_sku(upper(without_spaces("sku"))).alias("article")
    allow_list = config.derive(
        lambda entries: entries.groupBy("partner_id", normalized_sku).agg(
            F.min("sku").alias("listed_sku")
        ),
        "allowed_skus",
    )
    removed_skus = (
        checked_items.filter("NOT is_allowed")
        .groupBy("partner_id", "sku")
        .agg(
            count("*").alias("n_orders"),
            expr("count_if(NOT order_kept) AS n_emptied_orders"),
        )
    )
    matched = removed_skus.select("*", normalized_sku).join(
        allow_list, ["partner_id", "article"]
    )
    return matched.select(
        "partner_id", "sku", "listed_sku", "n_orders", "n_emptied_orders"
    )
