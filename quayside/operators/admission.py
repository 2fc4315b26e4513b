"""Build orders from accepted lines and check them against the allow-list, routing and target table constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, get, least, lit, when

from quayside.config import Config
from quayside.operators.allow_list import NOT_ALLOWED, AllowList, mark_allowed
from quayside.operators.geography import with_state_id
from quayside.operators.orders import BY_NUMBER, build_order_headers, deduplicate_items
from quayside.operators.routing import UNABLE, route_orders
from quayside.operators.rules import ItemRule, Rule
from quayside.scaling.joins import mark_matches, build_reusable_joins
from quayside.scaling.scratch import (
    materialize_for_grouping,
    materialize_with_unique_id,
)
from quayside.schemas import ORDER_NUMBER

# Order outcomes, in addition to UNABLE (cannot be shipped).
EMPTIED = "emptied"
QUARANTINED = "quarantined"
KNOWN = "known"
STORED = "stored"

TABLE_CONSTRAINTS = (
    Rule("Address is too long", "length(address) <= 255"),
    ItemRule("Quantity is out of range", "quantity BETWEEN -2147483648 AND 2147483647"),
)


@dataclass(frozen=True)
class OrderBatch:
    """The orders and items of one run. Both include the order's ``serial``, ``outcome`` and ``reason``."""

    orders: DataFrame
    items: DataFrame

    def stored_orders(self, last_id: int) -> DataFrame:
        """Return the orders to store, each with a new ``id`` greater than ``last_id``."""
        return self.orders.filter(f"outcome = '{STORED}'").selectExpr(
            f"serial + {last_id} AS id", "*"
        )

    def order_rows(self, last_id: int) -> DataFrame:
        """Return :meth:`stored_orders` in the ``purchase_orders`` schema."""
        return self.stored_orders(last_id).selectExpr(
            "id",
            ORDER_NUMBER,
            "purchase_order_date",
            "CAST(run_time AS timestamp_ntz) AS date_added",
            "customer_first_name",
            "customer_last_name",
            "address",
            "city",
            "state_id",
            "zip",
            "country_id",
            "phone",
            "account_id AS partner_id",
        )

    def item_rows(self, last_id: int) -> DataFrame:
        """Return the ``purchase_order_items`` rows that correspond to :meth:`order_rows`."""
        stored_items = self.items.filter(f"is_allowed AND outcome = '{STORED}'")
        return stored_items.selectExpr(
            f"serial + {last_id} AS purchase_order_id", "sku", "quantity"
        )

    def removed_items(self) -> DataFrame:
        """Return the items that the order's partner is not allowed to sell."""
        disallowed_items = self.items.filter("NOT is_allowed").drop(
            "serial", "is_allowed", "outcome"
        )
        return disallowed_items.withColumn("reason", lit(NOT_ALLOWED))

    def held(self, *outcomes: str) -> DataFrame:
        """Return the orders with any of the given outcomes, one row per allowed item."""
        has_outcome = col("outcome").isin(*outcomes)
        items = self.items.filter(has_outcome & col("is_allowed")).select(
            "serial", "sku", "quantity"
        )
        return self.orders.filter(has_outcome).join(items, "serial").drop("serial")


def classify_orders(
    lines: DataFrame,
    config: Config,
    key: Sequence[str] = BY_NUMBER,
    constraints: Sequence[Rule] = TABLE_CONSTRAINTS,
    allow_list: AllowList | None = None,
    known_orders: DataFrame | None = None,
) -> OrderBatch:
    """Aggregate materialized, accepted lines into orders and assign each the first outcome that applies.

    The outcome is 'emptied' if the allow-list removes every item, 'unable' if the order cannot ship, 'quarantined' if
    it violates one of the ordered ``constraints``, 'known' if its number is in ``known_orders``, and 'stored' otherwise.
    """
    headers = with_state_id(build_order_headers(lines, key), config.state_ids)
    routed = _mark_known(
        route_orders(headers, config.excluded_states, config.accounts), known_orders
    )
    orders = materialize_with_unique_id(
        routed.withColumn(
            "order_breaks", _first_violation_index(constraints, on_items=False)
        )
    )

    order_cols = dict.fromkeys(
        [*key, "partner_id", "serial", "route", "order_breaks", "is_known"]
    )
    items = deduplicate_items(lines, key).join(orders.select(*order_cols), list(key))
    items = (
        mark_allowed(items, allow_list)
        if allow_list
        else items.withColumn("is_allowed", lit(True))
    )
    items = materialize_for_grouping(items)

    failed_orders = materialize_for_grouping(
        _find_orders_failing_item_checks(items, constraints)
    )
    orders, items = build_reusable_joins(failed_orders, "serial", "left", orders, items)
    return OrderBatch(
        _with_outcome(orders, constraints),
        _with_outcome(items, constraints).drop("route"),
    )


def _first_violation_index(constraints: Sequence[Rule], on_items: bool) -> Column:
    """Return the index of the first violated constraint: item-level if ``on_items``, otherwise order-level."""
    applicable = (
        (index, rule)
        for index, rule in enumerate(constraints)
        if isinstance(rule, ItemRule) == on_items
    )
    return coalesce(
        *(when(rule.is_broken(), index) for index, rule in applicable),
        lit(None).cast("int"),
    )


def _mark_known(orders: DataFrame, known_orders: DataFrame | None) -> DataFrame:
    if known_orders is None:
        return orders.withColumn("is_known", lit(False))
    return mark_matches(orders, known_orders, ORDER_NUMBER, "is_known")


def _find_orders_failing_item_checks(
    items: DataFrame, constraints: Sequence[Rule]
) -> DataFrame:
    """Find orders with no allowed items, or with an allowed item that violates a constraint. The result is usually small."""
    orders = items.groupBy("serial").agg(
        expr("NOT bool_or(is_allowed) AS is_emptied"),
        F.min(
            when(col("is_allowed"), _first_violation_index(constraints, on_items=True))
        ).alias("item_breaks"),
    )
    return orders.filter("is_emptied OR item_breaks IS NOT NULL")


def _with_outcome(df: DataFrame, constraints: Sequence[Rule]) -> DataFrame:
    outcome = f"""CASE
        WHEN is_emptied THEN '{EMPTIED}'
        WHEN route = '{UNABLE}' THEN '{UNABLE}'
        WHEN coalesce(order_breaks, item_breaks) IS NOT NULL THEN '{QUARANTINED}'
        WHEN is_known THEN '{KNOWN}'
        ELSE '{STORED}' END"""
    reason = f"""CASE outcome
        WHEN '{EMPTIED}' THEN 'No item is allowed'
        WHEN '{UNABLE}' THEN 'No account ships to this state'
        WHEN '{KNOWN}' THEN 'Order is already stored'
        ELSE broken_constraint END"""
    violation = get(
        array(*(lit(rule.reason) for rule in constraints)),
        least("order_breaks", "item_breaks"),
    )
    return (
        df.withColumns({"outcome": expr(outcome), "broken_constraint": violation})
        .withColumn("reason", expr(reason))
        .drop(
            "is_emptied", "is_known", "order_breaks", "item_breaks", "broken_constraint"
        )
    )
