"""Restrict partners to the SKUs that they are allowed to sell."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from quayside.operators.orders import deduplicate_items
from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small

NOT_ALLOWED = "Sku is not allowed for this partner"


class AllowList(NamedTuple):
    """Lookup tables built by :func:`restricted_partners` and :func:`listed_skus`."""

    partners: DataFrame
    skus: DataFrame


def restricted_partners(allowed_skus: DataFrame) -> DataFrame:
    """Return the partners that have an allow-list."""
    return allowed_skus.selectExpr("partner_id", "true AS is_restricted").distinct()


def listed_skus(allowed_skus: DataFrame) -> DataFrame:
    """Return the distinct (partner_id, sku) allow-list entries, without normalization."""
    return allowed_skus.selectExpr("partner_id", "sku", "true AS is_listed").distinct()


def mark_allowed(items: DataFrame, allow_list: AllowList) -> DataFrame:
    """Add ``is_allowed`` to items that include their order's ``partner_id``. Partners with no allow-list are unrestricted."""
    return (
        items.join(allow_list.partners, "partner_id", "left")
        .join(allow_list.skus, ["partner_id", "sku"], "left")
        .withColumn(
            "is_allowed", expr("is_restricted IS NULL OR is_listed IS NOT NULL")
        )
        .drop("is_restricted", "is_listed")
    )


def build_checked_items(
    lines: DataFrame, key: Sequence[str], allow_list: AllowList
) -> DataFrame:
    """Deduplicate lines into items and add the order's ``partner_id``, ``is_allowed`` and ``order_kept``.

    An order is kept if any of its items is allowed.
    """
    items = materialize(deduplicate_items(lines, key, first_line=["partner_id"]))
    with_partner = with_group_aggregates(
        items, key, "min(line).partner_id AS partner_id"
    )
    checked = materialize(
        mark_allowed(with_partner, allow_list).select(
            *key, "sku", "quantity", "partner_id", "is_allowed"
        )
    )
    empty_orders = materialize(
        checked.groupBy(*key)
        .agg(bool_or("is_allowed").alias("order_kept"))
        .filter("NOT order_kept")
    )
    return checked.join(broadcast_if_small(empty_orders), list(key), "left").fillna(
        {"order_kept": True}
    )
