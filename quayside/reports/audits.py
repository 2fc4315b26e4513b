"""Reconciliation of file, line and order counts, and integrity checks across the stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
)

from quayside.config import Config
from quayside.operators.admission import EMPTIED, QUARANTINED, STORED
from quayside.operators.orders import with_item_totals
from quayside.operators.routing import UNABLE
from quayside.plans.import_run import ImportRun
from quayside.scaling.ordered import with_preceding_aggregates, highest
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.store import Store

_INTEGRITY_CHECKS = {
    "no_items": "has_items IS NULL",
    "unknown_partner": "has_order AND known_partner IS NULL",
    "no_country": "has_order AND known_country IS NULL",
    "no_state": "has_order AND state_country_id IS NULL",
    "state_outside_country": "known_country AND state_country_id != country_id",
    "no_order": "has_order IS NULL",
    "repeated_sku": "most_repeats > 1",
    "empty_sku": "has_empty_sku",
    "bad_quantity": "least_quantity <= 0",
}


def reconcile_import(run: ImportRun) -> DataFrame:
    """Count each configured partner's files, lines and orders in a run, in total and by outcome."""
    file_counts = run.files.groupBy("partner_id").agg(
        count("*").alias("n_files"), count_if("is_valid").alias("n_valid_files")
    )
    line_counts = run.lines.groupBy("partner_id").agg(
        count("*").alias("n_lines"), count("reason").alias("n_rejected")
    )
    order_counts = run.book.orders.groupBy("partner_id").agg(
        count("*").alias("n_orders"),
        *(
            expr(f"count_if(outcome = '{name}') AS n_{name}")
            for name in (EMPTIED, UNABLE, QUARANTINED, STORED)
        ),
    )
    counts = file_counts.join(line_counts, "partner_id", "left").join(
        order_counts, "partner_id", "left"
    )
    return (
        run.config.folders.select("partner_id")
        .join(counts, "partner_id", "left")
        .fillna(0)
    )


def count_stored_by_partner(store: Store, batches: Collection[str]) -> DataFrame:
    """Count the rows stored by ``batches``: files and file items by sender, orders and items by shipping account."""
    items_per_file = (
        store.read("file_items", batches)
        .groupBy(col("purchase_order_file_id").alias("id"))
        .count()
    )
    file_counts = (
        store.read("file_ledger", batches)
        .join(items_per_file, "id", "left")
        .groupBy("partner_id")
        .agg(count("*").alias("n_files"), F.sum("count").alias("n_file_items"))
    )
    order_counts = (
        with_item_totals(
            store.read("purchase_orders", batches),
            store.read("purchase_order_items", batches),
        )
        .groupBy("partner_id")
        .agg(
            count("*").alias("n_orders"),
            *(F.sum(name).alias(name) for name in ("n_items", "total_quantity")),
        )
    )
    return file_counts.join(order_counts, "partner_id", "full").fillna(0)


def reconcile_ledger(
    orders: DataFrame, ledger: DataFrame, file_items: DataFrame
) -> DataFrame:
    """Find order numbers that were received but not stored, or stored but not in the ledger, with their first occurrence."""
    items_per_file = file_items.groupBy(
        col("purchase_order_file_id").alias("id"), ORDER_NUMBER
    ).count()
    received = items_per_file.join(ledger, "id").selectExpr(
        ORDER_NUMBER,
        "false AS is_order",
        "count",
        "loaded_at AS seen",
        "id",
        "partner_id",
    )
    stored = orders.selectExpr(
        ORDER_NUMBER,
        "true AS is_order",
        "1L AS count",
        "date_added AS seen",
        "id",
        "partner_id",
    )
    status_expr = "CASE WHEN every(is_order) THEN 'not_in_ledger' WHEN NOT any(is_order) THEN 'not_stored' END"
    reconciled = (
        received.union(stored)
        .groupBy(ORDER_NUMBER)
        .agg(
            expr(status_expr).alias("status"),
            expr("sum(count) AS n_rows"),
            expr("min(seen) AS first_seen"),
            expr("min_by(partner_id, (seen, id)) AS partner_id"),
        )
    )
    return reconciled.filter("status IS NOT NULL")


def find_source_files(
    orders: DataFrame, ledger: DataFrame, file_items: DataFrame, config: Config
) -> DataFrame:
    """Match each stored order to the latest file containing its order number as of ``date_added``, if any.

    The file must come from the order's account, or from a partner that uses it as its international account.
    """
    file_events = (
        file_items.selectExpr("purchase_order_file_id AS id", ORDER_NUMBER)
        .distinct()
        .join(ledger, "id")
        .join(config.accounts, "partner_id", "left")
        .withColumn(
            "partner_id",
            explode(array_compact(array("partner_id", "international_id"))),
        )
        .selectExpr(
            "partner_id",
            ORDER_NUMBER,
            "loaded_at AS moment",
            "struct(loaded_at, id, file_name) AS file",
        )
    )
    order_events = orders.selectExpr(
        "partner_id", ORDER_NUMBER, "date_added AS moment", "id"
    )
    # File events have a null order id and nulls sort first, so they precede orders with the same timestamp.
    timeline = with_preceding_aggregates(
        file_events.unionByName(order_events, allowMissingColumns=True),
        ["partner_id", ORDER_NUMBER],
        ["moment", "id"],
        source=highest(col("file")),
    )
    return timeline.filter("id IS NOT NULL").selectExpr(
        "id",
        "partner_id",
        ORDER_NUMBER,
        "source.id AS file_id",
        "source.file_name",
        "source.loaded_at",
    )


def find_integrity_violations(
    orders: DataFrame, items: DataFrame, config: Config
) -> DataFrame:
    """Return one row per order id and violation: a broken reference or a value that prevents shipping."""
    order_refs = (
        orders.selectExpr(
            "id AS purchase_order_id",
            "partner_id",
            "country_id",
            "state_id",
            "true AS has_order",
        )
        .join(
            config.columns("partners", "id AS partner_id", "true AS known_partner"),
            "partner_id",
            "left",
        )
        .join(
            config.columns("countries", "id AS country_id", "true AS known_country"),
            "country_id",
            "left",
        )
        .join(
            config.columns(
                "states", "id AS state_id", "country_id AS state_country_id"
            ),
            "state_id",
            "left",
        )
    )
    sku_stats = items.groupBy("purchase_order_id", "sku").agg(
        count("*").alias("repeats"), F.min("quantity").alias("quantity")
    )
    order_stats = sku_stats.groupBy("purchase_order_id").agg(
        expr("true AS has_items"),
        expr("max(repeats) AS most_repeats"),
        expr("any(sku = '') AS has_empty_sku"),
        expr("min(quantity) AS least_quantity"),
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _INTEGRITY_CHECKS.items()
    )
    joined = order_refs.join(order_stats, "purchase_order_id", "full")
    return joined.selectExpr(
        "purchase_order_id", f"explode(array({checks_sql})) AS problem"
    ).filter("problem IS NOT NULL")
