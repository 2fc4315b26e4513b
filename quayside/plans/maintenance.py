"""Maintenance jobs that repair and archive stored data. Each job writes a copy and leaves its input unchanged."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.config import Config
from quayside.functions.times import format_month
from quayside.operators.notices import UNABLE_TO_SHIP, to_alerts
from quayside.operators.orders import nest_items
from quayside.operators.routing import SHIP, UNABLE, route_orders
from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import Store


def dedupe_orders(
    orders: DataFrame, items: DataFrame, target: Store, batch_id: str
) -> None:
    """Deduplicate orders by account and order number, keeping the earliest order and its distinct items.

    Duplicates are written to ``removed_orders``, with ``kept_id`` referencing the retained order.
    """
    duplicates = _find_later_duplicates(
        orders, ["partner_id", ORDER_NUMBER], "date_added"
    )
    deduped = orders.join(duplicates, "id", "left_anti")
    retained_items = items.distinct().join(
        deduped.selectExpr("id AS purchase_order_id"), "purchase_order_id", "left_semi"
    )
    removed = orders.join(duplicates, "id")
    target.commit(
        batch_id,
        {
            "purchase_orders": deduped,
            "purchase_order_items": retained_items,
            "removed_orders": removed,
        },
    )


def dedupe_ledger(
    ledger: DataFrame, file_items: DataFrame, target: Store, batch_id: str
) -> None:
    """Deduplicate by file name, keeping the earliest load and all its items. Write duplicates to ``removed_files``."""
    duplicates = _find_later_duplicates(ledger, ["file_name"], "loaded_at")
    deduped = ledger.join(duplicates, "id", "left_anti")
    retained_items = file_items.join(
        deduped.selectExpr("id AS purchase_order_file_id"),
        "purchase_order_file_id",
        "left_semi",
    )
    removed = ledger.join(duplicates, "id")
    target.commit(
        batch_id,
        {
            "file_ledger": deduped,
            "file_items": retained_items,
            "removed_files": removed,
        },
    )


def reroute_orders(
    orders: DataFrame, config: Config, target: Store, batch_id: str
) -> None:
    """Apply the current exclusion list to stored orders.

    Orders to excluded states move to their partner's international account or raise an alert; ``reroutes`` records
    both cases. Orders already on an international account are left unchanged, so rerouting is idempotent.
    """
    state_codes = config.columns("states", "id AS state_id", "code AS state_code")
    international_accounts = config.accounts.filter("is_international").select(
        "partner_id"
    )
    routed = route_orders(
        orders.join(state_codes, "state_id", "left"),
        config.excluded_states,
        config.accounts,
    )
    affected = routed.filter(f"route != '{SHIP}'").join(
        international_accounts, "partner_id", "left_anti"
    )
    unshippable = affected.filter(f"route = '{UNABLE}'").drop("account_id")
    target.commit(
        batch_id,
        {
            "purchase_orders": routed.withColumn(
                "partner_id", col("account_id")
            ).select(orders.columns),
            "alerts": to_alerts(unshippable, lit(UNABLE_TO_SHIP), ORDER_NUMBER),
            "reroutes": affected.selectExpr(
                "id",
                "state_code AS state",
                "partner_id AS source_partner_id",
                "route",
                "account_id AS partner_id",
            ),
        },
    )


def open_archive(spark: SparkSession, root: str) -> ParquetStore:
    """Open the archive store, whose ``orders`` table is partitioned by month."""
    return ParquetStore(spark, root, partition_column="month")


def archive_orders(
    orders: DataFrame,
    items: DataFrame,
    archive: ParquetStore,
    batch_id: str,
    months: Collection[str] | None = None,
) -> None:
    """Archive orders with their items nested, overwriting only the month partitions being written.

    ``months`` ('yyyy-MM') limits the job to those months.
    """
    orders_with_month = orders.withColumn("month", format_month(col("date_added")))
    if months is not None:
        orders_with_month = orders_with_month.filter(col("month").isin(*months))
    nested_orders = nest_items(
        orders_with_month, items.withColumnRenamed("purchase_order_id", "id"), ["id"]
    )
    archive.commit(batch_id, {"orders": nested_orders.hint("rebalance", "month")})


def _find_later_duplicates(
    df: DataFrame, key: list[str], time_column: str
) -> DataFrame:
    """Return the ``id`` of every row except the earliest per key, with the earliest row's id as ``kept_id``."""
    duplicates = with_group_aggregates(
        df, key, f"min_by(id, ({time_column}, id)) AS kept_id", having="n_rows > 1"
    )
    return broadcast_if_small(
        materialize(duplicates.filter("id != kept_id").select("id", "kept_id"))
    )
