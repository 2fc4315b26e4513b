"""Erase recipients' personal data (PII) from orders that are past their retention date."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, lit, when

from quayside.functions.times import format_month
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import BATCH_COLUMN

PERSONAL_COLUMNS = ("customer_first_name", "customer_last_name", "address", "phone")
_ORDERS = "purchase_orders"


def is_expired(cutoff: datetime) -> Column:
    """Return whether ``date_added`` is strictly before ``cutoff``. Both are compared as timezone-naive timestamps."""
    return col("date_added") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def erase_expired_pii(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Set the ``PERSONAL_COLUMNS`` of expired orders to null, preserving all rows and columns."""
    return orders.withColumns(
        {name: when(~is_expired(cutoff), col(name)) for name in PERSONAL_COLUMNS}
    )


def copy_with_retention(
    orders: DataFrame,
    items: DataFrame,
    cutoff: datetime,
    store: ParquetStore,
    batch_id: str,
) -> None:
    """Copy orders and items to a store, erasing expired PII before it is written.

    Orders are partitioned by month, so advancing the cutoff rewrites only the affected months.
    """
    partition = concat_ws("-", lit(batch_id), format_month(col("date_added")))
    redacted = (
        erase_expired_pii(orders, cutoff)
        .withColumn(BATCH_COLUMN, partition)
        .hint("rebalance", BATCH_COLUMN)
    )
    store.commit(batch_id, {_ORDERS: redacted, "purchase_order_items": items})


def apply_retention(store: ParquetStore, cutoff: datetime) -> list[str]:
    """Rewrite the order partitions that contain expired PII, including superseded versions of amended orders.

    Rerun after a failure; nothing is written if no expired PII remains. The store never deletes files, so erasure
    is complete only after the caller deletes the returned folders, which readers no longer use.
    """
    has_expired_pii = is_expired(cutoff) & coalesce(*PERSONAL_COLUMNS).isNotNull()
    partitions = (
        store.read_with_retracted(_ORDERS)
        .filter(has_expired_pii)
        .agg(collect_set(BATCH_COLUMN))
        .first()[0]
    )
    if partitions:
        redacted = erase_expired_pii(
            store.read_with_retracted(_ORDERS, set(partitions)), cutoff
        )
        store.commit(f"expiry-{len(store.batches())}", {_ORDERS: redacted})
    return store.obsolete_folders(_ORDERS)
