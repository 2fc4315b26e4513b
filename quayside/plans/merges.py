"""Append and upsert strategies for writing a run's orders to existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, max_by, struct

from quayside.operators.admission import KNOWN, OrderBatch
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import BATCH_COLUMN, Store

_ACCOUNT_AND_NUMBER = ["partner_id", ORDER_NUMBER]


def append_orders(
    batch: OrderBatch, store: Store, batch_id: str, **extra_tables: DataFrame
) -> None:
    """Append the batch's accepted orders and their items with new ids, along with any ``extra_tables``."""
    last_id = store.last_id("purchase_orders")
    order_tables = {"purchase_orders": batch.order_rows(last_id), **extra_tables}
    store.commit(
        batch_id, order_tables, {"purchase_order_items": batch.item_rows(last_id)}
    )


def append_unknown_orders(batch: OrderBatch, store: Store, batch_id: str) -> None:
    """Append a batch already checked against the stored orders, writing skipped orders to ``duplicate_orders``."""
    append_orders(batch, store, batch_id, duplicate_orders=batch.held(KNOWN))


def find_amendment_targets(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``new_id`` of each incoming order that already exists, with the matching row as a ``target`` struct.

    The target is the latest row with the same account and order number. A small ``incoming`` is broadcast to avoid
    shuffling the order history.
    """
    matched = existing.join(
        broadcast_if_small(incoming.select("new_id", *_ACCOUNT_AND_NUMBER)),
        _ACCOUNT_AND_NUMBER,
    )
    latest = max_by(struct(*existing.columns), struct("date_added", "id"))
    return matched.groupBy("new_id").agg(latest.alias("target"))


def amend_orders(batch: OrderBatch, store: ParquetStore, batch_id: str) -> None:
    """Upsert orders by account and order number.

    An updated order keeps its id and ``date_added``; its other columns and its items are replaced. ``merge_log``
    records the action for each id. Only the new versions and the ids of the superseded ones are written.
    """
    last_id = store.last_id("purchase_orders")
    incoming = batch.order_rows(last_id).withColumnRenamed("id", "new_id")
    existing = store.read("purchase_orders").select(
        "id", "date_added", BATCH_COLUMN, *_ACCOUNT_AND_NUMBER
    )
    matches = materialize(find_amendment_targets(incoming, existing))
    targets = broadcast_if_small(matches)
    final_id = coalesce("target.id", "new_id")

    joined = incoming.join(targets, "new_id", "left").select(final_id.alias("id"), "*")
    orders = joined.withColumn(
        "date_added", coalesce("target.date_added", "date_added")
    ).drop("new_id", "target")
    merge_log = joined.selectExpr("id", "nvl2(target, 'updated', 'inserted') AS action")
    new_items = (
        batch.item_rows(last_id)
        .withColumnRenamed("purchase_order_id", "new_id")
        .join(targets, "new_id", "left")
    )
    items = new_items.select(final_id.alias("purchase_order_id"), "sku", "quantity")
    replaced_orders = matches.select("target.id", f"target.{BATCH_COLUMN}")
    replaced_items = replaced_orders.withColumnRenamed("id", "purchase_order_id")
    store.commit(
        batch_id,
        {"purchase_orders": orders, "merge_log": merge_log}
        | store.retraction("purchase_orders", replaced_orders),
        {"purchase_order_items": items}
        | store.retraction("purchase_order_items", replaced_items),
    )
