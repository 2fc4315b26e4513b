"""Queries that append to, repair, archive and audit the stored tables. Changes are applied to copies of the tables."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from quayside.functions.items import safe_long_sum
from quayside.operators.orders import format_order_items
from quayside.plans import maintenance, merges, retention
from quayside.queries.dataset import HISTORY, RUN, Dataset
from quayside.queries.imports import read_batch_items, read_orders_with_totals
from quayside.reports import audits
from quayside.reports.receipts import preview_amendments
from quayside.reports.versions import build_version_history
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.store import BATCH_COLUMN

RETENTION_CUTOFF = datetime(2023, 8, 1)
_ORDER_TABLES = ("purchase_orders", "purchase_order_items")


def sink_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Append the loadable staged orders and return each new item with its order."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output, *_ORDER_TABLES)
    merges.append_orders(dataset.staged_orders(), store, batch_id)
    return read_batch_items(store, batch_id)


def append_new_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Append only the staged orders with a new order number, and summarise the merged tables by order number."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output, *_ORDER_TABLES)
    merges.append_unknown_orders(
        dataset.staged_orders(known_orders=store.read("purchase_orders")),
        store,
        batch_id,
    )
    return (
        read_orders_with_totals(store)
        .groupBy(ORDER_NUMBER)
        .agg(
            bool_or(col(BATCH_COLUMN) == batch_id).alias("is_new"),
            count("*").alias("n_orders"),
            F.sum("n_items").alias("n_items"),
            safe_long_sum("total_quantity").alias("total_quantity"),
        )
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Upsert the staged orders and return every order with its merge action."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output, *_ORDER_TABLES)
    merges.amend_orders(dataset.staged_orders(), store, batch_id)
    return (
        read_orders_with_totals(store)
        .join(store.read("merge_log", [batch_id]), "id", "left")
        .selectExpr(
            ORDER_NUMBER,
            "IF(action = 'inserted', NULL, id) AS stored_id",
            "coalesce(action, 'kept') AS action",
            "partner_id",
            "date_added",
            "address",
            "zip",
            "state_id",
            "n_items",
            "total_quantity",
        )
    )


def resent_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resent order against its stored version to distinguish amendments from duplicates."""
    dataset = Dataset(spark, data_dir)
    return preview_amendments(
        dataset.staged_orders(),
        dataset["purchase_orders"],
        dataset["purchase_order_items"],
    )


def dedupe_stored_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Deduplicate the stored orders and return the remaining ones."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output)
    maintenance.dedupe_orders(
        dataset["purchase_orders"], dataset["purchase_order_items"], store, batch_id
    )
    removed_counts = (
        store.read("removed_orders", [batch_id])
        .groupBy(col("kept_id").alias("id"))
        .count()
    )
    deduped_orders = read_orders_with_totals(store, [batch_id]).join(
        removed_counts, "id", "left"
    )
    return deduped_orders.selectExpr(
        "id",
        "partner_id",
        ORDER_NUMBER,
        "coalesce(count, 0) AS n_removed",
        "n_items",
        "total_quantity",
    )


def dedupe_file_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Remove duplicate file loads from the ledger and return the remaining entries."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output)
    maintenance.dedupe_ledger(
        dataset["file_ledger"], dataset["file_items"], store, batch_id
    )
    read_batch = partial(store.read, batches=[batch_id])
    removed_counts = (
        read_batch("removed_files").groupBy("kept_id").count().toDF("id", "n_removed")
    )
    item_counts = (
        read_batch("file_items")
        .groupBy("purchase_order_file_id")
        .count()
        .toDF("id", "n_file_items")
    )
    deduped_ledger = (
        read_batch("file_ledger")
        .join(removed_counts, "id", "left")
        .join(item_counts, "id", "left")
        .fillna(0)
    )
    return deduped_ledger.select(
        "file_name", "id", "partner_id", "loaded_at", "n_removed", "n_file_items"
    )


def order_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Write each order's versions and their validity periods to ``order_versions``."""
    dataset = Dataset(spark, data_dir)
    versions = build_version_history(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )
    (written,) = dataset.save(output, batch_id, order_versions=versions)
    return written


def reroute_stored_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Apply the current exclusion list to the stored orders and return the affected ones."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output)
    maintenance.reroute_orders(
        dataset["purchase_orders"], dataset.config, store, batch_id
    )
    return store.read("reroutes", [batch_id]).drop(BATCH_COLUMN)


def archive_order_history(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Archive the stored orders with nested items, partitioned by month, and return the archived orders."""
    dataset = Dataset(spark, data_dir)
    archive = maintenance.open_archive(spark, dataset.output_folder(output))
    maintenance.archive_orders(
        dataset["purchase_orders"], dataset["purchase_order_items"], archive, batch_id
    )
    return format_order_items(
        archive.read("orders"), ["id", "month", "partner_id", ORDER_NUMBER]
    )


def expire_recipient_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase PII (names, addresses and phone numbers) from orders stored before the cutoff, and return all orders.

    Expired PII is never written to a new ``output``. If an earlier run populated it, a warning lists the folders to delete.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output)
    if HISTORY not in store.batches():
        retention.copy_with_retention(
            dataset["purchase_orders"],
            dataset["purchase_order_items"],
            cutoff,
            store,
            HISTORY,
        )
    if stale_folders := retention.apply_retention(store, cutoff):
        logging.getLogger(__name__).warning(
            "To complete the erasure, delete these folders: %s",
            ", ".join(stale_folders),
        )
    item_counts = (
        store.read("purchase_order_items")
        .groupBy(col("purchase_order_id").alias("id"))
        .count()
    )
    orders = store.read("purchase_orders").withColumn(
        "is_expired", retention.is_expired(cutoff)
    )
    columns = (
        "id",
        ORDER_NUMBER,
        "partner_id",
        "date_added",
        "is_expired",
        *retention.PERSONAL_COLUMNS,
        "city",
        "zip",
    )
    return orders.join(item_counts, "id", "left").selectExpr(
        *columns, "coalesce(count, 0) AS n_items"
    )


def ledger_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers that were received but never stored, or stored but never recorded in the ledger."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_ledger(
        dataset["purchase_orders"], dataset["file_ledger"], dataset["file_items"]
    )


def trace_orders_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored order to its source file in the ledger, to help resolve partner disputes."""
    dataset = Dataset(spark, data_dir)
    return audits.find_source_files(
        dataset["purchase_orders"],
        dataset["file_ledger"],
        dataset["file_items"],
        dataset.config,
    )


def stored_order_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored orders and items for referential integrity violations and values that prevent shipping."""
    dataset = Dataset(spark, data_dir)
    return audits.find_integrity_violations(
        dataset["purchase_orders"], dataset["purchase_order_items"], dataset.config
    )
