"""Queries that run all or part of the import pipeline on the landing files."""

from contextlib import nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quayside.operators.admission import QUARANTINED
from quayside.operators.orders import (
    BY_NUMBER,
    BY_PARTNER_AND_NUMBER,
    build_order_headers,
    deduplicate_items,
    format_order_items,
    nest_items,
    with_item_totals,
)
from quayside.plans.import_run import (
    ImportOptions,
    import_landing_folder,
    import_uploads,
)
from quayside.plans.migration import create_order_tables
from quayside.plans.recovery import Interrupted, FaultInjectingStore
from quayside.plans.schedule import import_by_day
from quayside.queries.dataset import RUN, RUN_TIME, Dataset
from quayside.reports import audits
from quayside.reports.receipts import build_line_receipts
from quayside.scaling.scratch import materialize
from quayside.schemas import CONFIG_SCHEMAS, ORDER_NUMBER
from quayside.sinks.database import TOO_LONG, DatabaseStore
from quayside.sinks.jdbc import Connection, embedded_database
from quayside.sinks.store import Store


def import_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Run the full import on the restored landing folders and return each stored item with its order."""
    dataset = Dataset(spark, data_dir)
    output = dataset.store(output, "file_ledger").folder.path
    store = import_landing_folder(
        spark, dataset.landing_folder(), output, RUN_TIME, batch_id, dataset.config
    )
    return read_batch_items(store, batch_id).drop("purchase_order_id")


def import_orders_with_options(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: str = RUN,
    per_partner: bool = True,
    multiword_places: bool = True,
    fold_sku_aliases: bool = True,
    skip_known_numbers: bool = True,
) -> DataFrame:
    """Run the import with optional rules enabled and return each stored item with its order and source partner."""
    dataset = Dataset(spark, data_dir)
    options = ImportOptions(
        order_key=BY_PARTNER_AND_NUMBER if per_partner else BY_NUMBER,
        multiword_places=multiword_places,
        fold_sku_aliases=fold_sku_aliases,
        skip_known_numbers=skip_known_numbers,
        record_senders=True,
    )
    output = dataset.store(output, "file_ledger", "purchase_orders").folder.path
    store = import_landing_folder(
        spark,
        dataset.landing_folder(),
        output,
        RUN_TIME,
        batch_id,
        dataset.config,
        options,
    )
    items = read_batch_items(store, batch_id)
    items_with_sender = items.join(
        store.read("order_senders", [batch_id]), expr("id = purchase_order_id")
    )
    return items_with_sender.select("source_partner_id", *items.columns).drop(
        "purchase_order_id"
    )


def import_orders_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the files in daily batches that share one file ledger, and return the orders from all batches."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output, "file_ledger")
    import_by_day(dataset["landing_files"], dataset.config, store)
    return read_orders_with_totals(store).select(
        "date_added",
        ORDER_NUMBER,
        "partner_id",
        "purchase_order_date",
        "address",
        "n_items",
        "total_quantity",
    )


def import_orders_restart(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Inject a failure between the order and item writes, retry, rerun as a new batch, and count the stored rows."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output, "file_ledger")
    failing_store = FaultInjectingStore(
        spark, store.folder.path, before="purchase_order_items"
    )
    with suppress(Interrupted):
        import_uploads(
            dataset.uploads(), dataset.config, failing_store, RUN_TIME, batch_id
        )
    batches = [batch_id, f"{batch_id}.repeat"]
    for batch in batches:
        import_uploads(dataset.uploads(), dataset.config, store, RUN_TIME, batch)
    return audits.count_stored_by_partner(store, batches)


def import_orders_database(
    spark: SparkSession,
    data_dir: str,
    connection: Connection | None = None,
    batch_id: str = RUN,
) -> DataFrame:
    """Load the configuration and ledger into a database, run the import against it, and return the imported orders.

    Without a ``connection``, a temporary embedded database is used, which only works with a local Spark session.
    """
    dataset = Dataset(spark, data_dir)
    with (
        nullcontext(connection) if connection else embedded_database(spark)
    ) as database:
        store = DatabaseStore(spark, database)
        store.load(
            {table: dataset[table] for table in (*CONFIG_SCHEMAS, "file_ledger")}
        )
        import_uploads(dataset.uploads(), store.config(), store, RUN_TIME, batch_id)
        recipient_columns = (
            "customer_first_name",
            "customer_last_name",
            "address",
            "state_id",
            "zip",
            "country_id",
        )
        orders = read_orders_with_totals(store, [batch_id])
        return materialize(
            orders.select(
                ORDER_NUMBER,
                "partner_id",
                *recipient_columns,
                "n_items",
                "total_quantity",
            )
        )


def import_into_existing_tables(
    spark: SparkSession,
    data_dir: str,
    connection: Connection | None = None,
    batch_id: str = RUN,
) -> DataFrame:
    """Import into populated tables with generated IDs and length limits; return the stored and quarantined items.

    The tables are created if they don't exist. See :func:`import_orders_database` for ``connection``.
    """
    dataset = Dataset(spark, data_dir)
    with (
        nullcontext(connection) if connection else embedded_database(spark)
    ) as database:
        store = DatabaseStore(spark, database)
        create_order_tables(store, lambda table: dataset[table])
        import_uploads(
            dataset.uploads(),
            dataset.config,
            store,
            RUN_TIME,
            batch_id,
            ImportOptions(constraints=()),
        )

        item_columns = (ORDER_NUMBER, "sku", "quantity")
        stored_items = read_batch_items(store, batch_id).select(
            *item_columns, "partner_id", "address", "purchase_order_id"
        )
        quarantined = store.read("quarantined_orders", [batch_id]).filter(
            col("outcome") == QUARANTINED
        )
        rejected_column_expr = f"replace(reason, '{TOO_LONG}') AS refused_column"
        rejected_items = quarantined.selectExpr(
            *item_columns, "account_id AS partner_id", "address", rejected_column_expr
        )
        return materialize(
            rejected_items.unionByName(stored_items, allowMissingColumns=True)
        )


def parse_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Parse the valid files into ``parsed_orders`` (with nested items) and ``rejected_lines``."""
    dataset = Dataset(spark, data_dir)
    run = dataset.import_run()
    headers = build_order_headers(run.accepted_lines, BY_NUMBER).selectExpr(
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
    )
    nested_orders = nest_items(
        headers,
        materialize(deduplicate_items(run.accepted_lines, BY_NUMBER)),
        BY_NUMBER,
    )
    orders, _ = dataset.save(
        output,
        batch_id,
        parsed_orders=nested_orders,
        rejected_lines=run.rejected_lines(),
    )
    return format_order_items(orders, headers.columns)


def sink_file_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Append the valid files and their order numbers to copies of the ledger tables, and return the new rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output, "file_ledger", "file_items")
    run = dataset.import_run()
    last_id = store.last_id("file_ledger")
    store.commit(
        batch_id,
        {"file_items": run.file_item_rows(last_id)},
        {"file_ledger": run.ledger_rows(last_id)},
    )
    items = store.read("file_items", [batch_id]).withColumnRenamed(
        "purchase_order_file_id", "id"
    )
    ledger_with_items = store.read("file_ledger", [batch_id]).join(items, "id", "left")
    return ledger_with_items.selectExpr(
        "file_name",
        "coalesce(row_no, 0) AS row_no",
        "partner_id",
        "loaded_at",
        ORDER_NUMBER,
    )


def import_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Write an import's unshippable orders, quarantined orders and files not recorded in the ledger to ``alerts``."""
    dataset = Dataset(spark, data_dir)
    (alerts,) = dataset.save(output, batch_id, alerts=dataset.import_run().alerts())
    return alerts


def acknowledge_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Write a receipt for every line received to a new folder, partitioned by partner, and return the receipts."""
    dataset = Dataset(spark, data_dir)
    receipts = build_line_receipts(dataset.import_run())
    output_path = f"{dataset.output_folder(output)}/receipts/{batch_id}"
    receipts.hint("rebalance", "partner_id").write.partitionBy("partner_id").parquet(
        output_path
    )
    return (
        spark.read.schema(receipts.schema).parquet(output_path).select(receipts.columns)
    )


def import_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an import's file, line and order counts by partner."""
    return audits.reconcile_import(Dataset(spark, data_dir).import_run())


def read_orders_with_totals(
    store: Store, batches: list[str] | None = None
) -> DataFrame:
    """Read the stored orders with their item count and total quantity."""
    return with_item_totals(
        store.read("purchase_orders", batches),
        store.read("purchase_order_items", batches),
    )


def read_batch_items(store: Store, batch_id: str) -> DataFrame:
    """Read the items written by a batch, joined to their orders."""
    orders = store.read("purchase_orders", [batch_id])
    items = store.read("purchase_order_items", [batch_id])
    return orders.join(items, expr("id = purchase_order_id")).selectExpr(
        ORDER_NUMBER,
        "sku",
        "quantity",
        "partner_id",
        "purchase_order_date",
        "date_added",
        "customer_first_name",
        "customer_last_name",
        "address",
        "city",
        "state_id",
        "zip",
        "country_id",
        "phone",
        "purchase_order_id",
    )
