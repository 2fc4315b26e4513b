"""Queries that replay a table through a streaming job, with stops and restarts, and return its final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.times import epoch_seconds
from quayside.operators.lines import cleanse_items
from quayside.queries.dataset import RUN, RUN_TIME, Dataset
from quayside.queries.imports import read_orders_with_totals
from quayside.schemas import ORDER_NUMBER, REQUIRED_COLUMNS
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import BATCH_COLUMN
from quayside.streaming import files, lines, orders
from quayside.streaming.replay import replay

Job = Callable[..., DataStreamWriter]


def stream_import_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Import each file as it arrives and return the stored orders with their source files."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output, "file_ledger")
    _replay_files(dataset, store, batch_id, files.import_files, config=dataset.config)
    stored_orders = read_orders_with_totals(store).join(store.read("order_files"), "id")
    return stored_orders.select(
        "file_path",
        ORDER_NUMBER,
        "date_added",
        "partner_id",
        "purchase_order_date",
        "address",
        "n_items",
        "total_quantity",
    )


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Group each folder's uploads into sessions, so that an import can wait until a partner has finished."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output)
    _replay_files(dataset, store, batch_id, files.track_upload_sessions)
    return store.read("upload_sessions").drop(BATCH_COLUMN)


def stream_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Validate each line exactly once as it arrives, and return whether it was accepted or quarantined."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output)
    _replay_lines(
        dataset, ["*"], store, batch_id, lines.quarantine_lines, config=dataset.config
    )
    accepted = store.read("accepted_lines").withColumn("destination", lit("accepted"))
    quarantined = store.read("quarantined_lines").withColumn(
        "destination", lit("quarantine")
    )
    all_lines = cleanse_items(
        accepted.unionByName(quarantined, allowMissingColumns=True)
    )
    return all_lines.select(
        "line_id", "partner_id", "destination", "reason", "sku", "quantity"
    )


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Upsert the routed orders as their lines arrive, and return the current version of each."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output)
    _replay_lines(
        dataset,
        ["*"],
        store,
        batch_id,
        orders.maintain_orders,
        config=dataset.config,
        run_time=RUN_TIME,
    )
    return orders.read_current_orders(store).selectExpr(
        ORDER_NUMBER,
        "line_id AS first_line_id",
        "address",
        "account_id AS partner_id",
        "route",
        "n_items",
        "total_quantity",
    )


def stream_unshippable_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Emit a single alert as soon as a line arrives for a state where its partner has no shipping account."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output)
    columns = ["line_id", "partner_id", *REQUIRED_COLUMNS]
    _replay_lines(
        dataset,
        columns,
        store,
        batch_id,
        lines.alert_unshippable,
        config=dataset.config,
    )
    return store.read("unshippable_alerts").drop(BATCH_COLUMN)


def stream_resent_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Track orders that a partner has sent in multiple files or that are already stored."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(output)
    columns = ["line_id", "partner_id", ORDER_NUMBER, "file_name", "received_at"]
    _replay_lines(
        dataset,
        columns,
        store,
        batch_id,
        lines.track_resends,
        stored_orders=dataset["purchase_orders"],
    )
    return lines.read_resent_orders(store)


def stream_partner_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Compute hourly line, reject and unit counts for each partner."""
    dataset = Dataset(spark, data_dir, many_batches=True)
    store = dataset.store(output)
    columns = ["line_id", "partner_id", "received_at", *REQUIRED_COLUMNS]
    _replay_lines(
        dataset, columns, store, batch_id, lines.monitor_hours, config=dataset.config
    )
    return lines.get_partner_hours_table(store).read()


def _replay_files(
    dataset: Dataset, store: ParquetStore, batch_id: str, job: Job, **job_kwargs
) -> None:
    _replay(
        dataset["landing_files"],
        epoch_seconds(col("landed_at")),
        store,
        batch_id,
        job,
        job_kwargs,
    )


def _replay_lines(
    dataset: Dataset,
    columns: list[str],
    store: ParquetStore,
    batch_id: str,
    job: Job,
    **job_kwargs,
) -> None:
    _replay(
        dataset["order_lines"].selectExpr(*columns),
        col("line_id"),
        store,
        batch_id,
        job,
        job_kwargs,
    )


def _replay(
    df: DataFrame,
    arrival_order: Column,
    store: ParquetStore,
    batch_id: str,
    job: Job,
    job_kwargs: dict,
) -> None:
    """Replay ``df`` through ``job``, keeping its input in the store with its checkpoint so a stopped query can resume."""
    input_path = f"{store.folder.path}/inboxes/{job.__name__}"
    replay(
        df, arrival_order, partial(job, store=store, **job_kwargs), input_path, batch_id
    )
