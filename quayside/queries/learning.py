"""Queries that train a model on historical files or orders and apply it to later ones."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.learning import columns, demand, states, unusual_orders
from quayside.operators import validation
from quayside.queries.dataset import RUN, Dataset
from quayside.reports.demand import aggregate_sales
from quayside.scaling.concurrency import run_concurrently
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small


def learn_column_mapping(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 30)
) -> DataFrame:
    """Train on the values in earlier valid files and predict the canonical column names of later ones."""
    dataset = Dataset(spark, data_dir)
    blocks = materialize(dataset.partner_blocks())
    files = validation.file_verdicts(
        validation.compute_file_stats(validation.extract_template_lines(blocks)),
        dataset["file_ledger"],
    )
    valid_paths = broadcast_if_small(
        materialize(files.filter("is_valid").select("file_path"))
    )
    labelled_values = columns.extract_labelled_values(
        blocks.join(valid_paths, "file_path", "left_semi")
    )
    is_training = col("landed_at").cast("date") < train_before
    return columns.predict(
        labelled_values.filter(~is_training),
        columns.train(labelled_values.filter(is_training)),
        "actual",
    )


def learn_missing_state(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 11, 1)
) -> DataFrame:
    """Train on earlier orders and predict the state for later orders and for orders with a null state."""
    orders = Dataset(spark, data_dir)["purchase_orders"]
    is_training = (col("date_added").cast("date") < train_before) & col(
        "state_id"
    ).isNotNull()
    return states.predict(
        orders.filter(~is_training), states.train(orders.filter(is_training))
    )


def forecast_sku_demand(
    spark: SparkSession, data_dir: str, first_week: date = date(2023, 12, 4)
) -> DataFrame:
    """Return forecast and actual units per SKU for the four weeks starting on ``first_week``, a Monday."""
    dataset = Dataset(spark, data_dir)
    return demand.backtest(
        aggregate_sales(dataset["purchase_orders"], dataset["purchase_order_items"]),
        first_week,
    )


def flag_unusual_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Score each loadable staged order against its account's baseline, and write anomalies to ``held_orders``."""
    dataset = Dataset(spark, data_dir)
    fit_baselines = partial(
        unusual_orders.learn_habits,
        dataset["purchase_orders"],
        dataset["purchase_order_items"],
    )
    staged_orders, baselines = run_concurrently(
        spark, dataset.staged_orders, fit_baselines
    )
    scores = materialize(
        unusual_orders.score_orders(
            staged_orders.order_rows(0), staged_orders.item_rows(0), baselines
        )
    )
    dataset.save(output, batch_id, held_orders=scores.filter("is_held"))
    return scores
