"""Analytics queries on partner behaviour and demand."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.staged_lines import foldable_lines
from quayside.queries.dataset import RUN_TIME, Dataset
from quayside.reports import baskets, demand, estimates, partners
from quayside.scaling.scratch import materialize_as_parquet
from quayside.schemas import ORDER_NUMBER


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by feed quality and break down their orders by route."""
    dataset = Dataset(spark, data_dir)
    columns = (
        "line_id",
        "partner_id",
        "file_name",
        "row_no",
        ORDER_NUMBER,
        "sku",
        "quantity",
        "state_code",
        "reason",
    )
    lines = materialize_as_parquet(
        dataset.screened_lines().select(*columns), "screened-lines"
    )
    return partners.build_scorecard(
        lines,
        foldable_lines(lines, RUN_TIME, dataset.config.partner_names),
        dataset.config,
    )


def partner_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in each partner's feed."""
    return partners.find_feed_gaps(Dataset(spark, data_dir)["file_ledger"])


def partner_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a partner's order volume exceeded four times its baseline."""
    return partners.find_volume_spikes(Dataset(spark, data_dir)["purchase_orders"])


def sku_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly demand per base SKU, with a rolling four-week total."""
    dataset = Dataset(spark, data_dir)
    return demand.compute_weekly_demand(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )


def top_skus_per_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's ten best-selling SKUs and their share of its units."""
    dataset = Dataset(spark, data_dir)
    return demand.rank_best_sellers(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )


def destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored orders and units by state, by country and overall."""
    dataset = Dataset(spark, data_dir)
    return demand.rollup_by_destination(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )


def skus_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs that co-occur in at least three orders, so they can be packed or stocked together."""
    return baskets.find_frequent_pairs(Dataset(spark, data_dir)["purchase_order_items"])


def approx_partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct addresses each account ships to, per month and overall."""
    return estimates.estimate_partner_reach(Dataset(spark, data_dir)["purchase_orders"])


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order size quantiles for each account."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_order_size_quantiles(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent SKUs in the incoming lines, before any validation."""
    return estimates.estimate_frequent_skus(Dataset(spark, data_dir)["order_lines"])
