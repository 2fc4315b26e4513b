"""Queries that detect duplicate orders, recipients and files."""

from pyspark.sql import DataFrame, SparkSession

from quayside.matching import files, number_screen, recipients
from quayside.matching.double_orders import find_duplicate_orders
from quayside.queries.dataset import Dataset


def probable_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders: same items and address within two days, but different order numbers."""
    dataset = Dataset(spark, data_dir)
    return find_duplicate_orders(
        dataset["purchase_orders"], dataset["purchase_order_items"]
    )


def match_recipients_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored recipients whose name and address differ by an edit distance of one or two."""
    return recipients.find_similar_recipients(
        Dataset(spark, data_dir)["purchase_orders"]
    )


def recipient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored orders into households and reseller rings by shared phone numbers and addresses."""
    return recipients.cluster_households(Dataset(spark, data_dir)["purchase_orders"])


def resent_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ledger files that are resends or rolling exports of the same data."""
    dataset = Dataset(spark, data_dir)
    return files.group_resent_files(dataset["file_ledger"], dataset["file_items"])


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger files with nearly identical sets of order numbers, regardless of file name."""
    return files.find_near_duplicate_files(Dataset(spark, data_dir)["file_items"])


def approx_duplicate_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored order numbers and check incoming numbers against the filter alone."""
    dataset = Dataset(spark, data_dir)
    output_path = dataset.output_folder(output)
    number_screen.save_bloom_filter(dataset["purchase_orders"], output_path)
    return number_screen.probe_bloom_filter(
        dataset["order_lines"], number_screen.load_bloom_filter(spark, output_path)
    )
