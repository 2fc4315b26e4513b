"""Queries that clean, validate and profile the staged order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.contact import format_prefixed_phone
from quayside.functions.items import base_sku
from quayside.functions.text import clean_city
from quayside.functions.times import format_timestamp
from quayside.operators import lines
from quayside.operators.geography import resolve_places, with_state_id
from quayside.queries.dataset import RUN, RUN_TIME, Dataset
from quayside.reports import lines as reports
from quayside.sinks.partner_csv import export_rejects, read_rejects


def cleanse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the date, names, address, city, zip, phone, SKU and quantity of every line."""
    return lines.cleanse_lines(
        Dataset(spark, data_dir).lines(), format_timestamp(RUN_TIME)
    ).selectExpr(
        "line_id",
        "purchase_order_date",
        "customer_first_name",
        "customer_last_name",
        "address",
        "city",
        "zip",
        "phone",
        "sku",
        "quantity",
    )


def clean_text_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-letter characters from each line's city, for systems that don't accept spaces."""
    city = clean_city("city", keep_spaces=False)
    return Dataset(spark, data_dir)["order_lines"].select(
        "line_id", city.alias("city_letters")
    )


def format_phone_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's phone number, dropping the country prefix and extension."""
    phone = format_prefixed_phone("phone")
    return Dataset(spark, data_dir)["order_lines"].select(
        "line_id", phone.alias("phone_number")
    )


def clean_sku_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the sales-channel markers from each line's SKU."""
    return Dataset(spark, data_dir)["order_lines"].select(
        "line_id", base_sku("sku").alias("base_sku")
    )


def resolve_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's country and state to codes and IDs."""
    dataset = Dataset(spark, data_dir)
    resolved_lines = with_state_id(
        resolve_places(dataset["order_lines"], dataset.config.gazetteer),
        dataset.config.state_ids,
    )
    return resolved_lines.selectExpr(
        "line_id",
        "country_code AS country",
        "state_code AS state",
        "country_id",
        "state_id",
    )


def resolve_geography_multiword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's country and state to codes, with support for multi-word names."""
    dataset = Dataset(spark, data_dir)
    resolved_lines = resolve_places(
        dataset["order_lines"], dataset.config.multiword_gazetteer
    )
    return resolved_lines.selectExpr(
        "line_id", "country_code AS country", "state_code AS state"
    )


def split_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Write ``accepted_lines`` and ``quarantined_lines``, and return each line's validation result."""
    dataset = Dataset(spark, data_dir)
    split_conditions = {
        "accepted_lines": col("reason").isNull(),
        "quarantined_lines": lit(True),
    }
    validated_lines = dataset.split(
        output, batch_id, dataset.screened_lines(), **split_conditions
    )
    return validated_lines.select("line_id", "partner_id", "reason", "missing_columns")


def rejects_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner's rejected lines by reason and missing columns."""
    dataset = Dataset(spark, data_dir)
    return reports.summarize_rejects(
        dataset.screened_lines(), dataset.config.partner_names
    )


def export_partner_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the rejected lines as CSV files, one folder per partner, and read them back."""
    dataset = Dataset(spark, data_dir)
    output_path = dataset.output_folder(output)
    export_rejects(lines.filter_rejected(dataset.screened_lines()), output_path)
    return read_rejects(spark, output_path)


def rejected_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and how soon, each rejected line was followed by an accepted line for the same order."""
    return reports.find_resubmitted_lines(Dataset(spark, data_dir).screened_lines())


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unresolved country and state spellings, each with the closest known name."""
    dataset = Dataset(spark, data_dir)
    return reports.find_unresolved_spellings(dataset["order_lines"], dataset.config)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns that each partner sends."""
    return reports.profile_columns(Dataset(spark, data_dir).lines())


def cleansing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted lines that lose zip, city, phone or destination data during cleansing."""
    return reports.count_cleansing_losses(Dataset(spark, data_dir).screened_lines())


def order_intake_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner's lines by the lag in days between order date and arrival."""
    return reports.compute_intake_lag(Dataset(spark, data_dir)["order_lines"])
