"""Validate and cleanse order lines. Each line is processed independently of the others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from quayside.functions.contact import format_phone, format_zip, concat_address_lines
from quayside.functions.items import is_valid_sku, parse_quantity
from quayside.functions.text import clean_city, or_empty, title_case, without_spaces
from quayside.operators.geography import Gazetteer, resolve_places
from quayside.operators.rules import Rule, first_violation
from quayside.schemas import REQUIRED_COLUMNS

# Rejection reasons, in the order in which they are checked.
MISSING_COLUMNS = "Missing required columns"
INVALID_SKU = "Sku has invalid characters"
INVALID_QUANTITY = "Quantity is not an integer"

# These columns count as missing if empty after cleansing. Unknown places are null, not empty, and zips are padded.
_EMPTY_WHEN_CLEANED = {
    "city": "coalesce(city, '') NOT RLIKE '[A-Za-z ]'",
    "country": "country_code = ''",
    "state": "state_code = ''",
    "zip": "false",
}


def validate_lines(lines: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Add the resolved country and state, ``missing_columns`` and ``reason``, which is null for accepted lines.

    Raw values are preserved so that rejected lines can be reported back to the sender.
    """
    missing_checks = {
        name: _EMPTY_WHEN_CLEANED.get(name, f"coalesce({name}, '') = ''")
        for name in REQUIRED_COLUMNS
    }
    missing_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in missing_checks.items()
    )
    rules = (
        Rule(MISSING_COLUMNS, "missing_columns = ''"),
        Rule(INVALID_SKU, is_valid_sku("sku")),
        Rule(INVALID_QUANTITY, parse_quantity("quantity").isNotNull()),
    )
    return (
        resolve_places(lines, gazetteer)
        .withColumn("missing_columns", expr(f"concat_ws(',', {missing_sql})"))
        .withColumn("reason", first_violation(rules))
    )


def filter_accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter("reason IS NULL").drop("reason", "missing_columns")


def filter_rejected(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw values."""
    return validated_lines.filter("reason IS NOT NULL").drop(
        "country_id", "country_code", "state_code"
    )


def cleanse_items(lines: DataFrame) -> DataFrame:
    """Remove spaces from ``sku`` and parse ``quantity`` as an integer, or null if invalid."""
    return lines.withColumns(
        {"sku": without_spaces(or_empty("sku")), "quantity": parse_quantity("quantity")}
    )


def cleanse_recipients(lines: DataFrame, run_time: Column) -> DataFrame:
    """Cleanse names, city, zip and phone, add the concatenated ``address``, and default empty dates to ``run_time``.

    ``run_time`` must be a string column.
    """
    return lines.withColumns(
        {
            "purchase_order_date": coalesce(
                expr("nullif(purchase_order_date, '')"), run_time
            ),
            "customer_first_name": title_case("customer_first_name"),
            "customer_last_name": title_case("customer_last_name"),
            "address": concat_address_lines("address_1", "address_2"),
            "city": clean_city("city"),
            "zip": format_zip("zip"),
            "phone": format_phone("phone"),
        }
    )


def cleanse_lines(lines: DataFrame, run_time: Column) -> DataFrame:
    """Cleanse all fields except country and state, which :func:`validate_lines` resolves."""
    return cleanse_recipients(cleanse_items(lines), run_time)


def with_line_order(lines: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``line_order``, the sort key that determines an order's first and last lines."""
    return lines.withColumn("line_order", struct(*sort_cols))
