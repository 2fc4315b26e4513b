"""Column expressions for SKUs and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sort_array,
    startswith,
    transform,
    when,
)

from quayside.functions.text import contains_only

# Sales-channel markers: a leading S, and four tags that can appear anywhere.
CHANNEL_MARKERS = "^S|-R|-S|-P|-FBA"
# Values with this prefix are labels, not product SKUs.
LABEL_PREFIX = "SKU "


def is_valid_sku(sku: Column | str) -> Column:
    """Check whether the SKU contains only ASCII letters, digits, '/', '-' and spaces (which cleaning removes)."""
    return contains_only(sku, "A-Za-z0-9/ -")


def base_sku(sku: Column | str) -> Column:
    """Strip sales-channel markers to get the base SKU. Return null for a label."""
    return when(
        ~startswith(sku, lit(LABEL_PREFIX)), regexp_replace(sku, CHANNEL_MARKERS, "")
    )


def normalize_sku(sku: Column | str) -> Column:
    """Return :func:`base_sku`, with '' (a missing cell) instead of null."""
    return coalesce(base_sku(sku), lit(""))


def parse_quantity(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Return null for anything else, such as '2.0'."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(r"\A\s*[+-]?\d+\s*\z"), text.try_cast("bigint"))


def decimal_sum(quantity: Column | str) -> Column:
    """Sum 64-bit quantities as a decimal to avoid overflow. Intended for subtotals."""
    return F.sum(
        (col(quantity) if isinstance(quantity, str) else quantity).cast(
            "decimal(38, 0)"
        )
    )


def safe_long_sum(quantity: Column | str) -> Column:
    """Sum to a 64-bit integer regardless of row order. Overflow yields null only if the final sum is out of range."""
    return decimal_sum(quantity).try_cast("bigint")


def format_items(items: Column | str) -> Column:
    """Format an array of (sku, quantity) structs as a sorted string, such as ``AB-1:5,CD2:1``."""
    entries = transform(
        sort_array(items), lambda item: concat_ws(":", item["sku"], item["quantity"])
    )
    return array_join(entries, ",")
