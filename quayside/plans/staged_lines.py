"""Build orders from a staging table of lines in the canonical schema."""

from datetime import datetime

from pyspark.sql import DataFrame

from quayside.config import Config
from quayside.functions.times import format_timestamp
from quayside.operators.lines import filter_accepted, cleanse_items, with_line_order
from quayside.operators.orders import BY_NUMBER, summarize_orders
from quayside.operators.partners import with_partner_name
from quayside.operators.routing import route_orders
from quayside.schemas import ORDER_NUMBER

_LINE_POSITION_COLUMNS = ("file_name", "row_no", "line_id")


def foldable_lines(
    validated_lines: DataFrame,
    run_time: datetime,
    partner_names: DataFrame | None = None,
) -> DataFrame:
    """Prepare accepted lines for aggregation by cleansing their items and adding ``run_time`` and ``line_order``.

    Lines are ordered by file and row. If orders can span partners, pass ``partner_names`` to order by
    partner name first. Arrival time is ignored, so late arrival doesn't affect a line's position.
    """
    lines = cleanse_items(filter_accepted(validated_lines)).withColumn(
        "run_time", format_timestamp(run_time)
    )
    if partner_names is None:
        return with_line_order(lines, _LINE_POSITION_COLUMNS)
    return with_line_order(
        with_partner_name(lines, partner_names),
        ("partner_name", *_LINE_POSITION_COLUMNS),
    )


def build_shipping_plan(lines: DataFrame, config: Config) -> DataFrame:
    """Return each order's destination, route, shipping account and size, given the output of :func:`foldable_lines`."""
    orders = summarize_orders(
        lines, BY_NUMBER, ("partner_id", "country_code", "state_code")
    )
    return route_orders(orders, config.excluded_states, config.accounts).selectExpr(
        ORDER_NUMBER,
        "partner_id AS source_partner_id",
        "account_id AS partner_id",
        "country_code AS country",
        "state_code AS state",
        "route",
        "n_items",
        "total_quantity",
    )
