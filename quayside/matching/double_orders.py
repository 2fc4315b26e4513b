"""Detection of orders that were probably entered twice."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from quayside.functions.contact import address_key
from quayside.functions.times import seconds_between
from quayside.operators.orders import compute_item_fingerprints
from quayside.scaling.groups import filter_varying_groups
from quayside.scaling.ordered import with_preceding_aggregates, highest
from quayside.scaling.scratch import materialize
from quayside.schemas import ORDER_NUMBER

_DUPLICATE_KEY = ["partner_id", "zip", "address", "goods"]
_SORT_COLUMNS = ["date_added", "id"]


def find_duplicate_orders(
    orders: DataFrame, items: DataFrame, within: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Return orders with the same account, address and items as a recent earlier order with a different order number.

    ``earlier_id`` is the latest such order. No pairwise self-join is needed: the match is always the order just
    before the most recent change of order number, which is forward-filled in time order within each group.
    """
    with_address = orders.withColumn("address", address_key("address")).filter(
        "zip IS NOT NULL AND address != ''"
    )
    keyed_orders = materialize(
        with_address.join(compute_item_fingerprints(items), "id").select(
            *_DUPLICATE_KEY, *_SORT_COLUMNS, ORDER_NUMBER
        )
    )
    candidates = filter_varying_groups(keyed_orders, _DUPLICATE_KEY, "id")

    with_previous = with_preceding_aggregates(
        candidates,
        _DUPLICATE_KEY,
        _SORT_COLUMNS,
        previous=highest(struct(*_SORT_COLUMNS, ORDER_NUMBER)),
    )
    order_before_change = expr(
        f"IF(previous.{ORDER_NUMBER} != {ORDER_NUMBER}, previous, NULL)"
    )
    forward_filled = with_preceding_aggregates(
        with_previous,
        _DUPLICATE_KEY,
        _SORT_COLUMNS,
        carried=highest(order_before_change),
    )
    return (
        forward_filled.withColumn("earlier", coalesce(order_before_change, "carried"))
        .filter(col("date_added") - col("earlier.date_added") <= lit(within))
        .select(
            "id",
            "partner_id",
            col("earlier.id").alias("earlier_id"),
            seconds_between(col("earlier.date_added"), col("date_added")).alias(
                "gap_seconds"
            ),
        )
    )
