"""Version history of repeatedly stored orders, with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from quayside.operators.orders import compute_item_fingerprints
from quayside.scaling.ordered import with_preceding_aggregates, highest, total
from quayside.scaling.scratch import materialize
from quayside.schemas import ORDER_NUMBER

_ORDER_KEY = ["partner_id", ORDER_NUMBER]
_SORT_COLUMNS = ["date_added", "id"]


def build_version_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order version, collapsing consecutive records with the same destination and set of items."""
    order_stats = orders.groupBy(*_ORDER_KEY).agg(
        F.min("id").alias("id"),
        F.min("date_added").alias("date_added"),
        count("*").alias("n_copies"),
    )
    order_stats = materialize(order_stats)
    # Most orders were stored only once, so they can skip the item join and the sort.
    unique_orders = order_stats.filter("n_copies = 1").selectExpr(
        *_ORDER_KEY,
        "1L AS version",
        "id AS first_order_id",
        "date_added AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "1L AS n_orders",
    )
    duplicate_keys = order_stats.filter("n_copies > 1").select(*_ORDER_KEY, "n_copies")
    starts = _find_version_starts(
        orders.join(duplicate_keys, _ORDER_KEY, "left_semi"), items
    )

    # Each version is emitted at its closing boundary: the start of the next version, or the end of the group.
    boundaries = starts.unionByName(
        duplicate_keys.withColumnRenamed("n_copies", "position"),
        allowMissingColumns=True,
    )
    intervals = with_preceding_aggregates(
        boundaries,
        _ORDER_KEY,
        ["position"],
        start=highest(struct("position", *_SORT_COLUMNS)),
        version=total(lit(1)),
    )
    return unique_orders.union(
        intervals.filter("start IS NOT NULL").selectExpr(
            *_ORDER_KEY,
            "version",
            "start.id",
            "start.date_added",
            "date_added",
            "position - start.position",
        )
    )


def _find_version_starts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return records that differ from the previous one, with their zero-based ``position`` within the order key."""
    contents = orders.join(compute_item_fingerprints(items), "id", "left").selectExpr(
        *_ORDER_KEY,
        *_SORT_COLUMNS,
        "struct(address, city, zip, state_id, country_id, goods) AS content",
    )
    with_previous = with_preceding_aggregates(
        contents,
        _ORDER_KEY,
        _SORT_COLUMNS,
        previous=highest(struct(*_SORT_COLUMNS, "content")),
        n_before=total(lit(1)),
    )
    starts = with_previous.filter("content IS DISTINCT FROM previous.content")
    return starts.selectExpr(
        *_ORDER_KEY, *_SORT_COLUMNS, "coalesce(n_before, 0) AS position"
    )
