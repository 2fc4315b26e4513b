"""Maintain current, routed orders from lines that arrive out of order and across micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayside.config import Config
from quayside.operators.lines import validate_lines
from quayside.operators.orders import (
    BY_NUMBER,
    AGGREGATION_INPUT_COLUMNS,
    build_order_headers,
    deduplicate_items,
    aggregate_item_totals,
)
from quayside.operators.routing import route_orders
from quayside.plans.staged_lines import foldable_lines
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.parquet_store import ParquetStore
from quayside.streaming.batches import KeyedTable, build_store_writer


def maintain_orders(
    lines: DataFrame, config: Config, store: ParquetStore, run_time: datetime
) -> DataStreamWriter:
    """Upsert orders and items after each micro-batch, so that they always match a batch run over all lines so far.

    Each micro-batch is aggregated independently with the batch import's logic. The tables store ``line_order`` and
    use it to keep each order's first line and each item's last. As a result, arrival order doesn't matter, the stream
    is stateless, and a batch's cost is independent of the number of existing orders, unless it writes a snapshot.
    """
    eligible_lines = foldable_lines(
        validate_lines(lines, config.gazetteer), run_time, config.partner_names
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        headers = build_order_headers(batch_df, BY_NUMBER, ["line_id", "line_order"])
        orders = route_orders(headers, config.excluded_states, config.accounts)
        items = deduplicate_items(batch_df, BY_NUMBER, keep_order=True)
        store.commit(
            batch_id,
            _get_headers_table(store).upsert(orders)
            | get_current_items_table(store).upsert(items),
        )

    return build_store_writer(
        eligible_lines.select("line_id", *AGGREGATION_INPUT_COLUMNS),
        store,
        "orders",
        upsert_batch,
    )


def read_current_orders(store: ParquetStore) -> DataFrame:
    """Read the orders written by :func:`maintain_orders`, with their item count and total quantity."""
    return (
        _get_headers_table(store)
        .read()
        .join(
            aggregate_item_totals(get_current_items_table(store).read(), BY_NUMBER),
            ORDER_NUMBER,
        )
    )


def get_current_items_table(store: ParquetStore) -> KeyedTable:
    """Return the items table written by :func:`maintain_orders`."""
    return KeyedTable(
        store, "current_items", (ORDER_NUMBER, "sku"), ranked_by="line_order"
    )


def _get_headers_table(store: ParquetStore) -> KeyedTable:
    return KeyedTable(
        store, "current_orders", BY_NUMBER, ranked_by="line_order", least_wins=True
    )
