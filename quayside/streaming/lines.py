"""Streaming validation and monitoring of staged order lines. State is kept in Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.config import Config
from quayside.functions.items import safe_long_sum, parse_quantity
from quayside.functions.times import hour_start
from quayside.operators.lines import filter_accepted, filter_rejected, validate_lines
from quayside.operators.routing import UNABLE, route_orders
from quayside.scaling.joins import mark_matches
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.parquet_store import ParquetStore
from quayside.streaming.batches import KeyedTable, build_store_writer

_INDEX_BUCKETS = 1 << 12


def quarantine_lines(
    lines: DataFrame, config: Config, store: ParquetStore
) -> DataStreamWriter:
    """Deduplicate redelivered lines and append each new line to ``accepted_lines`` or ``quarantined_lines``.

    Only line IDs are tracked in state. Duplicate IDs are unioned with the batch's lines, which avoids shuffling
    the much larger set of non-duplicate lines.
    """
    duplicate_ids = (
        _track_key_occurrences(lines, ["line_id"])
        .filter("n_seen > 1")
        .select("line_id", "is_new")
    )

    def split_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        duplicates = broadcast_if_small(
            batch_df.filter("is_new IS NOT NULL").select("line_id", "is_new")
        )
        flagged = (
            batch_df.filter("is_new IS NULL")
            .drop("is_new")
            .join(duplicates, "line_id", "left")
        )
        new_lines = (
            flagged.filter("is_new IS NULL")
            .union(flagged.filter("is_new").distinct())
            .drop("is_new")
        )
        store.commit(
            batch_id,
            {
                "accepted_lines": filter_accepted(new_lines),
                "quarantined_lines": filter_rejected(new_lines),
            },
        )

    combined_stream = duplicate_ids.unionByName(
        validate_lines(lines, config.gazetteer), allowMissingColumns=True
    )
    return build_store_writer(combined_stream, store, "lines", split_batch).outputMode(
        "update"
    )


def alert_unshippable(
    lines: DataFrame, config: Config, store: ParquetStore
) -> DataStreamWriter:
    """Append one ``unshippable_alerts`` row per partner, order number and state with an unroutable accepted line."""
    routed = route_orders(
        filter_accepted(validate_lines(lines, config.gazetteer)),
        config.excluded_states,
        config.accounts,
    )
    alerts = routed.filter(f"route = '{UNABLE}'").selectExpr(
        "partner_id", ORDER_NUMBER, "state_code AS state"
    )

    def append_alerts(batch_df: DataFrame, batch_id: str) -> None:
        store.commit(batch_id, {"unshippable_alerts": batch_df})

    new_alerts = (
        _track_key_occurrences(alerts, alerts.columns)
        .filter("is_new")
        .drop("n_seen", "is_new")
    )
    return build_store_writer(new_alerts, store, "alerts", append_alerts).outputMode(
        "update"
    )


def get_partner_hours_table(store: ParquetStore) -> KeyedTable:
    """Return the table maintained by :func:`monitor_hours`."""
    return KeyedTable(store, "partner_hours", ("partner_id", "hour_start"))


def monitor_hours(
    lines: DataFrame, config: Config, store: ParquetStore
) -> DataStreamWriter:
    """Count lines, rejected lines and accepted units per partner and upload hour."""
    units = when(col("reason").isNull(), parse_quantity("quantity")).otherwise(0)
    hourly_metrics = (
        validate_lines(lines, config.gazetteer)
        .groupBy("partner_id", hour_start(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_lines"),
            count("reason").alias("n_rejected"),
            safe_long_sum(units).alias("units"),
        )
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: str) -> None:
        store.commit(batch_id, get_partner_hours_table(store).upsert(batch_df))

    return build_store_writer(
        hourly_metrics, store, "hours", upsert_metrics
    ).outputMode("update")


def read_resent_orders(store: ParquetStore) -> DataFrame:
    """Return each partner's order numbers that :func:`track_resends` found in multiple files or already stored."""
    orders = store.read("order_arrivals").groupBy("partner_id", ORDER_NUMBER)
    order_stats = orders.agg(
        F.sum("n_files").alias("n_files"),
        *_received_range_aggregates(),
        bool_or("is_stored").alias("is_stored"),
    )
    return order_stats.filter("n_files > 1 OR is_stored")


def track_resends(
    lines: DataFrame, stored_orders: DataFrame, store: ParquetStore
) -> DataStreamWriter:
    """Append each batch's new file count and received time range per partner and order number to ``order_arrivals``.

    The state holds one row per order number and file. Stored order numbers are indexed once, sorted by hash bucket,
    and each batch reads only the buckets of the order numbers that arrived in a new file.
    """
    bucket = pmod(F.hash(ORDER_NUMBER), lit(_INDEX_BUCKETS)).alias("bucket")
    if not store.partitions("stored_numbers"):
        order_numbers = stored_orders.select(bucket, ORDER_NUMBER).distinct()
        store.commit("resends-index", {"stored_numbers": order_numbers.sort("bucket")})

    def append_arrivals(batch_df: DataFrame, batch_id: str) -> None:
        orders = materialize(
            batch_df.groupBy("partner_id", ORDER_NUMBER).agg(
                count_if("is_new").alias("n_files"), *_received_range_aggregates()
            )
        )
        new_file_orders = orders.filter("n_files > 0")
        known_file_orders = orders.filter("n_files = 0").withColumn(
            "is_stored", lit(False)
        )
        buckets = new_file_orders.agg(array_join(collect_set(bucket), ", ")).first()[0]
        index = store.read("stored_numbers").filter(f"bucket IN ({buckets or 'NULL'})")
        store.commit(
            batch_id,
            {
                "order_arrivals": known_file_orders.unionByName(
                    mark_matches(new_file_orders, index, ORDER_NUMBER, "is_stored")
                )
            },
        )

    arrivals = lines.filter(f"{ORDER_NUMBER} != ''").selectExpr(
        "partner_id",
        ORDER_NUMBER,
        "file_name",
        "received_at AS first_received",
        "received_at AS last_received",
    )
    order_files = _track_key_occurrences(
        arrivals,
        ["partner_id", ORDER_NUMBER, "file_name"],
        *_received_range_aggregates(),
    )
    return build_store_writer(
        order_files, store, "resends", append_arrivals
    ).outputMode("update")


def _received_range_aggregates() -> tuple[Column, Column]:
    return F.min("first_received").alias("first_received"), F.max(
        "last_received"
    ).alias("last_received")


def _track_key_occurrences(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key in a micro-batch with its running count, whether it is new in this batch, and ``aggregates``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task; an aggregation combines them map-side
    first. In a stream, ``current_timestamp`` is the micro-batch timestamp, which stays the same on replay.
    """
    timestamped = df.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped.groupBy(*key_columns).agg(
        count("*").alias("n_seen"), is_new.alias("is_new"), *aggregates
    )
