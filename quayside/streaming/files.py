"""Streaming jobs over (file_path, landed_at, file_bytes) rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.config import Config
from quayside.functions.times import epoch_seconds
from quayside.plans.import_run import (
    DEFAULT_OPTIONS,
    ImportOptions,
    get_processed_files,
    import_uploads,
)
from quayside.scaling.joins import anti_join
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import BATCH_COLUMN
from quayside.sources.landing import snapshot_files, read_uploads_from_table
from quayside.streaming.batches import build_store_writer

SESSION_GAP = timedelta(minutes=30)
_SESSIONS_TABLE = "upload_sessions"


def import_files(
    files: DataFrame,
    config: Config,
    store: ParquetStore,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Import each file as a separate run as of its landing time, so results don't depend on batch boundaries."""

    def import_batch(batch_df: DataFrame, batch_id: str) -> None:
        unprocessed_files = anti_join(
            snapshot_files(batch_df), get_processed_files(store)
        )
        import_uploads(
            read_uploads_from_table(unprocessed_files),
            config,
            store,
            None,
            batch_id,
            options,
        )

    return build_store_writer(files, store, "files", import_batch)


def track_upload_sessions(
    files: DataFrame, store: ParquetStore, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Maintain ``upload_sessions`` by grouping each folder's files that land at most ``gap`` apart into sessions.

    Files in the same ``gap``-length time bucket always share a session, so each batch is pre-aggregated by bucket.
    The window then processes only buckets, however many files a folder receives. A late file can merge two stored
    sessions. Only the sessions that gain files are rewritten.
    """

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        uploads = batch_df.selectExpr(
            "substring_index(file_path, '/', 1) AS folder",
            "landed_at AS first_landed",
            "landed_at AS last_landed",
            "1L AS n_files",
            "bigint(length(file_bytes)) AS n_bytes",
        )
        time_bucket = floor(epoch_seconds(col("first_landed")) / gap.total_seconds())
        spans = materialize(_merge_spans(uploads.withColumn("part", time_bucket)))
        if not store.partitions(_SESSIONS_TABLE):
            store.commit(batch_id, {_SESSIONS_TABLE: _sessionize(spans, gap)})
            return
        adjacent = materialize(
            _find_adjacent_sessions(store.read(_SESSIONS_TABLE), spans, gap)
        )
        merged = materialize(
            _sessionize(spans.unionByName(adjacent.drop(BATCH_COLUMN)), gap)
        )
        superseded = adjacent.join(merged, merged.columns, "left_anti").drop(
            "n_files", "n_bytes"
        )
        updates = merged.join(adjacent, merged.columns, "left_anti")
        store.commit(
            batch_id,
            {_SESSIONS_TABLE: updates} | store.retraction(_SESSIONS_TABLE, superseded),
        )

    return build_store_writer(files, store, "sessions", merge_batch)


def _find_adjacent_sessions(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within ``gap`` of the time range covered by their folder's new spans.

    The batch's overall time range is pushed down to the scan, so that data files outside it are skipped.
    """
    bounds = (F.min("first_landed") - lit(gap)).alias("since"), (
        F.max("last_landed") + lit(gap)
    ).alias("until")
    time_range = spans.agg(*(bound.cast("string") for bound in bounds)).first()
    since, until = (lit(timestamp).cast("timestamp_ntz") for timestamp in time_range)
    candidates = sessions.filter(
        (col("last_landed") >= since) & (col("first_landed") <= until)
    )
    with_folder_bounds = candidates.join(
        broadcast_if_small(spans.groupBy("folder").agg(*bounds)), "folder"
    )
    return with_folder_bounds.filter(
        "last_landed >= since AND first_landed <= until"
    ).drop("since", "until")


def _sessionize(spans: DataFrame, gap: timedelta) -> DataFrame:
    folder_window = Window.partitionBy("folder").orderBy("first_landed")
    previous_end = F.max("last_landed").over(
        folder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "is_start", col("first_landed") - previous_end > lit(gap)
    )
    return _merge_spans(
        flagged.withColumn("part", count_if("is_start").over(folder_window))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy("folder", "part").agg(
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
        F.sum("n_files").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return merged.drop("part")
