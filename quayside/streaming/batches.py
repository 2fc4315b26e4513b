"""Exactly-once micro-batch writes to a store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.sinks.parquet_store import ParquetStore


def build_store_writer(
    stream: DataFrame,
    store: ParquetStore,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(df, batch_id)`` for each micro-batch not yet committed to the store.

    The stream's checkpoint is kept inside the store, so that neither can be restored without the other.
    """

    def process_batch_once(batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = f"{name}-{epoch_id}"
        if batch_id in store.batches():
            # Consume the replayed batch anyway, or stateful operators won't save their state.
            batch_df.write.save(format="noop", mode="append")
        else:
            process_batch(batch_df, batch_id)

    checkpoint = f"{store.folder.path}/_checkpoints/{name}"
    return stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Other jobs may use the same store between upserts.

    Each batch writes only the changed rows, and readers select the latest version of each key. After
    ``snapshot_every`` such batches the table is compacted into ``<name>_snapshots``, which bounds the merge cost.

    If ``ranked_by`` names an input column, a row replaces the current row for its key only if its value in that column
    is greater or equal (less or equal with ``least_wins``). That column is dropped on read.
    """

    store: ParquetStore
    name: str
    key: Sequence[str]
    snapshot_every: int = 32
    ranked_by: str = "version"
    least_wins: bool = False

    def versions(self) -> DataFrame:
        """Return the latest snapshot and all rows written since, including superseded versions."""
        snapshot_id, delta_ids = self._history()
        if not snapshot_id:
            return self.store.read(self.name, delta_ids)
        snapshot = self.store.read(self._snapshots, [snapshot_id])
        return (
            snapshot.unionByName(self.store.read(self.name, delta_ids))
            if delta_ids
            else snapshot
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.versions()).drop(self.ranked_by)

    def upsert(self, updates: DataFrame) -> dict[str, DataFrame]:
        """Build the commit step that upserts ``updates``. Existing rows that take precedence by rank are kept."""
        version = lit(len(self.store.batches()))
        delta = updates.withColumn("version", version)
        snapshot_id, delta_ids = self._history()
        if bool(snapshot_id) + len(delta_ids) < self.snapshot_every:
            return {self.name: delta}
        snapshot = self._current(self.versions().select(delta.columns).union(delta))
        return {self._snapshots: snapshot.withColumn("version", version)}

    @property
    def _snapshots(self) -> str:
        return f"{self.name}_snapshots"

    def _history(self) -> tuple[str | None, list[str]]:
        """Return the batch ID of the latest snapshot, if any, and the IDs of the delta batches written since."""
        snapshots = self.store.partitions(self._snapshots)
        deltas = self.store.partitions(self.name)
        delta_ids = []
        for batch_id in reversed(self.store.batches()):
            if batch_id in snapshots:
                return batch_id, delta_ids
            if batch_id in deltas:
                delta_ids.append(batch_id)
        return None, delta_ids

    def _current(self, versions: DataFrame) -> DataFrame:
        value_columns = versions.drop(*self.key, "version", "batch_id").columns
        rank_order = asc(self.ranked_by) if self.least_wins else desc(self.ranked_by)
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(rank_order, desc("version"))
        )
        return (
            versions.withColumn("_place", row_number)
            .filter("_place = 1")
            .select(*self.key, *value_columns)
        )
