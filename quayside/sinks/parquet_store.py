"""A table store backed by immutable Parquet folders, which are never overwritten or deleted.

    <root>/<table>/batch_id=<batch>/attempt=<attempt>/*.parquet
    <root>/_published/<attempt>.<batch>

An attempt is published once its empty marker file exists, and readers see the latest published attempt of each
partition. This makes appends and partition overwrites atomic across multiple tables.

Row-level updates are merge-on-read: a batch appends the new versions and writes tombstones for the old ones to
``<table>_retracted``. An update's cost therefore scales with the rows changed, not the size of their partitions.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, when

from quayside.scaling.sizing import fits_broadcast, coalesce_if_tiny
from quayside.schemas import SCHEMAS
from quayside.sinks.store import BATCH_COLUMN, WriteStep, Store
from quayside.sources.folders import Folder

_MARKERS_DIR = "_published"
_RETRACTED = "{}_retracted"
_OLD_PARTITION = "retracted_from"


class ParquetStore(Store):
    """A store under ``root`` whose tables are partitioned by ``partition_column``.

    A DataFrame committed without that column is appended as a new partition named after the batch. One that has
    the column overwrites only the partitions it contains (dynamic partition overwrite).
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_column: str = BATCH_COLUMN
    ):
        super().__init__(spark)
        self.folder = Folder(spark, root)
        self._partition_column = partition_column
        self._schemas = dict(SCHEMAS)
        self._highest_seen: dict[tuple[str, str], tuple[set[str], int]] = {}

    def batches(self) -> list[str]:
        return list(self._published().values())

    def read(self, table: str, batches: Collection[str] | None = None) -> DataFrame:
        df = self.read_with_retracted(table, batches)
        if folders := self._current_folders(_RETRACTED.format(table)):
            retractions = self._read_folders(_RETRACTED.format(table), folders.values())
            tombstones = retractions.drop(self._partition_column).withColumnRenamed(
                _OLD_PARTITION, self._partition_column
            )
            active_df = df.join(
                broadcast(tombstones) if fits_broadcast(tombstones) else tombstones,
                tombstones.columns,
                "left_anti",
            )
            return active_df.select(df.columns)
        return df

    def read_with_retracted(
        self, table: str, batches: Collection[str] | None = None
    ) -> DataFrame:
        """Read all published rows, including those retracted by later batches."""
        current_folders = self._current_folders(table)
        return self._read_folders(
            table,
            [
                path
                for name, path in current_folders.items()
                if batches is None or name in batches
            ],
        )

    def partitions(self, table: str) -> set[str]:
        """Return a table's published partitions. For an append-only table, these are the batches that wrote to it."""
        return set(self._current_folders(table))

    def retraction(self, table: str, keys: DataFrame) -> dict[str, DataFrame]:
        """Build a write step that retracts the rows matching ``keys``, which must include the partition column."""
        return {
            _RETRACTED.format(table): keys.withColumnRenamed(
                self._partition_column, _OLD_PARTITION
            )
        }

    def commit_split(
        self, batch_id: str, df: DataFrame, table_conditions: Mapping[str, Column]
    ) -> None:
        """Route each row to the first table whose condition it satisfies and commit, scanning the input once."""
        if not self._is_due(batch_id):
            return
        attempt, _ = self._begin(batch_id, ())
        target_table = coalesce(
            *(when(condition, table) for table, condition in table_conditions.items())
        )
        routed = df.withColumn("_table", target_table)
        routed.write.partitionBy("_table").parquet(
            f"{self.folder.path}/_splits/{attempt}"
        )
        for table in table_conditions:
            if staged_folders := self.folder.glob(f"_splits/{attempt}/_table={table}"):
                self.folder.move(
                    staged_folders[0],
                    f"{table}/{self._partition_column}={batch_id}/attempt={attempt}",
                )
                self._schemas.setdefault(table, df.schema.toNullable().toDDL())
            else:
                self._write(table, df.limit(0), batch_id, attempt)
        self._publish(batch_id, attempt)

    def obsolete_folders(self, table: str) -> list[str]:
        """List the folders of failed and superseded attempts, which are safe to delete while no job is running."""
        current_folders = set(self._current_folders(table).values())
        return [
            f"{self.folder.path}/{path}"
            for path in self._all_folders(table)
            if path not in current_folders
        ]

    def _highest(self, table: str, column: str) -> int:
        # Folders are immutable, so cache the maximum and scan each folder only once across a job's batches.
        scanned_folders, max_value = self._highest_seen.get((table, column), (set(), 0))
        if new_folders := set(self._current_folders(table).values()) - scanned_folders:
            max_value = max(
                max_value,
                self._read_folders(table, new_folders).agg(F.max(column)).first()[0]
                or 0,
            )
            self._highest_seen[table, column] = (
                scanned_folders | new_folders,
                max_value,
            )
        return max_value

    def _begin(
        self, batch_id: str, steps: Sequence[WriteStep]
    ) -> tuple[str, Sequence[WriteStep]]:
        return f"{len(self._published()):09d}-{uuid.uuid4().hex[:8]}", steps

    def _write(self, table: str, df: DataFrame, batch_id: str, attempt: str) -> None:
        table_path = f"{self.folder.path}/{table}"
        if self._partition_column in df.columns:
            with_attempt = df.withColumn("attempt", lit(attempt))
            with_attempt.write.mode("append").partitionBy(
                self._partition_column, "attempt"
            ).parquet(table_path)
        else:
            df.write.parquet(
                f"{table_path}/{self._partition_column}={batch_id}/attempt={attempt}"
            )
        if table not in self._schemas:
            self._schemas[table] = (
                df.drop(self._partition_column).schema.toNullable().toDDL()
            )

    def _publish(self, batch_id: str, attempt: str) -> None:
        self.folder.create_empty_file(f"{_MARKERS_DIR}/{attempt}.{batch_id}")

    def _published(self) -> dict[str, str]:
        """Map each published attempt to its batch id, oldest first."""
        return dict(
            path.removeprefix(f"{_MARKERS_DIR}/").split(".", 1)
            for path in self.folder.glob(f"{_MARKERS_DIR}/[0-9]*")
        )

    def _all_folders(self, table: str) -> list[str]:
        return self.folder.glob(f"{table}/{self._partition_column}=*/attempt=*")

    def _current_folders(self, table: str) -> dict[str, str]:
        """Map each partition to the folder of its latest published attempt."""
        folders = self._all_folders(table)
        published = self._published() if folders else {}
        current_folders = {}
        for path in folders:
            partition, attempt = (
                segment.split("=", 1)[1] for segment in path.split("/")[1:]
            )
            if attempt in published:
                current_folders[partition] = path
        return current_folders

    def _read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        if table not in self._schemas:
            if not paths:
                raise LookupError(
                    f"No batch has written the table {table} under {self.folder.path}."
                )
            self._schemas[table] = self.spark.read.parquet(paths[-1]).schema.toDDL()
        schema = f"{self._schemas[table]}, {self._partition_column} string"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, attempt string").option(
            "basePath", f"{self.folder.path}/{table}"
        )
        return coalesce_if_tiny(reader.parquet(*paths)).drop("attempt")
