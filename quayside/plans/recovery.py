"""Fault injection for verifying crash recovery on a real file system."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.parquet_store import ParquetStore


class Interrupted(Exception):
    """Raised to simulate a crash."""


class FaultInjectingStore(ParquetStore):
    """A store that fails each batch just before writing the table named by ``before``. Earlier writes stay on disk."""

    def __init__(self, spark: SparkSession, root: str, before: str):
        super().__init__(spark, root)
        self._before = before

    def _write(self, table: str, df: DataFrame, batch_id: str, attempt: str) -> None:
        if table == self._before:
            raise Interrupted(f"Batch {batch_id} was stopped before {table}.")
        super()._write(table, df, batch_id, attempt)
