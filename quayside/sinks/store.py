"""The order store interface, which provides atomic commits across multiple tables."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.rules import Rule
from quayside.scaling.concurrency import run_concurrently

BATCH_COLUMN = "batch_id"

# Tables that can be written concurrently.
WriteStep = Mapping[str, DataFrame]

# Maps each parent table to its child table and foreign key column.
CHILD_TABLES = {
    "purchase_orders": ("purchase_order_items", "purchase_order_id"),
    "file_ledger": ("file_items", "purchase_order_file_id"),
}


class Store(ABC):
    """A set of tables written in named batches by a single writer at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def commit(self, batch_id: str, *steps: WriteStep) -> None:
        """Run the steps in order, writing each step's tables concurrently, then publish the batch.

        Commits are atomic and idempotent: readers never see a partial batch, and committing a published batch is a
        no-op. To recover from any failure, rerun the job with the same ``batch_id``.
        """
        if not self._is_due(batch_id):
            return
        attempt, steps = self._begin(batch_id, steps)
        for step in steps:
            writes = (
                partial(self._write, table, df, batch_id, attempt)
                for table, df in step.items()
            )
            run_concurrently(self.spark, *writes)
        self._publish(batch_id, attempt)

    def last_id(self, table: str) -> int:
        """Return the maximum id in use, at least 0.

        Foreign keys in the child table are included, so a new row never reuses an id referenced by orphaned rows.
        """
        return max(0, self._highest(table, "id"), self._highest(*CHILD_TABLES[table]))

    def ledger_for(self, file_names: DataFrame, batch_id: str) -> DataFrame:
        """Return at least the ledger rows whose ``file_name`` is in the batch's ``file_names``."""
        return self.read("file_ledger")

    def constraints(self) -> Sequence[Rule]:
        """Return the validation rules that an order must satisfy to be stored."""
        return ()

    def _is_due(self, batch_id: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}", batch_id):
            raise ValueError(
                f"A batch id consists of letters, digits, '_', '.' and '-', unlike {batch_id!r}."
            )
        if is_published := batch_id in self.batches():
            logging.getLogger(__name__).warning(
                "Batch %s stays as published; new input needs a new id.", batch_id
            )
        return not is_published

    @abstractmethod
    def batches(self) -> list[str]:
        """Return the ids of the published batches."""

    @abstractmethod
    def read(self, table: str, batches: Collection[str] | None = None) -> DataFrame:
        """Read a table's published rows with their ``batch_id``, optionally filtered to the given ``batches``."""

    @abstractmethod
    def _highest(self, table: str, column: str) -> int:
        """Return the maximum value of a column, or 0 if the table is empty."""

    @abstractmethod
    def _begin(
        self, batch_id: str, steps: Sequence[WriteStep]
    ) -> tuple[Any, Sequence[WriteStep]]:
        """Begin a commit attempt. Return its context for ``_write`` and ``_publish``, and the steps to write."""

    @abstractmethod
    def _write(self, table: str, df: DataFrame, batch_id: str, attempt: Any) -> None:
        """Stage one table of the attempt without making it visible to readers."""

    @abstractmethod
    def _publish(self, batch_id: str, attempt: Any) -> None:
        """Atomically make the attempt visible to readers."""
