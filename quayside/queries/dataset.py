"""Access to a folder of tables, with helpers shared by the built-in queries."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.config import Config
from quayside.operators import validation
from quayside.operators.admission import TABLE_CONSTRAINTS, OrderBatch, classify_orders
from quayside.operators.lines import validate_lines
from quayside.operators.orders import AGGREGATION_INPUT_COLUMNS
from quayside.operators.rules import Rule
from quayside.plans.import_run import ImportRun, read_records
from quayside.plans.staged_lines import foldable_lines
from quayside.scaling.scratch import scratch_folder, materialize_as_parquet
from quayside.scaling.sizing import repartition_if_small
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import BATCH_COLUMN
from quayside.sources.csv_files import read_blocks, materialize_from_blocks
from quayside.sources.landing import unpack_to_folder, read_uploads_from_table
from quayside.sources.tables import read_table

# Fixed run time for the built-in queries, batch id for seeded history, and default batch id for a run.
RUN_TIME = datetime(2024, 2, 1)
HISTORY = "history"
RUN = "run"


class Dataset:
    """Access ``<folder>/<name>.parquet`` tables by name. ``many_batches`` reuses the configuration across batches."""

    def __init__(self, spark: SparkSession, folder: str, many_batches: bool = False):
        self.spark = spark
        self.folder = folder
        self.config = Config.from_folder(spark, folder, reuse=many_batches)

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def landing_folder(self) -> str:
        """Unpack the ``landing_files`` table into files in a new scratch folder and return its path."""
        folder = scratch_folder(self.spark, "landing")
        unpack_to_folder(self["landing_files"], folder)
        return folder

    def uploads(self) -> DataFrame:
        return read_uploads_from_table(self["landing_files"])

    def partner_blocks(self) -> DataFrame:
        return validation.partner_blocks(
            read_blocks(self.uploads()), self.config.folders
        )

    def file_verdicts(self) -> DataFrame:
        def compute_stats(blocks: DataFrame) -> DataFrame:
            lines = validation.extract_template_lines(
                validation.partner_blocks(blocks, self.config.folders)
            )
            return validation.compute_file_stats(lines)

        return validation.file_verdicts(
            materialize_from_blocks(self.uploads(), compute_stats), self["file_ledger"]
        )

    def import_run(self) -> ImportRun:
        return ImportRun(
            read_records(self.uploads(), self.config),
            self.config,
            self["file_ledger"],
            RUN_TIME,
        )

    def lines(self) -> DataFrame:
        """Return the staged lines, repartitioned if needed for expensive per-row processing.

        Adjacent lines are kept in the same partition because they often belong to the same order.
        """
        return repartition_if_small(self["order_lines"], expr("line_id DIV 256"))

    def screened_lines(self) -> DataFrame:
        return validate_lines(self.lines(), self.config.gazetteer)

    def foldable_lines(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return accepted lines ready for aggregation. ``prefilter`` selects the raw lines relevant to a report."""
        lines = (
            validate_lines(prefilter(self["order_lines"]), self.config.gazetteer)
            if prefilter
            else self.screened_lines()
        )
        return foldable_lines(lines, RUN_TIME, self.config.partner_names)

    def staged_orders(
        self,
        known_orders: DataFrame | None = None,
        constraints: Sequence[Rule] = TABLE_CONSTRAINTS,
    ) -> OrderBatch:
        """Build, route and check orders from the staged lines, without an allow-list. Lines are validated only once."""
        lines = materialize_as_parquet(
            self.foldable_lines().select(*AGGREGATION_INPUT_COLUMNS), "accepted-lines"
        )
        return classify_orders(
            lines, self.config, constraints=constraints, known_orders=known_orders
        )

    def output_folder(self, output: str | None) -> str:
        return output or scratch_folder(self.spark, "output")

    def store(self, output: str | None, *seed_tables: str) -> ParquetStore:
        """Return the store at ``output``, seeded with copies of ``seed_tables``."""
        store = ParquetStore(self.spark, self.output_folder(output))
        if seed_tables and HISTORY not in store.batches():
            store.commit(HISTORY, {table: self[table] for table in seed_tables})
        return store

    def save(
        self, output: str | None, batch_id: str, **tables: DataFrame
    ) -> list[DataFrame]:
        """Write the tables as one batch under ``output``, then read back and return that batch's rows."""
        store = self.store(output)
        store.commit(batch_id, tables)
        return [store.read(table, [batch_id]).drop(BATCH_COLUMN) for table in tables]

    def split(
        self, output: str | None, batch_id: str, df: DataFrame, **conditions: Column
    ) -> DataFrame:
        """Write each row to the first table whose condition it matches, in one pass, then read back their union."""
        store = self.store(output)
        store.commit_split(batch_id, df, conditions)
        return reduce(
            DataFrame.unionByName,
            (store.read(table, [batch_id]).drop(BATCH_COLUMN) for table in conditions),
        )
