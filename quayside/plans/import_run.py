"""Import pipeline: validate partner files, parse their lines, route and store the orders, then update the ledger."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.config import Config
from quayside.functions.csv_text import NULL_MARKERS
from quayside.functions.items import normalize_sku
from quayside.functions.times import format_timestamp
from quayside.operators import notices, validation
from quayside.operators.admission import (
    KNOWN,
    QUARANTINED,
    TABLE_CONSTRAINTS,
    OrderBatch,
    classify_orders,
)
from quayside.operators.lines import (
    filter_accepted,
    cleanse_items,
    filter_rejected,
    validate_lines,
    with_line_order,
)
from quayside.operators.orders import BY_NUMBER
from quayside.operators.routing import UNABLE
from quayside.operators.rules import Rule
from quayside.scaling.concurrency import run_concurrently
from quayside.scaling.joins import build_reusable_joins
from quayside.scaling.scratch import materialize_with_unique_id
from quayside.scaling.sizing import broadcast_if_small, coalesce_if_tiny
from quayside.schemas import CANONICAL_COLUMNS, ORDER_NUMBER
from quayside.sinks.parquet_store import ParquetStore
from quayside.sinks.store import Store
from quayside.sources.csv_files import materialize_from_blocks
from quayside.sources.landing import list_landing_folder, read_uploads_from_folder


@dataclass(frozen=True)
class ImportOptions:
    """Options for an import run.

    Attributes:
        file_rules: additional file validation rules, applied in order after the built-in ones.
        constraints: order constraints in addition to the store's own; orders that violate one are quarantined.
        order_key: the columns that identify an order. With ``BY_PARTNER_AND_NUMBER``, orders from different
            partners that share a number are not merged.
        multiword_places: also recognise multi-word country and state names.
        fold_sku_aliases: normalise sales-channel aliases to the base SKU, in both the lines and the allow-list.
        use_allow_list: remove the items that ``allowed_skus`` doesn't list for their partner.
        skip_known_numbers: divert orders whose number was stored by an earlier run to ``duplicate_orders``.
        record_senders: write each stored order's source partner to ``order_senders``, regardless of shipping account.
        missing_markers: the cell values to treat as missing.
    """

    file_rules: Sequence[Rule] = ()
    constraints: Sequence[Rule] = TABLE_CONSTRAINTS
    order_key: Sequence[str] = BY_NUMBER
    multiword_places: bool = False
    fold_sku_aliases: bool = False
    use_allow_list: bool = True
    skip_known_numbers: bool = False
    record_senders: bool = False
    missing_markers: Sequence[str] = NULL_MARKERS


DEFAULT_OPTIONS = ImportOptions()


@dataclass
class ImportRun:
    """The results of one import, computed lazily from the output of :func:`read_records`.

    If ``run_time`` is None, each file is treated as a separate run at its landing time: lines are aggregated per
    file, and file names are deduplicated by earliest arrival. All of these runs are still computed together.
    """

    records: DataFrame
    config: Config
    ledger: DataFrame
    run_time: datetime | None
    options: ImportOptions = DEFAULT_OPTIONS
    known_orders: DataFrame | None = None

    @property
    def order_key(self) -> Sequence[str]:
        """The columns that identify an order in this run."""
        return self.options.order_key if self.run_time else ("file_path", ORDER_NUMBER)

    @cached_property
    def files(self) -> DataFrame:
        """All files, each with its validation result and a unique ``serial``."""
        order_by = (
            validation.BY_PARTNER_NAME if self.run_time else validation.BY_ARRIVAL
        )
        file_stats = validation.compute_file_stats(self.records)
        validated_files = validation.file_verdicts(
            file_stats, self.ledger, self.options.file_rules, order_by
        )
        return materialize_with_unique_id(self._with_run_time(validated_files))

    @cached_property
    def lines(self) -> DataFrame:
        """The lines from valid files, with their line-level validation results."""
        # Most files are valid, so anti-join against the smaller set of rejected files.
        rejected_files = self.files.filter("NOT is_valid AND n_lines > 0").select(
            "file_path"
        )
        (lines,) = build_reusable_joins(
            rejected_files, "file_path", "left_anti", self.records.filter("is_line")
        )
        return self._with_run_time(lines)

    @cached_property
    def accepted_lines(self) -> DataFrame:
        """The accepted lines, ready to be aggregated into orders."""
        lines = filter_accepted(self.lines)
        if self.options.fold_sku_aliases:
            lines = lines.withColumn("sku", normalize_sku("sku"))
        return with_line_order(
            cleanse_items(lines), ("partner_name", "file_name", "row_no")
        )

    @cached_property
    def book(self) -> OrderBatch:
        """The batch of orders, classified by outcome."""
        allow_list = None
        if self.options.use_allow_list:
            allow_list = (
                self.config.folded_allow_list
                if self.options.fold_sku_aliases
                else self.config.allow_list
            )
        return classify_orders(
            self.accepted_lines,
            self.config,
            key=self.order_key,
            constraints=self.options.constraints,
            allow_list=allow_list,
            known_orders=self.known_orders,
        )

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their raw values, partner, source file and row number."""
        source_columns = ("partner_id", "partner_name", "file_path", "row_no")
        return filter_rejected(self.lines).selectExpr(
            *source_columns, "reason", "missing_columns", *CANONICAL_COLUMNS
        )

    def alerts(self) -> DataFrame:
        """Return the order and file alerts for staff."""
        return notices.build_order_alerts(self.book.orders).union(
            notices.build_file_alerts(self.files)
        )

    def ledger_rows(self, last_id: int) -> DataFrame:
        """Build new ``file_ledger`` rows for the valid files, with ids greater than ``last_id``."""
        return self.files.filter("is_valid").selectExpr(
            f"serial + {last_id} AS id",
            "partner_id",
            "file_name",
            "CAST(run_time AS timestamp_ntz) AS loaded_at",
        )

    def file_item_rows(self, last_id: int) -> DataFrame:
        """Build the ``file_items`` rows for :meth:`ledger_rows`: every order number received, accepted or not."""
        file_ids = self.files.filter("is_valid").selectExpr(
            "file_path", f"serial + {last_id} AS purchase_order_file_id"
        )
        order_numbers = self.records.filter("recorded_number IS NOT NULL").join(
            broadcast_if_small(file_ids), "file_path"
        )
        return order_numbers.selectExpr(
            "purchase_order_file_id", f"recorded_number AS {ORDER_NUMBER}", "row_no"
        )

    def _with_run_time(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "run_time", format_timestamp(self.run_time or col("landed_at"))
        )


def screen_blocks(
    blocks: DataFrame, config: Config, options: ImportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract records from partner files and apply line-level validation, preserving the raw cell values."""
    gazetteer = (
        config.multiword_gazetteer if options.multiword_places else config.gazetteer
    )
    lines = validation.extract_template_lines(
        validation.partner_blocks(blocks, config.folders), options.missing_markers
    )
    if not options.fold_sku_aliases:
        return validate_lines(lines, gazetteer)
    validated_lines = validate_lines(
        lines.withColumns({"sent_sku": col("sku"), "sku": normalize_sku("sku")}),
        gazetteer,
    )
    return validated_lines.withColumn("sku", col("sent_sku")).drop("sent_sku")


def read_records(
    uploads: DataFrame, config: Config, options: ImportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse the files in a single pass. The result feeds file validation, orders, rejected lines and file items."""
    return coalesce_if_tiny(
        materialize_from_blocks(
            uploads, partial(screen_blocks, config=config, options=options)
        )
    )


def import_uploads(
    uploads: DataFrame,
    config: Config,
    store: Store,
    run_time: datetime | None,
    batch_id: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> None:
    """Import uploads as one batch. Invalid files, lines and orders are recorded with a reason and don't fail the run.

    Orders are written first and the ledger last. If the run is interrupted, retry it with the same
    ``batch_id``: its files are not in the committed ledger yet, so they won't be flagged as duplicates.
    If ``run_time`` is None, each order comes from a single file, which is recorded in ``order_files``.
    """
    if batch_id not in store.batches():
        import_records(
            read_records(uploads, config, options),
            config,
            store,
            run_time,
            batch_id,
            options,
        )


def import_records(
    records: DataFrame,
    config: Config,
    store: Store,
    run_time: datetime | None,
    batch_id: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> None:
    """Import records that have already been parsed. See :func:`import_uploads`."""
    known_orders = store.read("purchase_orders") if options.skip_known_numbers else None
    options = replace(options, constraints=(*options.constraints, *store.constraints()))
    ledger = store.ledger_for(records.select("file_name"), batch_id)
    run = ImportRun(records, config, ledger, run_time, options, known_orders)
    all_files_rejected, last_order_id, last_file_id = run_concurrently(
        store.spark,
        lambda: run.files.filter("is_valid").isEmpty(),
        partial(store.last_id, "purchase_orders"),
        partial(store.last_id, "file_ledger"),
    )
    if all_files_rejected:
        store.commit(batch_id, {"dispositions": notices.build_dispositions(run.files)})
        return
    order_tables = {
        "purchase_orders": run.book.order_rows(last_order_id),
        "rejected_lines": run.rejected_lines(),
        "removed_items": run.book.removed_items(),
        "quarantined_orders": run.book.held(UNABLE, QUARANTINED),
        "alerts": run.alerts(),
    }
    detail_tables = {
        "purchase_order_items": run.book.item_rows(last_order_id),
        "file_items": run.file_item_rows(last_file_id),
        "dispositions": notices.build_dispositions(run.files),
    }
    if options.skip_known_numbers:
        detail_tables["duplicate_orders"] = run.book.held(KNOWN)
    if options.record_senders:
        senders = run.book.stored_orders(last_order_id).selectExpr(
            "id", "partner_id AS source_partner_id"
        )
        detail_tables["order_senders"] = senders
    if not run_time:
        detail_tables["order_files"] = run.book.stored_orders(last_order_id).select(
            "id", "file_path"
        )
    store.commit(
        batch_id,
        order_tables,
        detail_tables,
        {"file_ledger": run.ledger_rows(last_file_id)},
    )


def import_pending_files(
    landing_folder: str,
    config: Config,
    store: Store,
    run_time: datetime,
    batch_id: str,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> None:
    """Import the files in ``<landing_folder>/<partner folder>/orders`` as one batch.

    Files processed by an earlier run are not read again. Source files are never modified or moved.
    """
    if batch_id not in store.batches():
        processed = get_processed_files(store)
        pending = list_landing_folder(config.folders, landing_folder).join(
            processed, processed.columns, "left_anti"
        )
        import_uploads(
            read_uploads_from_folder(pending, landing_folder),
            config,
            store,
            run_time,
            batch_id,
            options,
        )


def import_landing_folder(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    run_time: datetime,
    batch_id: str,
    config: Config,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> ParquetStore:
    """Run :func:`import_pending_files` against the Parquet store at ``output_folder`` and return the store."""
    store = ParquetStore(spark, output_folder)
    import_pending_files(landing_folder, config, store, run_time, batch_id, options)
    return store


def get_processed_files(store: Store) -> DataFrame:
    """Return the ``file_path`` and ``landed_at`` of processed files. A re-uploaded path counts as a new file."""
    return store.read("dispositions").selectExpr(
        "source_path AS file_path", "landed_at"
    )
