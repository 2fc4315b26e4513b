"""Queries on partner configuration and landing files."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import headers, notices, validation
from quayside.operators.partners import with_partner_config
from quayside.operators.rules import Rule
from quayside.plans.import_run import screen_blocks
from quayside.queries.dataset import RUN, Dataset
from quayside.reports import files as reports
from quayside.scaling.scratch import materialize
from quayside.schemas import ORDER_NUMBER
from quayside.sinks.file_archive import archive_files
from quayside.sources.csv_files import (
    explode_cells,
    read_blocks,
    materialize_from_blocks,
)
from quayside.sources.landing import list_landing_folder

DEFAULT_FILE_RULES = (
    Rule("File is too large", "n_bytes <= 8192"),
    Rule("Too many rejected lines", "n_rejected * 5 <= n_lines"),
)


def partner_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner, header template and purchase order header for each landing folder."""
    return Dataset(spark, data_dir).config.folders.selectExpr(
        "folder",
        "partner_id",
        "partner_name",
        "code",
        "use_our_shipping_account",
        "format_id",
        "format_name",
        "array_join(template, '|') AS headers",
        "size(template) AS n_headers",
        "po_header",
    )


def scan_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing folders and list the pending files in each configured partner's orders folder."""
    dataset = Dataset(spark, data_dir)
    files = with_partner_config(
        list_landing_folder(dataset.config.folders, dataset.landing_folder()),
        dataset.config.folders,
    )
    return files.select(
        "file_path", "folder", "file_name", "partner_id", "partner_name", "n_bytes"
    )


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of every readable CSV file as a string, regardless of schema and encoding."""
    return explode_cells(read_blocks(Dataset(spark, data_dir).uploads()))


def scan_csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV file's encoding (UTF-8 or the ISO-8859-1 fallback) and readable content."""
    return reports.profile_files(read_blocks(Dataset(spark, data_dir).uploads()))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the lines of all partners' readable files to the canonical schema."""
    dataset = Dataset(spark, data_dir)
    return headers.standardize_columns(
        dataset.partner_blocks(), dataset.config.header_variants
    )


def validate_files(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Validate each landing file and write the results to ``valid_files`` and ``invalid_files``."""
    dataset = Dataset(spark, data_dir)
    files = materialize(
        dataset.file_verdicts().select(
            "file_path", "partner_id", "file_name", "is_valid", "reason"
        )
    )
    tables = {
        "valid_files": files.filter("is_valid"),
        "invalid_files": files.filter("NOT is_valid"),
    }
    valid, invalid = dataset.save(output, batch_id, **tables)
    return valid.union(invalid)


def custom_file_rules(
    spark: SparkSession, data_dir: str, rules: tuple[Rule, ...] = DEFAULT_FILE_RULES
) -> DataFrame:
    """Validate files against additional rules, which by default limit file size and line rejection rate."""
    dataset = Dataset(spark, data_dir)
    file_stats = materialize_from_blocks(
        dataset.uploads(),
        lambda blocks: validation.compute_file_stats(
            screen_blocks(blocks, dataset.config)
        ),
    )
    files = validation.file_verdicts(file_stats, dataset["file_ledger"], rules)
    return files.select("file_path", "partner_id", "is_valid", "reason")


def file_disposition(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Write each file's archive destination (order logs or error logs) to ``dispositions``."""
    dataset = Dataset(spark, data_dir)
    (written,) = dataset.save(
        output,
        batch_id,
        dispositions=notices.build_dispositions(dataset.file_verdicts()),
    )
    return written.drop("landed_at")


def archive_landed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy each file in the restored landing folders to the order logs or the error logs, and list the copies."""
    dataset = Dataset(spark, data_dir)
    return archive_files(
        notices.build_dispositions(dataset.file_verdicts()),
        dataset.landing_folder(),
        dataset.output_folder(output),
    )


def files_by_partner(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Count each partner's files by validation result, and write the full file list to ``partner_files``."""
    dataset = Dataset(spark, data_dir)
    files = dataset.file_verdicts().select(
        "partner_id", "partner_name", "file_path", "file_name", "n_bytes", "reason"
    )
    (written,) = dataset.save(
        output,
        batch_id,
        partner_files=files.sortWithinPartitions("partner_id", "file_name"),
    )
    return reports.summarize_file_validation(written)


def template_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the header differs from the template for each file rejected for a schema mismatch."""
    return reports.find_header_mismatches(Dataset(spark, data_dir).partner_blocks())


def salvage_refused_files(
    spark: SparkSession, data_dir: str, output: str | None = None, batch_id: str = RUN
) -> DataFrame:
    """Read files with a schema mismatch by column name, and write the recoverable lines to ``recovered_lines``."""
    dataset = Dataset(spark, data_dir)
    summary, lines = reports.recover_rejected_files(
        dataset.partner_blocks(), dataset.config
    )
    dataset.save(output, batch_id, recovered_lines=lines)
    return summary


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-for-byte duplicates of earlier uploads, which the file name check cannot detect."""
    return reports.find_duplicate_uploads(Dataset(spark, data_dir)["landing_files"])


def refused_files_with_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were rejected for a duplicate name but contain new order numbers."""
    dataset = Dataset(spark, data_dir)
    lines = materialize(validation.extract_template_lines(dataset.partner_blocks()))
    files = validation.file_verdicts(
        validation.compute_file_stats(lines), dataset["file_ledger"]
    )
    return reports.find_reused_names_with_new_orders(
        lines, files, dataset["file_items"]
    )


def stranded_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that no import will pick up, with the reason and the number of orders that would be lost."""
    dataset = Dataset(spark, data_dir)
    known_order_numbers = (
        dataset["purchase_orders"]
        .select(ORDER_NUMBER)
        .union(dataset.import_run().lines.select(ORDER_NUMBER))
    )
    return reports.stranded_files(
        dataset["landing_files"], dataset.config, known_order_numbers
    )
