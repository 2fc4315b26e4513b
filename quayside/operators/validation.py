"""Validate landed files, marking each as valid or recording the first rule it violates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, when

from quayside.functions.csv_text import NULL_MARKERS
from quayside.operators.headers import explode_canonical_lines, normalize_header
from quayside.operators.partners import with_partner_config
from quayside.operators.rules import Rule, first_violation
from quayside.scaling.joins import mark_matches
from quayside.schemas import CANONICAL_COLUMNS, REQUIRED_COLUMNS
from quayside.sources.landing import CSV_SUFFIX

# File rejection reasons, in evaluation order.
EMPTY = "File is empty"
NOT_CSV = "File is not a csv"
UNREADABLE = "There was an error checking the template"
OFF_TEMPLATE = "File does not follow template"
DUPLICATE = "File is a duplicate"
EMPTY_COLUMN = "Column {} is empty"

# Sort keys that determine which file is kept when deduplicating by file name.
BY_PARTNER_NAME = ("partner_name", "partner_id")
BY_ARRIVAL = ("landed_at", "file_path")

FILE_COLUMNS = (
    "file_path",
    "folder",
    "file_name",
    "partner_id",
    "partner_name",
    "landed_at",
    "n_bytes",
    "encoding",
)


def partner_blocks(blocks: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the blocks of files in configured folders, with their partner config and ``layout_problem``.

    ``layout_problem`` is the first failed check on size, extension, readability or header, or null if all pass.
    """
    rules = (
        Rule(EMPTY, "n_bytes > 0"),
        Rule(NOT_CSV, col("file_name").endswith(CSV_SUFFIX)),
        Rule(UNREADABLE, "is_readable"),
        Rule(OFF_TEMPLATE, normalize_header("header") == col("template")),
    )
    return with_partner_config(blocks, folders).withColumn(
        "layout_problem", first_violation(rules)
    )


def extract_template_lines(
    blocks: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Extract records from files that match their template and map them to the canonical columns.

    ``recorded_number`` comes from the partner's own purchase order column. Every file yields at least one row, so one
    pass produces both validation results and orders. ``is_line`` is false for placeholder rows and blank records.
    """
    blocks_with_po_index = blocks.withColumn(
        "po_index", expr("int(array_position(template, po_header)) - 1")
    )
    lines = explode_canonical_lines(
        blocks_with_po_index, col("layout_problem").isNull(), null_markers
    )
    recorded_number = "get(cells, po_index) AS recorded_number"
    return lines.selectExpr(
        *FILE_COLUMNS,
        "layout_problem",
        "row_no",
        "is_line",
        *CANONICAL_COLUMNS,
        recorded_number,
    )


def first_empty_column() -> Column:
    """Build an aggregate over canonical lines that returns the rejection reason for the first empty required column."""
    cases = (
        f"WHEN count_if({name} != '') = 0 THEN '{EMPTY_COLUMN.format(name)}'"
        for name in REQUIRED_COLUMNS
    )
    return expr(f"CASE {' '.join(cases)} END")


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_template_lines` output into ``n_lines``, ``n_recorded`` and errors for each file."""
    aggregations = [
        expr("count_if(is_line) AS n_lines"),
        expr("count(recorded_number) AS n_recorded"),
        first_empty_column().alias("content_problem"),
    ]
    if "reason" in lines.columns:
        aggregations.append(
            expr("count_if(is_line AND reason IS NOT NULL) AS n_rejected")
        )
    return lines.groupBy(*FILE_COLUMNS, "layout_problem").agg(*aggregations)


def file_verdicts(
    file_stats: DataFrame,
    ledger: DataFrame,
    rules: Sequence[Rule] = (),
    order_by: Sequence[str] = BY_PARTNER_NAME,
) -> DataFrame:
    """Add ``reason`` and ``is_valid`` to the output of :func:`compute_file_stats`.

    A file is a duplicate if its name is in the ledger or matches a valid file that sorts earlier by ``order_by``.
    Custom ``rules`` are applied last and never affect other files. They can reference the file columns, ``n_lines``
    and, if the lines were validated, ``n_rejected``.
    """
    # File names are unique within a folder, so each window partition has at most one row per partner.
    window = (
        Window.partitionBy("file_name")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prior_valid = (
        count_if(expr("layout_problem IS NULL AND content_problem IS NULL")).over(
            window
        )
        > 0
    )
    duplicate_reason = when(col("is_recorded") | has_prior_valid, DUPLICATE)
    return (
        mark_matches(file_stats, ledger, "file_name", "is_recorded")
        .withColumn(
            "reason",
            coalesce(
                "layout_problem",
                duplicate_reason,
                "content_problem",
                first_violation(rules),
            ),
        )
        .withColumn("is_valid", col("reason").isNull())
        .drop("layout_problem", "content_problem", "is_recorded")
    )
