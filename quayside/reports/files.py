"""Reports on partner files: profiles, validation results and data recoverable from rejected files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, substring_index

from quayside.config import Config
from quayside.operators.headers import normalize_header, standardize_columns
from quayside.operators.lines import filter_accepted, validate_lines
from quayside.operators.partners import is_in_orders_folder
from quayside.operators.validation import DUPLICATE, OFF_TEMPLATE, first_empty_column
from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.joins import mark_matches, semi_join
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER
from quayside.sources.csv_files import read_blocks
from quayside.sources.landing import CSV_SUFFIX, read_uploads_from_table


def profile_files(blocks: DataFrame) -> DataFrame:
    """Return each CSV file's encoding and readability, with column and data record counts for readable files."""
    by_file = blocks.filter(col("file_path").endswith(CSV_SUFFIX)).groupBy(
        "file_path", "encoding", "is_readable"
    )
    return by_file.agg(
        expr("max(size(header)) FILTER (WHERE is_readable) AS n_columns"),
        expr("sum(size(rows)) FILTER (WHERE is_readable) AS n_records"),
    )


def summarize_file_validation(files: DataFrame) -> DataFrame:
    """Return the file count, total size and file name range per partner and validation result."""
    return files.groupBy(
        "partner_id", expr("coalesce(reason, 'Valid') AS verdict"), "partner_name"
    ).agg(
        count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def find_header_mismatches(blocks: DataFrame) -> DataFrame:
    """Return each position where a rejected header differs from the template, with that column's template position."""
    rejected = blocks.filter(
        (col("layout_problem") == OFF_TEMPLATE) & (col("block_no") == 0)
    )
    column_pairs = rejected.withColumn("header", normalize_header("header")).selectExpr(
        "file_path",
        "partner_id",
        "template",
        "posexplode(arrays_zip(template, header)) AS (index, names)",
    )
    return column_pairs.filter(
        "names.template IS DISTINCT FROM names.header"
    ).selectExpr(
        "file_path",
        "index + 1 AS position",
        "partner_id",
        "names.template AS expected",
        "names.header AS found",
        "int(nullif(array_position(template, names.header), 0)) AS template_position",
    )


def recover_rejected_files(
    blocks: DataFrame, config: Config
) -> tuple[DataFrame, DataFrame]:
    """Reparse files rejected for a template mismatch, mapping columns by header name instead of position.

    Returns one summary row per file, and the lines that would be accepted. A file is usable if every required
    column has at least one value.
    """
    rejected = blocks.filter(col("layout_problem") == OFF_TEMPLATE)
    rejected = materialize(
        rejected.select(
            "file_path", "partner_id", "header", "is_readable", "first_row_no", "rows"
        )
    )
    lines = validate_lines(
        standardize_columns(rejected, config.header_variants), config.gazetteer
    )
    counts = materialize(
        lines.groupBy("file_path").agg(
            count("*").alias("n_lines"),
            first_empty_column().isNull().alias("is_usable"),
            expr("count_if(reason IS NULL) AS n_accepted"),
        )
    )
    files = (
        rejected.select("file_path", "partner_id")
        .distinct()
        .join(counts, "file_path", "left")
    )
    summary = files.selectExpr(
        "file_path",
        "partner_id",
        "coalesce(n_lines, 0) AS n_lines",
        "coalesce(is_usable, false) AS is_usable",
        "IF(is_usable, n_accepted, 0) AS n_recovered",
    )
    return summary, filter_accepted(lines).join(
        counts.filter("is_usable"), "file_path", "left_semi"
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find non-empty files with the same content as an earlier upload. Only SHA-256 digests are shuffled."""
    digests = files.selectExpr(
        "file_path",
        "landed_at",
        "bigint(length(file_bytes)) AS n_bytes",
        "unhex(sha2(file_bytes, 256)) AS digest",
    )
    digests = materialize(digests.filter("n_bytes > 0"))
    original_expr = "min_by(file_path, (landed_at, file_path)) AS original_path"
    duplicates = with_group_aggregates(
        digests, ["digest"], original_expr, having="n_rows > 1"
    ).filter("file_path != original_path")
    return duplicates.selectExpr(
        "file_path", "original_path", "n_rows AS n_copies", "n_bytes"
    )


def find_reused_names_with_new_orders(
    lines: DataFrame, files: DataFrame, file_items: DataFrame
) -> DataFrame:
    """Find files rejected as duplicates that contain order numbers absent from all recorded and valid files."""
    is_valid_or_duplicate = col("is_valid") | (col("reason") == DUPLICATE)
    file_statuses = materialize(
        files.filter(is_valid_or_duplicate).select("file_path", "is_valid")
    )
    order_numbers = lines.filter(f"{ORDER_NUMBER} != ''").select(
        "file_path", "partner_id", ORDER_NUMBER
    )
    order_numbers = order_numbers.join(broadcast_if_small(file_statuses), "file_path")
    rejected = materialize(order_numbers.filter("NOT is_valid").distinct())
    received = file_items.select(ORDER_NUMBER).union(
        order_numbers.filter("is_valid").select(ORDER_NUMBER)
    )
    seen = semi_join(received, rejected.select(ORDER_NUMBER))
    return (
        rejected.join(
            seen.selectExpr(ORDER_NUMBER, "true AS is_seen").distinct(),
            ORDER_NUMBER,
            "left",
        )
        .groupBy("file_path", "partner_id")
        .agg(count("*").alias("n_numbers"), expr("count_if(is_seen IS NULL) AS n_new"))
        .filter("n_new > 0")
    )


def stranded_files(
    files: DataFrame, config: Config, seen_order_numbers: DataFrame
) -> DataFrame:
    """Find files outside all configured orders folders, and count their lines, order numbers and unseen order numbers.

    The ``cause`` is 'misplaced' in a configured partner's folder, 'not_configured' in the folder of a partner whose
    configuration is incomplete, and 'unknown_folder' otherwise.
    """
    owners = config.derive(
        lambda partners: partners.groupBy("folder").agg(F.min("id").alias("owner_id")),
        "partners",
    )
    cause_expr = "nvl2(partner_id, 'misplaced', nvl2(owner_id, 'not_configured', 'unknown_folder')) AS cause"
    unmatched_files = materialize(
        files.withColumn("folder", substring_index("file_path", "/", 1))
        .join(config.folders.select("folder", "partner_id"), "folder", "left")
        .filter(col("partner_id").isNull() | ~is_in_orders_folder())
        .join(owners, "folder", "left")
        .selectExpr(
            "file_path",
            "landed_at",
            "file_bytes",
            cause_expr,
            "coalesce(partner_id, owner_id) AS partner_id",
        )
    )
    blocks = read_blocks(read_uploads_from_table(unmatched_files)).withColumn(
        "partner_id", lit(None).cast("bigint")
    )
    lines_per_order = (
        standardize_columns(blocks, config.header_variants)
        .groupBy("file_path", ORDER_NUMBER)
        .count()
    )
    counts = (
        mark_matches(lines_per_order, seen_order_numbers, ORDER_NUMBER, "is_seen")
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("n_lines"),
            expr(f"count_if({ORDER_NUMBER} != '') AS n_numbers"),
            expr(f"count_if({ORDER_NUMBER} != '' AND NOT is_seen) AS n_unseen"),
        )
    )
    file_causes = unmatched_files.select("file_path", "cause", "partner_id")
    return file_causes.join(counts, "file_path", "left").fillna(0, counts.columns)
