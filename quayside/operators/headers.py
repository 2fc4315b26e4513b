"""Map partner-specific headers to the canonical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, transform

from quayside.functions.csv_text import NULL_MARKERS, nullify_missing
from quayside.functions.text import without_spaces
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import CANONICAL_COLUMNS
from quayside.sources.csv_files import explode_records


def normalize_header(header: Column | str) -> Column:
    """Remove spaces from header names for comparison."""
    return transform(header, without_spaces)


def header_variants(format_details: DataFrame) -> DataFrame:
    """Return each header ``name`` across all formats with ``ranks``, its priority as an alias of each canonical column.

    Lower ranks take precedence. Null means that the name is not an alias of that column.
    """
    ranks = ", ".join(
        f"min(IF(normalized_name = '{column}', id, NULL))"
        for column in CANONICAL_COLUMNS
    )
    return format_details.groupBy(without_spaces("header_name").alias("name")).agg(
        expr(f"array({ranks}) AS ranks")
    )


def build_header_mappings(
    header_names: DataFrame, key: str, variants: DataFrame
) -> DataFrame:
    """Aggregate each header's normalized (``key``, place, name) rows into ``header`` and ``positions``.

    ``positions`` holds the index of each canonical column, or null if it is absent. The best-ranked alias present is
    used, falling back to the canonical name. Duplicate names resolve to the leftmost occurrence.
    """
    cells = expr("sort_array(collect_list(struct(place, name, ranks))) AS cells")
    positions = f"""transform(array{CANONICAL_COLUMNS}, (canonical, n) -> coalesce(
        array_min(transform(cells, (cell, index) -> nvl2(cell.ranks[n], struct(cell.ranks[n], index), NULL))).index,
        nullif(int(array_position(cells.name, canonical)), 0) - 1))"""
    headers = header_names.join(variants, "name", "left").groupBy(key).agg(cells)
    return headers.selectExpr(key, "cells.name AS header", f"{positions} AS positions")


def explode_canonical_lines(
    blocks: DataFrame, condition: Column, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Apply :func:`explode_records` to blocks with ``positions`` and add the canonical columns, defaulting to ''.

    Null markers in ``cells`` are replaced with null, and ``is_line`` is true if any cell is non-null.
    """
    # Higher-order functions break whole-stage codegen, so apply them per block and keep them out of the per-line steps.
    rows = transform(
        "rows",
        lambda cells: transform(
            cells, lambda cell: nullify_missing(cell, null_markers)
        ),
    )
    return explode_records(blocks.withColumn("rows", rows), condition).selectExpr(
        "*",
        "array_max(cells) IS NOT NULL AS is_line",
        *(
            f"coalesce(get(cells, positions[{index}]), '') AS {name}"
            for index, name in enumerate(CANONICAL_COLUMNS)
        ),
    )


def standardize_columns(
    blocks: DataFrame, variants: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Map the lines of all readable files to the canonical schema, using each file's actual header.

    ``blocks`` must include ``partner_id``. The mapping is computed once per distinct header, not per file or line.
    """
    data_blocks = blocks.filter("is_readable AND size(rows) > 0").withColumn(
        "header", normalize_header("header")
    )
    data_blocks = materialize(
        data_blocks.selectExpr(
            "file_path",
            "partner_id",
            "header",
            "first_row_no",
            "rows",
            "sha2(to_json(header), 256) AS layout",
        )
    )
    names = (
        data_blocks.select("layout", "header")
        .distinct()
        .selectExpr("layout", "posexplode(header) AS (place, name)")
    )
    mappings = broadcast_if_small(
        materialize(build_header_mappings(names, "layout", variants).drop("header"))
    )
    lines = explode_canonical_lines(
        data_blocks.join(mappings, "layout"), lit(True), null_markers
    ).filter("is_line")
    return lines.selectExpr("file_path", "row_no", "partner_id", *CANONICAL_COLUMNS)
