"""Read CSV files of any layout and encoding in a single scan, with every cell as a string.

The result is a DataFrame of *blocks*. Besides ``file_path``, ``landed_at`` and ``n_bytes``, each block has:

* ``encoding``, ``header`` and ``is_readable``: file-level metadata;
* ``block_no``: the block number. Every file has a block 0, even if it is unreadable;
* ``rows`` and ``first_row_no``: the data records as arrays of cells, and the row number of the first record.

A file is unreadable if it isn't named ``*.csv``, has no records, has an unclosed quote, or has a value beyond the
last header column. An unsplit file is a single block and is read without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    lag,
    last,
    length,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from quayside.functions import csv_text
from quayside.scaling.scratch import materialize, materialize_as_parquet
from quayside.scaling.sizing import broadcast_if_small, get_task_count
from quayside.sources.landing import CSV_SUFFIX

_FILE_COLUMNS = ("file_path", "landed_at", "n_bytes", "encoding")


def read_blocks(uploads: DataFrame) -> DataFrame:
    """Parse uploads into blocks. Eagerly checks for split files, which :func:`materialize_from_blocks` avoids."""
    blocks = _read_whole_files(uploads.filter("NOT is_split"))
    chunks = uploads.filter("is_split")
    return blocks.unionByName(_read_split_files(chunks)) if chunks.count() else blocks


def materialize_from_blocks(
    uploads: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the blocks of all uploads and materialize the result, reading unsplit files only once.

    ``transform`` must process each file independently and return a row with its ``encoding``. The first pass leaves
    split files unparsed, with a null encoding. A second pass reads them only if the result contains such a row.
    """
    first_pass = materialize_as_parquet(
        transform(_read_whole_files(uploads.filter("piece_no = 0"))), "files"
    )
    if first_pass.filter("encoding IS NULL").isEmpty():
        return first_pass
    second_pass = materialize_as_parquet(
        transform(_read_split_files(uploads.filter("is_split"))), "large-files"
    )
    return first_pass.filter("encoding IS NOT NULL").unionByName(second_pass)


def explode_records(blocks: DataFrame, condition: Column) -> DataFrame:
    """Explode the blocks matching ``condition`` into one row per data record, with ``row_no`` and ``cells``.

    Non-matching and empty blocks produce a single row with both columns null, so that no file is dropped.
    """
    records = blocks.select(
        "*", posexplode_outer(when(condition, col("rows"))).alias("_offset", "cells")
    )
    return records.withColumn("row_no", expr("first_row_no + _offset")).drop(
        "rows", "first_row_no", "_offset"
    )


def explode_cells(
    blocks: DataFrame, null_markers: Sequence[str] = csv_text.NULL_MARKERS
) -> DataFrame:
    """Explode readable files into one row per record and 1-based header position, with ``header`` and ``value``."""
    records = explode_records(blocks, col("is_readable")).filter("row_no IS NOT NULL")
    cells = records.select("*", posexplode("header").alias("_index", "_name"))
    return cells.select(
        "file_path",
        "row_no",
        (col("_index") + 1).alias("position"),
        "encoding",
        col("_name").alias("header"),
        csv_text.nullify_missing(get("cells", "_index"), null_markers).alias("value"),
    )


def _decode_content() -> Column:
    text = csv_text.decode(col("content"), col("encoding"), col("piece_no") == 0)
    return when(col("file_path").endswith(CSV_SUFFIX), text).otherwise("")


def _read_whole_files(files: DataFrame) -> DataFrame:
    is_whole = ~col("is_split")
    decoded = files.withColumn(
        "encoding",
        when(is_whole, csv_text.encoding_name(csv_text.is_utf8(col("content")))),
    )
    raw_records = decoded.select(
        *_FILE_COLUMNS,
        csv_text.split_records(when(is_whole, _decode_content()).otherwise("")).alias(
            "records"
        ),
    )
    record_cells = when(
        ~csv_text.has_unclosed_quote(col("records")),
        F.transform("records", csv_text.split_cells),
    )
    # The generator blocks predicate pushdown, which would parse the text again for each filter.
    parsed = raw_records.select(
        *_FILE_COLUMNS, explode(array(record_cells)).alias("records")
    )
    return parsed.selectExpr("*", "get(records, 0) AS header").selectExpr(
        *_FILE_COLUMNS,
        "header",
        """header IS NOT NULL AND forall(records, cells ->
               size(cells) <= size(header) OR array_max(slice(cells, size(header) + 1, size(cells))) = ''
           ) AS is_readable""",
        "0 AS block_no",
        "1L AS first_row_no",
        "slice(records, 2, array_size(records)) AS rows",
    )


def _read_split_files(chunks: DataFrame) -> DataFrame:
    """Parse large files in parallel. Only a small summary of each chunk is ever grouped by file."""
    num_partitions = get_task_count(chunks.sparkSession)
    chunks = materialize(chunks.repartition(num_partitions, "file_path", "piece_no"))
    files = chunks.groupBy("file_path", "landed_at", "n_bytes").agg(
        csv_text.encoding_name(bool_and(csv_text.is_utf8(col("content")))).alias(
            "encoding"
        )
    )
    files = broadcast_if_small(materialize(files))
    text_chunks = chunks.join(files, "file_path").select(
        "file_path", "piece_no", _decode_content().alias("text")
    )

    raw_records = _align_to_records(text_chunks, num_partitions).withColumn(
        "records", csv_text.split_records(col("text"))
    )
    blocks = materialize(
        raw_records.withColumn(
            "records", F.transform("records", csv_text.split_cells)
        ).drop("text")
    )

    window_prefix = (
        "PARTITION BY file_path ORDER BY block_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    block_metadata = blocks.selectExpr(
        "file_path",
        "block_no",
        "size(records) AS n_records",
        "get(records, 0) AS first_record",
        "array_max(transform(records, cells -> array_max(transform(cells, (c, i) -> IF(c = '', 0, i + 1))))) AS width",
    ).selectExpr(
        "file_path",
        "block_no",
        f"coalesce(sum(n_records) OVER ({window_prefix} 1 PRECEDING), 0) AS n_before",
        f"first(first_record, true) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS header",
        f"max(width) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS width",
    )
    return (
        blocks.join(
            broadcast_if_small(materialize(block_metadata)), ["file_path", "block_no"]
        )
        .join(files, "file_path")
        .selectExpr(
            *_FILE_COLUMNS,
            "header",
            "header IS NOT NULL AND width <= size(header) AS is_readable",
            "block_no",
            "greatest(n_before, 1) AS first_row_no",
            "slice(records, IF(n_before = 0, 2, 1), size(records)) AS rows",
        )
    )


def _align_to_records(text_chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Regroup chunks into (file_path, block_no, text) rows aligned to record boundaries.

    If a chunk starts inside a multiline quoted field, its text up to the end of that record moves to the block
    where the record started. If a file ends with an unclosed quote, all its text is discarded, making it unreadable.
    """
    boundaries = broadcast_if_small(materialize(_find_record_boundaries(text_chunks)))
    fragments = text_chunks.join(boundaries, ["file_path", "piece_no"]).selectExpr(
        "file_path",
        "piece_no",
        "is_closed",
        "stack(2, open_block_no, left(text, n_moved), piece_no, substr(text, n_moved + 1)) AS (block_no, fragment)",
    )
    return (
        fragments.selectExpr(
            "file_path",
            "block_no",
            "piece_no",
            "IF(is_closed, fragment, '') AS fragment",
        )
        .repartition(num_partitions, "file_path", "block_no")
        .groupBy("file_path", "block_no")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(piece_no, fragment))).fragment, '') AS text"
            )
        )
    )


def _find_record_boundaries(text_chunks: DataFrame) -> DataFrame:
    """For each chunk, find how many leading characters continue an earlier record and the block where it started.

    Each chunk is parsed speculatively from both start states: outside and inside quotes. A chunk either ends in the
    same state in both cases, preserves its start state, or inverts it. Its actual end state is therefore that of
    the latest chunk of the first kind, inverted once for each inverting chunk since.
    """
    quote_prefixed_text = concat(lit('"'), "text")
    quote_states = text_chunks.select(
        "file_path",
        "piece_no",
        length("text").alias("n_characters"),
        csv_text.has_unclosed_quote(csv_text.split_records(col("text"))).alias("opens"),
        csv_text.has_unclosed_quote(csv_text.split_records(quote_prefixed_text)).alias(
            "stays_open"
        ),
        (length(csv_text.first_record(quote_prefixed_text)) - 1).alias(
            "n_to_record_end"
        ),
    )
    file_window = Window.partitionBy("file_path").orderBy("piece_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_parity = last(
        expr("IF(opens = stays_open, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(file_window)
    record_start_chunk = expr(
        "IF(NOT starts_open OR n_to_record_end >= 0, piece_no, NULL)"
    )
    return (
        quote_states.withColumn(
            "flips", count_if(expr("opens AND NOT stays_open")).over(file_window)
        )
        .withColumn("ends_open", (zeroifnull(base_parity) + col("flips")) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", default=False).over(file_window))
        .select(
            "file_path",
            "piece_no",
            expr(
                "IF(starts_open, IF(n_to_record_end < 0, n_characters, n_to_record_end), 0) AS n_moved"
            ),
            zeroifnull(F.max(record_start_chunk).over(preceding_window)).alias(
                "open_block_no"
            ),
            (~last("ends_open").over(unbounded_window)).alias("is_closed"),
        )
    )
