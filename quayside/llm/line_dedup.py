"""Remove boilerplate lines that repeat across a site's pages, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.frames import document_key, join_documents, let
from quayside.scaling.joins import skew_safe_join
from quayside.scaling.scratch import materialize, materialize_as_parquet

MAX_RATIO = 0.02
MIN_PAGES = 5
_PADDING = " \t\r"

# DuckDB reference query, equivalent to remove_boilerplate on ``documents`` with the default settings.
TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, digest, place, line, nullif(trim(line, ' ' || chr(9) || chr(13)), '') AS bare
    FROM (
        SELECT doc_id, source, digest, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, md5(text) AS digest, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT l.*, bare IS NOT NULL AND (n_texts > 1 OR n_pages >= {MIN_PAGES})
                AND n_pages / n_all > {MAX_RATIO}::DOUBLE AS is_dropped
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER same AS n_pages, count(DISTINCT digest) OVER same AS n_texts
        FROM lines WINDOW same AS (PARTITION BY source, bare)
    ) l
    JOIN (SELECT source, count(*) AS n_all FROM documents GROUP BY source) h ON l.source IS NOT DISTINCT FROM h.source
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (is_dropped) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, r.text, coalesce(n_dropped, 0) AS n_dropped FROM documents LEFT JOIN rebuilt r USING (doc_id)
"""


def remove_boilerplate(
    docs: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = None,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages, preserving all rows and columns.

    A line must also appear in two distinct texts or on ``min_pages`` pages; otherwise small hosts would lose all their
    content. Lines are split on line feeds and compared by a 64-bit hash after trimming whitespace. The remaining lines
    keep their bytes and order. If given, ``count_col`` is added or replaced with the number of lines dropped.

    Every row counts as a page, including duplicates and rows with a null id. A line repeated within a page counts once.
    Blank lines and lines at exactly ``max_ratio`` are kept. Null hosts are grouped as one host. Null text stays null,
    a page containing only boilerplate becomes an empty string, and empty input produces empty output.

    If a text is duplicated often enough, all its lines count as boilerplate and it is lost. With ``copies_count_once``,
    a host's rows with identical text count as one page in both the line counts and the host total, leaving them for a
    later deduplication step.
    """
    key = document_key(id_col, host_col, text_col)
    hashes = transform(split(text_col, "\n"), _hash_line).alias("lines")
    pages = materialize_as_parquet(
        docs.select(key, xxhash64(host_col).alias("host"), hashes), "page-lines"
    )

    lines = pages.select("key", "host", posexplode("lines").alias("place", "line"))
    pages_to_count = pages.select("key.digest", "host", "lines")
    if copies_count_once:
        pages_to_count = materialize_as_parquet(
            pages_to_count.distinct(), "distinct-pages"
        )
    boilerplate = materialize(_find_boilerplate(pages_to_count, max_ratio, min_pages))
    lines_to_drop = skew_safe_join(
        lines.dropna(subset="line"), boilerplate, ["host", "line"], "key", "left_semi"
    )
    drop_positions = materialize(
        lines_to_drop.groupBy("key").agg(sort_array(collect_set("place")).alias("gaps"))
    )

    text = col("row")[text_col]
    has_boilerplate = col("gaps").isNotNull()
    row = col("row").withField(
        text_col,
        when(has_boilerplate, _remove_lines(text, col("gaps"))).otherwise(text),
    )
    if count_col:
        row = row.withField(
            count_col, when(has_boilerplate, size("gaps")).otherwise(0).cast("long")
        )
    return (
        join_documents(docs, key, drop_positions, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(_PADDING))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return the (host, line) hashes to drop. Both counts use map-side aggregation to avoid skew from large hosts."""
    page_lines = pages.select(
        "host", "digest", explode(array_distinct("lines")).alias("line")
    ).dropna()
    texts_differ = (F.min("digest") != F.max("digest")).alias("texts_differ")
    counts = page_lines.groupBy("host", "line").agg(
        count("*").alias("count"), texts_differ
    )
    repeated = materialize(
        counts.filter(col("texts_differ") | (col("count") >= min_pages)).drop(
            "texts_differ"
        )
    )
    host_totals = (
        pages.groupBy("host")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min(min_pages, 2))
    )
    line_stats = skew_safe_join(repeated, materialize(host_totals), ["host"], "line")
    return line_stats.filter(col("count") / col("total") > max_ratio).select(
        "host", "line"
    )


def _remove_lines(text: Column, drop_positions: Column) -> Column:
    """Remove the lines at ``drop_positions``, which must be in ascending order, and rejoin the rest."""

    def slice_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(drop_positions, -1)
        upper_bounds = array_append(drop_positions, size(lines))
        return zip_with(
            lower_bounds,
            upper_bounds,
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )

    return array_join(flatten(let(split(text, "\n"), slice_remaining_lines)), "\n")
