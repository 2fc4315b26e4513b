"""Exact edit-distance self-join that avoids all-pairs comparison within large groups.

If a text is split into ``k + 1`` segments, any text within ``k`` edits contains one of them unchanged, at nearly the
same offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts that share a segment form a bucket. If a bucket is
still large, e.g. when thousands of recipients share one address, the common part of its texts is removed and the
remainders are split again, until every bucket is small on one side.

Each bucket has an *indexed* side, whose remainders all have length ``width``, and a *probing* side, whose
remainders are up to ``k`` characters shorter.

Splitting explodes each text into many entries, most of which match nothing. The first split therefore runs after the
shuffle, within the partition that holds the text's group. Only hot groups and buckets that remain large are shuffled
as exploded entries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, least, when

from quayside.scaling.groups import HOT_GROUP_ROWS, with_group_aggregates
from quayside.scaling.joins import tiled_join
from quayside.scaling.scratch import materialize, materialize_as_parquet
from quayside.scaling.sizing import broadcast_if_small, get_task_count

SMALL_SIDE_THRESHOLD = 32
# Sized so that a task can sort its entries in memory without spilling.
_TEXTS_PER_TASK = 50_000
_ENTRY_COLUMNS = ("member", "is_indexed", "rest", "width", "bucket")
_BUCKET_STATS = {
    "n_indexed": "count_if(is_indexed)",
    "n_probing": "count_if(NOT is_indexed)",
    "least_id": "min(member.id)",
    "greatest_id": "max(member.id)",
}
_CAN_PAIR = "least_id < greatest_id AND n_indexed > 0 AND n_probing > 0"


def find_similar_pairs(
    texts: DataFrame,
    group_col: str,
    max_edits: int,
    max_small_side: int = SMALL_SIDE_THRESHOLD,
) -> DataFrame:
    """Find all pairs of (id, text) rows in the same group that are within ``max_edits`` of each other.

    Returns left_id, right_id, the ``group_col`` column and distance.
    """
    texts = materialize_as_parquet(
        texts.selectExpr("id", "text", f"{group_col} AS group").filter(
            "group IS NOT NULL"
        ),
        "texts",
    )
    hot_groups = (
        texts.groupBy("group")
        .count()
        .filter(col("count") > HOT_GROUP_ROWS)
        .select("group")
    )
    hot_groups = broadcast_if_small(materialize(hot_groups))
    n_partitions = max(
        get_task_count(texts.sparkSession), texts.count() // _TEXTS_PER_TASK
    )
    partitioned = texts.join(hot_groups, "group", "left_anti").repartition(
        n_partitions, "group"
    )
    first_split = materialize_as_parquet(
        _split_within_partitions(partitioned, max_edits, max_small_side), "first-cut"
    )

    entries = _build_entries(texts.join(hot_groups, "group", "left_semi"), max_edits)
    entries = entries.unionByName(
        first_split.filter("b IS NULL").select(*_ENTRY_COLUMNS)
    )
    matches = first_split.filter("b IS NOT NULL").selectExpr("member AS a", "b")
    pairs = matches.union(
        _compare_candidates(
            _split_large_buckets(entries, max_edits, max_small_side), max_edits
        )
    ).selectExpr(
        "least(a.id, b.id) AS left_id",
        "greatest(a.id, b.id) AS right_id",
        "a.group",
        f"levenshtein(a.text, b.text, {max_edits}) AS distance",
    )
    return pairs.distinct().withColumnRenamed("group", group_col)


def _build_entries(texts: DataFrame, max_edits: int, *extra_cols: str) -> DataFrame:
    """Explode each text into an indexed entry for its own length and a probing entry for each candidate length."""
    return texts.selectExpr(
        "*", f"explode(sequence(-1, {max_edits})) AS shortfall"
    ).selectExpr(
        "struct(id, text, group) AS member",
        "shortfall < 0 AS is_indexed",
        "text AS rest",
        "length(text) + greatest(shortfall, 0) AS width",
        "xxhash64(group, width) AS bucket",
        *extra_cols,
    )


def _split_within_partitions(
    texts: DataFrame, max_edits: int, max_small_side: int
) -> DataFrame:
    """Split texts once and find matches in the small buckets, without a shuffle. Expects input partitioned by group.

    Returns the matched entries, with their match in ``b``, and the entries of large buckets, with a null ``b``.
    """
    window = Window.partitionBy("bucket", "group")
    stats = {
        name: expr(agg_expr).over(window) for name, agg_expr in _BUCKET_STATS.items()
    }
    bucketed = (
        _bucket_by_segment(_build_entries(texts, max_edits, "group"), max_edits)
        .withColumns(stats)
        .filter(_CAN_PAIR)
    )
    is_small = least("n_indexed", "n_probing") <= max_small_side
    indexed = collect_list(when(is_small & col("is_indexed"), col("member"))).over(
        window
    )
    candidates = bucketed.withColumn("indexed", indexed).selectExpr(
        "*", "explode_outer(IF(is_indexed, NULL, indexed)) AS b"
    )
    remaining = candidates.filter(~is_small | _is_match("member", "b", max_edits))
    # Read the text from the member struct to avoid carrying a second copy through the sort.
    return _remove_segment(remaining.withColumn("rest", col("member.text"))).select(
        *_ENTRY_COLUMNS, "b"
    )


def _split_large_buckets(
    entries: DataFrame, max_edits: int, max_small_side: int
) -> DataFrame:
    """Split buckets across partitions until each is small on one side or its remainders are too short to split."""
    final_buckets = []
    while True:
        pairable = _filter_pairable_buckets(materialize_as_parquet(entries, "buckets"))
        is_final = expr(
            f"least(n_indexed, n_probing) <= {max_small_side} OR width <= {max_edits}"
        )
        final_buckets.append(pairable.filter(is_final))
        large_buckets = pairable.filter(~is_final)
        if not large_buckets.count():
            return reduce(DataFrame.union, final_buckets)
        entries = _remove_segment(
            _bucket_by_segment(_strip_common_affixes(large_buckets), max_edits)
        ).select(*_ENTRY_COLUMNS)


def _filter_pairable_buckets(entries: DataFrame) -> DataFrame:
    """Keep only the entries of buckets that can produce a pair."""
    stats = (f"{agg_expr} AS {name}" for name, agg_expr in _BUCKET_STATS.items())
    pairable = with_group_aggregates(entries, ["bucket"], *stats, having=_CAN_PAIR)
    return materialize(pairable.select(*_ENTRY_COLUMNS, "n_indexed", "n_probing"))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix. Edit distances within the bucket are unaffected."""

    def prefix_length_sql(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (a, b) -> a <=> b)"
        return f"int(array_position(array_append({char_matches}, false), false)) - 1"

    affix_lengths = (
        f"{prefix_length_sql('rest')} AS prefix",
        f"{prefix_length_sql('reverse(rest)')} AS suffix",
    )
    with_lengths = with_group_aggregates(
        entries, ["bucket"], *affix_lengths, "min(length(rest)) AS shortest"
    )
    return with_lengths.selectExpr(
        "*", "least(prefix + suffix, shortest) AS n_shared"
    ).selectExpr(
        "member",
        "is_indexed",
        "bucket",
        "substr(rest, prefix + 1, length(rest) - n_shared) AS rest",
        "width - n_shared AS width",
    )


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment and, for probing entries, per possible segment offset.

    A remainder that is too short to split has a single empty segment, so its bucket stays intact.
    """
    n_segments = max_edits + 1
    # At least one unchanged segment has no more edits than segments on either side of it, which bounds the shift.
    segment_shifts = ", ".join(
        f"({segment}, {shift})"
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
    )
    return (
        entries.withColumn("shortfall", expr("width - length(rest)"))
        .selectExpr("*", f"inline(array({segment_shifts})) AS (part, shift)")
        .filter(
            f"IF(is_indexed, shift = 0, abs(shortfall + shift) <= {max_edits} - part)"
        )
        .filter(f"part = 0 OR width > {max_edits}")
        .selectExpr(
            "*",
            f"int(width * part DIV {n_segments}) + shift AS start",
            f"int(width * (part + 1) DIV {n_segments} - width * part DIV {n_segments}) AS span",
        )
        .filter("start >= 0 AND start + span <= width - shortfall")
        .withColumn(
            "bucket", expr("xxhash64(bucket, part, substr(rest, start + 1, span))")
        )
    )


def _remove_segment(entries: DataFrame) -> DataFrame:
    """Remove the segment that :func:`_bucket_by_segment` used to bucket each entry."""
    remainder = expr("concat(left(rest, start), substr(rest, start + span + 1))")
    return entries.withColumns({"rest": remainder, "width": expr("width - span")})


def _compare_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    probing = entries.filter("NOT is_indexed").selectExpr(
        "bucket", "n_indexed", "member AS a"
    )
    indexed = entries.filter("is_indexed").selectExpr(
        "bucket", "n_indexed", "member AS b"
    )
    candidates = tiled_join(
        probing, indexed, key="bucket", size="n_indexed", member="b.id"
    )
    return candidates.filter(_is_match("a", "b", max_edits)).select("a", "b")


def _is_match(a: str, b: str, max_edits: int) -> Column:
    """Build the match condition for the probing member ``a`` and the indexed member ``b``."""
    is_ordered = f"length({a}.text) < length({b}.text) OR {a}.id < {b}.id"
    return expr(
        f"{a}.group = {b}.group AND ({is_ordered}) AND levenshtein({a}.text, {b}.text, {max_edits}) >= 0"
    )
