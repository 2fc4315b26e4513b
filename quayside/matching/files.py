"""Detect recorded files with overlapping purchase order numbers, such as resends and rolling exports."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from quayside.functions.sets import set_fingerprint
from quayside.scaling.components import connected_components, build_shared_key_edges
from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.joins import tiled_join
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small
from quayside.schemas import ORDER_NUMBER


def group_resent_files(ledger: DataFrame, file_items: DataFrame) -> DataFrame:
    """Assign each ledger row to a group of the same partner's files, linked transitively by shared order numbers."""
    key = ["partner_id", ORDER_NUMBER]
    file_numbers = materialize(
        _numbers_by_file(file_items).join(ledger.select("id", "partner_id"), "id")
    )
    components = connected_components(build_shared_key_edges(file_numbers, key))

    # All files containing a number are in one group, so counting it only in its first file gives a distinct count.
    first_seen_counts = (
        file_numbers.groupBy(*key).agg(F.min("id").alias("id")).groupBy("id").count()
    )
    files = ledger.join(components, "id", "left").join(first_seen_counts, "id", "left")
    files = materialize(
        files.selectExpr(
            "id", "coalesce(component, id) AS group_id", "coalesce(count, 0) AS n_first"
        )
    )
    grouped_files = with_group_aggregates(
        files, ["group_id"], "sum(n_first) AS n_numbers"
    )
    return grouped_files.selectExpr("id", "group_id", "n_rows AS n_files", "n_numbers")


def find_near_duplicate_files(
    file_items: DataFrame, min_similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of files whose sets of order numbers have a Jaccard similarity of at least ``min_similarity``.

    Files with fewer than two numbers are ignored. Files with identical sets are compared as one equivalence class.
    Two classes are compared only if they share one of their rarest numbers (prefix filtering), which has no false
    negatives and stops placeholder numbers from making every pair a candidate.
    """
    file_numbers = materialize(_numbers_by_file(file_items))
    files = materialize(
        file_numbers.groupBy("id")
        .agg(set_fingerprint(ORDER_NUMBER).alias("numbers"))
        .filter("numbers.size > 1")
    )
    files = with_group_aggregates(files, ["numbers"], "min(id) AS class")
    files = materialize(
        files.selectExpr("id", "class", "n_rows AS n_copies", "numbers.size")
    )
    classes = files.filter("id = class")

    exact_pairs = classes.filter("n_copies > 1").selectExpr(
        "class AS a", "class AS b", "size AS n_shared", "1D AS similarity"
    )
    distinct_sets = materialize(file_numbers.join(classes.select("id", "size"), "id"))
    class_pairs = _find_similar_sets(distinct_sets, min_similarity).union(exact_pairs)
    with_counts = class_pairs.join(classes.selectExpr("class AS b", "n_copies"), "b")
    left = with_counts.join(files.selectExpr("class AS a", "id AS file_a"), "a")
    right = files.selectExpr("class AS b", "n_copies", "id AS file_b")
    file_pairs = tiled_join(
        left, right, key="b", size="n_copies", member="file_b"
    ).filter("a != b OR file_a < file_b")
    return file_pairs.selectExpr(
        "least(file_a, file_b) AS left_id",
        "greatest(file_a, file_b) AS right_id",
        "n_shared",
        "similarity",
    )


def _numbers_by_file(file_items: DataFrame) -> DataFrame:
    return file_items.selectExpr(
        "purchase_order_file_id AS id", ORDER_NUMBER
    ).distinct()


def _shared_numbers(file_numbers: DataFrame) -> DataFrame:
    """Return the rows whose order number appears in multiple sets, with the set count as ``frequency``.

    Numbers that appear in exactly the same sets, such as a resent batch, are collapsed into one representative,
    with their count as ``weight``.
    """
    numbers = (
        file_numbers.groupBy(ORDER_NUMBER)
        .agg(set_fingerprint("id").alias("holders"))
        .filter("holders.size > 1")
    )
    batches = numbers.groupBy("holders").agg(
        F.min(ORDER_NUMBER).alias(ORDER_NUMBER), count("*").alias("weight")
    )
    representatives = materialize(
        batches.selectExpr(ORDER_NUMBER, "holders.size AS frequency", "weight")
    )
    return materialize(
        file_numbers.join(broadcast_if_small(representatives), ORDER_NUMBER)
    )


def _find_similar_sets(file_numbers: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets that meet the threshold. Takes (id, size, number) rows; returns (a, b, n_shared, similarity)."""

    def meets_threshold(n_shared: str, total_size: str) -> str:
        """Build a SQL predicate for whether ``n_shared`` is enough overlap for two sets whose sizes sum to ``total_size``."""
        return f"{n_shared} * {threshold.denominator} >= ({total_size} - {n_shared}) * {threshold.numerator}"

    # The overlap of two sets is bounded by each set's count of numbers at least as frequent as the rarest shared one.
    # Pre-aggregate by frequency so that the window runs over a file's distinct frequencies, not all of its numbers.
    shared = _shared_numbers(file_numbers)
    freq_weights = shared.groupBy("id", "frequency").agg(
        F.sum("weight").alias("weight")
    )
    overlap_bound = F.sum("weight").over(
        Window.partitionBy("id").orderBy(desc("frequency"))
    )
    with_bounds = shared.join(
        freq_weights.select("id", "frequency", overlap_bound.alias("bound")),
        ["id", "frequency"],
    )
    prefixes = materialize(with_bounds.filter(meets_threshold("bound", "size + bound")))

    # The smaller set of a pair must meet the threshold against a set of at least its own size.
    smaller = prefixes.filter(meets_threshold("bound", "2 * size")).selectExpr(
        ORDER_NUMBER, "frequency", "(size, id, bound) AS a"
    )
    larger = prefixes.selectExpr(ORDER_NUMBER, "frequency", "(size, id, bound) AS b")
    candidates = (
        tiled_join(smaller, larger, key=ORDER_NUMBER, size="frequency", member="b.id")
        .filter(
            f"a < b AND {meets_threshold('least(a.bound, b.bound)', 'a.size + b.size')}"
        )
        .selectExpr("a.id AS a", "b.id AS b", "a.size + b.size AS sizes")
        .distinct()
    )
    return (
        candidates.join(shared.selectExpr("id AS a", ORDER_NUMBER, "weight"), "a")
        .join(shared.selectExpr("id AS b", ORDER_NUMBER), ["b", ORDER_NUMBER])
        .groupBy("a", "b", "sizes")
        .agg(F.sum("weight").alias("n_shared"))
        .filter(meets_threshold("n_shared", "sizes"))
        .selectExpr("a", "b", "n_shared", "n_shared / (sizes - n_shared) AS similarity")
    )
