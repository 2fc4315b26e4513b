"""Check fuzzy recipient matching, clustering and file grouping against brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, count

import pyarrow.parquet as pq
import pytest

from quayside.matching.edit_distance import find_similar_pairs
from quayside.matching.files import find_near_duplicate_files
from quayside.queries import matching
from quayside.schemas import ORDER_NUMBER, SCHEMAS
from tests.support import assert_same_rows, find_components, load_table, collect_rows


def is_within_edit_distance(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    while left[:1] == right[:1]:
        left, right = left[1:], right[1:]
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_similar_pairs(rows, max_edits):
    """Compare all (id, blocking key, text) rows in each block and yield the pairs within `max_edits` edits."""
    blocks = defaultdict(list)
    for text_id, blocking_key, text in sorted(rows):
        for other_id, other in blocks[blocking_key]:
            if distances := [
                edits
                for edits in range(max_edits + 1)
                if is_within_edit_distance(other, text, edits)
            ]:
                yield other_id, text_id, blocking_key, distances[0]
        blocks[blocking_key].append((text_id, text))


@pytest.mark.parametrize("max_edits, small_side", [(2, 1), (1, 4), (2, 1000)])
def test_splitting_skewed_buckets_preserves_all_pairs(spark, max_edits, small_side):
    rng = random.Random(max_edits)

    def generate_word():
        return "".join(rng.choices("ab😀", k=rng.randrange(7)))

    templates = [
        "{}",
        "{}oneforwarderway",
        "samename{}samestreet{}",
        "{}" + "long" * 200 + "{}",
    ]
    rows = [
        (
            n,
            rng.choice("xxxy"),
            rng.choice(templates).format(generate_word(), generate_word()),
        )
        for n in range(350)
    ]
    df = spark.createDataFrame(rows, "id bigint, zip string, text string")
    pairs_df = find_similar_pairs(df, "zip", max_edits, small_side)
    assert_same_rows(collect_rows(pairs_df), brute_force_similar_pairs(rows, max_edits))


@pytest.mark.parametrize("max_edits", [2, 3])
def test_finds_all_pairs_with_hot_keys_and_short_strings(spark, monkeypatch, max_edits):
    monkeypatch.setattr("quayside.matching.edit_distance.HOT_GROUP_ROWS", 100)
    rng = random.Random(max_edits)
    rows = [
        (n, "xxy"[n % 3], "".join(rng.choices("abc", k=rng.randrange(9))))
        for n in range(240)
    ]
    df = spark.createDataFrame(
        [*rows, (300, None, "a"), (301, None, "b")],
        "id bigint, zip string, text string",
    )
    assert_same_rows(
        collect_rows(find_similar_pairs(df, "zip", max_edits)),
        brute_force_similar_pairs(rows, max_edits),
    )


def test_skewed_zip_materializes_texts_but_not_segments(spark, monkeypatch, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "x", "".join(rng.choices("abcdefghijklmnop", k=24))) for n in range(300)
    ]
    df = spark.createDataFrame(
        [*rows, (300, "x", rows[0][2][1:])], "id bigint, zip string, text string"
    )
    scratch_dirs = (str(tmp_path / str(n)) for n in count())
    monkeypatch.setattr(
        "quayside.scaling.scratch.scratch_folder", lambda *_: next(scratch_dirs)
    )
    assert collect_rows(find_similar_pairs(df, "zip", 2)) == [(0, 300, "x", 1)]
    assert (
        0
        < sum(pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet"))
        < 2 * len(rows)
    )


def test_fuzzy_recipient_pairs_match_brute_force(spark, data_dir):
    first_ids = {}
    for order in sorted(
        load_table(data_dir, "purchase_orders"), key=lambda order: order["id"]
    ):
        text = "".join(
            order[column] or ""
            for column in ("customer_first_name", "customer_last_name", "address")
        )
        if (text := text.replace(" ", "").encode().lower().decode()) and order[
            "zip"
        ] not in (None, "00000"):
            first_ids.setdefault((order["zip"], text), order["id"])
    expected = list(
        brute_force_similar_pairs(
            [(order_id, *key) for key, order_id in first_ids.items()], 2
        )
    )
    assert expected
    assert_same_rows(
        collect_rows(matching.match_recipients_fuzzy(spark, data_dir)), expected
    )


def test_recipient_clusters_match_connected_components(spark, data_dir):
    ids_by_key = defaultdict(list)
    for order in load_table(data_dir, "purchase_orders"):
        phone = order["phone"] or ""
        street = re.sub("[^A-Za-z0-9]", "", order["address"] or "").upper()
        ids_by_key[order["id"]].append(order["id"])
        if re.fullmatch("[0-9]{7,}", phone) and len(set(phone)) > 1:
            ids_by_key[phone].append(order["id"])
        if street and order["zip"] is not None:
            ids_by_key[order["zip"], street].append(order["id"])
    clusters = find_components(ids_by_key.values())
    cluster_sizes = Counter(clusters.values())
    expected = [
        (order_id, cluster, cluster_sizes[cluster])
        for order_id, cluster in clusters.items()
    ]
    assert_same_rows(
        collect_rows(matching.recipient_clusters(spark, data_dir)), expected
    )


def test_resent_file_groups_match_connected_components(spark, data_dir):
    partner_by_file = {
        row["id"]: row["partner_id"] for row in load_table(data_dir, "file_ledger")
    }
    ids_by_key = defaultdict(list)
    for item in load_table(data_dir, "file_items"):
        if (file_id := item["purchase_order_file_id"]) in partner_by_file:
            ids_by_key[partner_by_file[file_id], item[ORDER_NUMBER]].append(file_id)
    groups = find_components(
        [*ids_by_key.values(), *([file_id] for file_id in partner_by_file)]
    )
    n_files = Counter(groups.values())
    n_numbers = Counter(groups[ids[0]] for ids in ids_by_key.values())
    expected = [
        (file_id, group_id, n_files[group_id], n_numbers[group_id])
        for file_id, group_id in groups.items()
    ]
    assert_same_rows(
        collect_rows(matching.resent_file_groups(spark, data_dir)), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_near_duplicate_files_with_placeholder_order_numbers(
    spark, as_if_huge, threshold
):
    rng = random.Random(3)
    order_number_sets = [
        {f"TBD{n}" for n in range(rng.choice([0, 4, 8, 9]))}
        | {f"N{rng.randrange(60)}" for _ in range(rng.randrange(4))}
        for _ in range(150)
    ]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(order_number_sets), 2
        )
        if min(len(left), len(right)) > 1
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    items = [
        (file_id, number, None)
        for file_id, numbers in enumerate(order_number_sets)
        for number in numbers
    ]
    assert_same_rows(
        collect_rows(
            find_near_duplicate_files(
                spark.createDataFrame(items, SCHEMAS["file_items"]), threshold
            )
        ),
        expected,
    )


def test_duplicate_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    stored_numbers = {
        order[ORDER_NUMBER] for order in load_table(data_dir, "purchase_orders")
    }
    incoming_numbers = {
        line[ORDER_NUMBER] for line in load_table(data_dir, "order_lines")
    } - {None, ""}
    rows = collect_rows(
        matching.approx_duplicate_screen(spark, data_dir, str(tmp_path / "summary"))
    )
    assert sorted(number for number, _ in rows) == sorted(incoming_numbers)

    candidates = {number for number, maybe_stored in rows if maybe_stored is not False}
    assert candidates >= incoming_numbers & stored_numbers
    assert (
        len(candidates - stored_numbers)
        <= 0.005 * len(incoming_numbers - stored_numbers) + 2
    )
    assert {
        dtype for _, dtype in spark.read.parquet(str(tmp_path / "summary")).dtypes
    } == {"bigint"}
