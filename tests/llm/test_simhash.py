"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from quayside.llm import queries, simhash
from quayside.llm.simhash import (
    drop_near_duplicates,
    grid_masks,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, lower_ascii, random_text
from tests.support import assert_same_rows, find_components, load_table, collect_rows

ALL_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(simhash.WORD_PATTERN, lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
        ),
        2,
    )


def brute_force_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def brute_force(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_components(
        [*brute_force_pairs(fingerprints, 4), *([bits] for bits in fingerprints)]
    )
    ids_by_component = {}
    for (doc_id, _), bits in zip(rows, fingerprints):
        ids_by_component.setdefault(components[bits], set()).add(doc_id)
    return [
        (
            n,
            f"{bits:016x}",
            min(ids_by_component[components[bits]] - {None}, default=None),
        )
        for (n, _), bits in zip(rows, fingerprints)
    ]


def make_edited_text(n):
    words = random_text(300, 0).split()
    words[n * 7 % 300] = f"edit{n}"
    return " ".join(words)


def test_groups_match_brute_force_on_duplicates_edge_cases_ties_and_long_text(
    spark, as_if_huge, tiny_batches
):
    rows = [(n, make_edited_text(n)) for n in range(40)] + [
        (n, random_text(30, 1).upper()) for n in range(40, 70)
    ]
    rows += [(70 + n, random_text(n, n)) for n in range(1, 8)] + [
        (80, random_text(140_000, 2)),
        (81, random_text(30, 1)),
        *EDGE_CASE_ROWS,
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert_same_rows(
        collect_rows(
            groups_df, "doc_id", "format_string('%016x', fingerprint)", "component_id"
        ),
        brute_force(rows),
    )


@pytest.mark.parametrize("radius, cell_mates", [(0, 32), (4, 32), (4, 0.01), (7, 32)])
def test_tiled_grid_components_match_brute_force(
    spark, monkeypatch, configure, radius, cell_mates
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(simhash, "_CHANCE_CELL_MATES", cell_mates)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng, fingerprints = random.Random(radius), set()

    def flip_bits(bits, n, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), n))

    for n in range(300):
        centre = rng.getrandbits(64)
        fingerprints |= {centre, flip_bits(centre, radius + n % 2)}
    fingerprints |= {flip_bits(ALL_BITS, 7, width=24) for _ in range(250)}
    signed_fingerprints = [bits - (bits >> 63 << 64) for bits in fingerprints]
    edges_df = link_fingerprints(
        spark.createDataFrame(
            [(bits,) for bits in signed_fingerprints], "fingerprint long"
        ),
        radius,
    )
    assert find_components(collect_rows(edges_df)) == find_components(
        brute_force_pairs(signed_fingerprints, radius)
    )


@pytest.mark.parametrize("n_points", [0, 10**6, 10**9])
def test_any_four_axes_are_masked_out_by_some_grid(n_points):
    masks = grid_masks(4, n_points)
    for axes in combinations(range(32), 4):
        changed_bits = sum(3 << 2 * axis for axis in axes)
        assert any(not mask & changed_bits for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, random_text(50, 1)),
        (None, random_text(50, 1)),
        (2, random_text(50, 1).upper()),
        (4, random_text(50, 2)),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        rows[2],
        rows[3],
        *(row for row in set(EDGE_CASE_ROWS) if row[1] not in (None, "")),
    ]
    assert_same_rows(
        collect_rows(drop_near_duplicates(make_documents_df(spark, rows))),
        collect_rows(make_documents_df(spark, expected)),
    )


def test_empty_table(spark):
    assert collect_rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_table(sample_dir, "documents")]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, sample_dir)), brute_force(rows)
    )
