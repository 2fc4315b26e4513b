"""Test Hilbert curve nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from quayside.llm import neighbours, queries
from quayside.llm.hilbert import hilbert_keys
from quayside.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, load_table, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(result_rows, vectors, k):
    """Check the scores and ranking of each query's results, and return the mean recall@k."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    hits = []
    for query_id in (n for n in ids if n % 20 == 0):
        scores = dict(zip(ids, np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]))
        ranking = sorted(set(ids) - {query_id}, key=lambda n: (-scores[n], n))
        rows = sorted(row for row in result_rows if row[0] == query_id)
        retrieved_ids = {row[2] for row in rows}
        assert rows == [
            (query_id, rank, n, scores[n])
            for rank, n in enumerate((n for n in ranking if n in retrieved_ids), 1)
        ]
        assert len(rows) == k
        hits += [n in retrieved_ids for n in ranking[:k]]
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_with_varying_norms_need_only_a_narrow_window(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 32))[rng.integers(100, size=6_000)] + rng.normal(
        0, 0.1, (6_000, 32)
    )
    points[4_000:] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_documents_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        CurveSearchConfig(10, block_rows=32, trial_queries=60),
    )
    assert result.window < 100 and result.trial_recall >= 0.95
    assert check_and_compute_recall(collect_rows(result.rows), vectors, 10) >= 0.9


def test_handles_ties_duplicates_invalid_vectors_and_too_few_candidates(
    spark, tiny_batches
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-3.0]),
        (4, [-4.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    vectors_df = make_documents_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [9.0, 9.0]),
            *zip(range(20, 200, 20), invalid_vectors),
        ],
        VECTORS_SCHEMA,
    )
    result = find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    assert_same_rows(
        collect_rows(result.rows), [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -3.0)]
    )


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    single_df = make_documents_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    empty_df = make_documents_df(spark, [], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert collect_rows(find_nearest_neighbours(vectors_df, queries_df).rows) == []


def test_window_is_wide_enough_for_unclustered_vectors(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(4_000, 48)).tolist())
    )
    vectors_df = make_documents_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        CurveSearchConfig(block_rows=64, trial_queries=50),
    )
    assert 0.9 <= check_and_compute_recall(collect_rows(result.rows), vectors, 20) < 1


def test_result_is_independent_of_blocks_per_task(spark, monkeypatch, tiny_batches):
    vectors_df = make_documents_df(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(1_000, 24)).tolist())),
        VECTORS_SCHEMA,
    )

    def collect_neighbours():
        return collect_rows(
            find_nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id % 20 = 0"),
                CurveSearchConfig(block_rows=8),
            ).rows
        )

    baseline_rows = collect_neighbours()
    monkeypatch.setattr(neighbours, "_STRETCH_COMPONENTS", 0)
    assert_same_rows(baseline_rows, collect_neighbours())


def test_id_with_many_vectors_takes_only_one_top_k_slot(spark):
    rows = [(0, [1.0]), (2, [3.0]), (3, [2.0]), *((1, [10.0 + n]) for n in range(10))]
    vectors_df = make_documents_df(spark, rows, VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), CurveSearchConfig(k=2)
    )
    assert_same_rows(collect_rows(result.rows), [(0, 1, 1, 19.0), (0, 2, 2, 3.0)])


def test_query_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in load_table(sample_dir, "embeddings")
    }
    assert (
        check_and_compute_recall(
            collect_rows(queries.embedding_neighbours(spark, sample_dir)), vectors, 20
        )
        >= 0.9
    )
