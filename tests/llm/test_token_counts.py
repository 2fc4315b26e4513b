"""Tests for the token length histogram, compared with a brute-force reference."""

from quayside.llm import queries
from quayside.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_same_rows, load_table, collect_rows


def brute_force(lengths):
    for n in set(lengths):
        at_least_n = [length for length in lengths if length >= n]
        cdf = sum(length <= n for length in lengths) / len(lengths)
        truncated_total = sum(min(length, n) for length in lengths)
        yield n, lengths.count(n), len(at_least_n), sum(at_least_n), len(lengths), sum(
            lengths
        ), cdf, truncated_total


def test_histogram_and_truncated_totals_match_brute_force(
    spark, encoder, encode, many_partitions
):
    rows = [
        *((n, random_text(n % 30, n)) for n in range(80)),
        *((n, "a " * n) for n in (4095, 4096, 300_000)),
        *EDGE_CASE_ROWS,
    ]
    lengths = [len(encode(text)) for _, text in rows]
    histogram = length_histogram(make_documents_df(spark, rows), encoder)
    assert_same_rows(collect_rows(histogram), brute_force(lengths))

    limits = [*range(120), 4095, 4096, 299_999, 300_000, 1 << 40]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert_same_rows(collect_rows(truncated_totals(histogram, limits)), expected)


def test_quantiles_are_exact_at_rank_boundaries(spark, encoder):
    histogram = length_histogram(
        make_documents_df(spark, [(n, "a " * n) for n in range(1, 101)]), encoder
    )
    quantiles = length_quantiles(histogram, [0, 0.07, 0.5, 0.501, 1])
    assert_same_rows(
        collect_rows(quantiles),
        [(0.0, 1), (0.07, 7), (0.5, 50), (0.501, 51), (1.0, 100)],
    )


def test_empty_table(spark, encoder):
    histogram = length_histogram(make_documents_df(spark, []), encoder)
    assert (
        collect_rows(histogram)
        == collect_rows(length_quantiles(histogram, [0.5]))
        == []
    )
    assert collect_rows(truncated_totals(histogram, [8])) == []


def test_query_matches_reference_tokenizer(spark, sample_dir, encode):
    lengths = [len(encode(doc["text"])) for doc in load_table(sample_dir, "documents")]
    assert_same_rows(
        collect_rows(queries.token_length_histogram(spark, sample_dir)),
        brute_force(lengths),
    )
