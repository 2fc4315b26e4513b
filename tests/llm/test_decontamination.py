"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest
from pyspark.sql.functions import lit, split

from quayside.llm import queries
from quayside.llm.decontamination import (
    BENCHMARK_OVERLAP_SQL,
    WORD_PATTERN,
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, lower_ascii, random_text
from tests.support import assert_same_rows, collect_rows, run_sql

ITEMS_SCHEMA = "item_id long, text string"
FLATTENED_COLUMNS = (
    "doc_id",
    "n_words",
    "n_hit",
    "string(flatten(transform(spans, s -> sequence(s.start, s.stop - 1))))",
)


def brute_force(rows, items, window=13):
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, lower_ascii(text))
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = re.findall(WORD_PATTERN, lower_ascii(item_text))
            n = min(window, len(item_words))
            windows = {
                tuple(item_words[i : i + n])
                for i in range(len(item_words) - n + 1)
                if n
            }
            for i in range(len(words)):
                if tuple(words[i : i + n]) in windows:
                    hit_positions.update(range(i, i + n))
                    matched_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), str(sorted(hit_positions)), str(
            sorted(matched_ids - {None})
        ), contaminated


def assert_equals_brute_force(spark, rows, items, rule=ContaminationRule()):
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        rule,
    )
    assert_same_rows(
        collect_rows(result_df, *FLATTENED_COLUMNS, "string(item_ids)", "contaminated"),
        brute_force(rows, items, rule.window),
    )


def test_matches_brute_force_on_varied_item_lengths_edge_cases_and_long_text(spark):
    items = [(n, random_text(n, n)) for n in range(1, 20)]
    items += [
        (None, "has no id"),
        (30, None),
        (31, "?!"),
        (5, "very same row"),
        (32, "ÉCOLE İstanbul"),
        (33, "école"),
    ]
    rows = [
        (n, f"{random_text(n % 4, -n)} {text.upper()}, {random_text(n % 3, 50 + n)}")
        for n, text in items[:19]
    ]
    rows += [
        (40, " ".join(random_text(19, 19).split()[3:15])),
        (41, f"{random_text(100_000, 99)} {random_text(15, 15)}"),
        *EDGE_CASE_ROWS,
    ]
    assert_equals_brute_force(spark, rows, items + items[:2])


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(window=9, gram=2)]
)
def test_matches_brute_force_with_hash_ties_and_hot_keys(spark, as_if_huge, rule):
    rng = random.Random(1)
    items = [
        (n, random_text(rng.choice([11, 13, 30]), n, vocabulary=2)) for n in range(12)
    ] + [(12, "aa " * 20)]
    rows = [
        (n, random_text(rng.randrange(120), 100 + n, vocabulary=2)) for n in range(60)
    ] + [(60, "aa " * 50)]
    assert_equals_brute_force(
        spark, rows + [(n, items[0][1]) for n in range(70, 100)], items, rule
    )


def test_drops_at_exactly_five_percent_overlap_and_preserves_other_rows(spark):
    passage = random_text(13, 1)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{passage} {random_text(247, 2)}"),
            (2, f"{passage} {random_text(248, 2)}"),
            *EDGE_CASE_ROWS,
        ],
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(0, passage)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(clean_df), collect_rows(docs_df.filter("NOT doc_id <=> 1"))
    )


def test_empty_tables(spark):
    assert_equals_brute_force(spark, EDGE_CASE_ROWS, [])
    assert_equals_brute_force(spark, [], [(1, "some words")])


def test_winnowing_selects_about_a_quarter_of_positions_with_bounded_gaps(spark):
    words_df = spark.range(1).select(
        split(lit(random_text(4_000, 0)), " ").alias("words")
    )
    positions = [
        row.place for row in winnow(words_df, [13], 7).select("place").collect()
    ]
    assert (
        900 < len(positions) < 1_100
        and max(b - a for a, b in zip(positions, positions[1:])) <= 7
    )


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, BENCHMARK_OVERLAP_SQL)
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert result_df.columns == columns and any(row[-1] for row in expected)
    assert_same_rows(collect_rows(result_df), expected)
