"""Test boilerplate removal against hand-computed results and reference SQL."""

import pytest

from quayside.llm import queries
from quayside.llm.line_dedup import TEXTS_WITHOUT_BOILERPLATE_SQL, remove_boilerplate
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, collect_rows, run_sql

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    cases = [
        (1, "a", "menu\none\n\nhalf\n menu \r", "one\n\nhalf", 2),
        (2, "a", "two\nmenu\n\nhalf\nMenu", "two\n\nhalf\nMenu", 1),
        (3, "a", "menu", "", 1),
        (4, "a", "echo\necho\necho\n", "echo\necho\necho\n", 0),
        (5, "b", "menu\nfive", "menu\nfive", 0),
        (5, "b", None, None, 0),
        (None, None, "footer\nsix", "six", 1),
        (7, None, "footer", "", 1),
        (8, "c", "twice\n", "", 1),
        (8, "c", "twice\n", "", 1),
        (9, "d", "the only page of its host", "the only page of its host", 0),
    ]
    docs_df = make_documents_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    cleaned_df = remove_boilerplate(
        docs_df, max_ratio=0.5, min_pages=2, count_col="n_dropped"
    )
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    passthrough_values = ["mine"] * len(CLASHING_COLUMNS)
    assert_same_rows(
        collect_rows(cleaned_df),
        [
            (n, host, text, *passthrough_values, n_dropped)
            for n, host, _, text, n_dropped in cases
        ],
    )


@pytest.mark.parametrize("copies_count_once", [False, True])
def test_ratio_applies_to_small_hosts_but_preserves_text_of_few_duplicates(
    spark, copies_count_once
):
    cases = [
        (f"of {size}", f"own {n}\nfooter", f"own {n}")
        for size in range(3, 11)
        for n in range(size)
    ]
    for size, expected_suffix in ((50, ""), (100, "\nbanner")):
        cases += [
            (f"of {size}", f"own {n}\nbanner", f"own {n}{expected_suffix}")
            for n in range(2)
        ]
        cases += [(f"of {size}", f"own {n}", f"own {n}") for n in range(2, size)]
    cases += [("mirror", "story\nfooter", "story")] * 3 + [
        ("mirror", "news\nfooter", "news")
    ]
    docs_df = make_documents_df(
        spark,
        [(n, host, text) for n, (host, text, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    cleaned_df = remove_boilerplate(docs_df, copies_count_once=copies_count_once)
    assert_same_rows(
        collect_rows(cleaned_df, "doc_id", "text"),
        [(n, case[2]) for n, case in enumerate(cases)],
    )


def test_duplicate_pages_can_count_once_in_line_and_host_counts(spark):
    cases = [(n, "a", "menu\nstory", "story") for n in range(20)]
    cases += [
        (20, "a", "menu\nnews", "news"),
        (21, "a", "sport", "sport"),
        (22, "b", "menu\nstory", "menu\nstory"),
    ]
    docs_df = make_documents_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    cleaned_df = remove_boilerplate(
        docs_df, max_ratio=0.5, min_pages=2, copies_count_once=True
    )
    assert_same_rows(
        collect_rows(cleaned_df, "doc_id", "text"),
        [(case[0], case[3]) for case in cases],
    )


@pytest.mark.parametrize("copies_count_once", [False, True])
def test_edge_case_rows_and_empty_tables_are_unchanged(spark, copies_count_once):
    for rows in ([(n, "a", text) for n, text in EDGE_CASE_ROWS], []):
        docs_df = make_documents_df(spark, rows, PAGES_SCHEMA)
        assert_same_rows(
            collect_rows(
                remove_boilerplate(docs_df, copies_count_once=copies_count_once)
            ),
            collect_rows(docs_df),
        )


def test_removes_shared_lines_from_very_long_pages(spark):
    rows = [
        (page, "a", "\n".join(f"all {n}\nown {page} {n}" for n in range(50_000)))
        for page in range(2)
    ]
    expected = [
        ("\n".join(f"own {page} {n}" for n in range(50_000)),) for page in range(2)
    ]
    assert_same_rows(
        collect_rows(
            remove_boilerplate(
                make_documents_df(spark, rows, PAGES_SCHEMA), min_pages=2
            ),
            "text",
        ),
        expected,
    )


@pytest.mark.parametrize("size", ["many_partitions", "as_if_huge"])
def test_query_matches_reference_sql(spark, sample_dir, request, size):
    request.getfixturevalue(size)
    _, expected = run_sql(sample_dir, TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_rows(queries.texts_without_boilerplate(spark, sample_dir)), expected
    )
