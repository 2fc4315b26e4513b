"""Test secret candidate extraction against a plain search, and the random forest on held-out findings.

All credentials here are synthetic test data, hand-written or produced by a seeded random generator.
"""

import random
import re
import string

import pytest

from quayside.llm.secret_scan import (
    build_corpus_dictionary,
    build_features,
    find_candidates,
    scan_secrets,
    train_secret_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    make_documents_df,
    random_text,
    word,
)
from tests.support import assert_same_rows, collect_rows

FILES_SCHEMA = "doc_id long, source string, text string"
FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
DICTIONARY = [word(n) for n in range(200)]


def finding(seed):
    """Generate a labelled finding. Each kind of false positive differs from a secret in only one respect."""
    rng = random.Random(seed)
    length = rng.randint(16, 40)
    key = "".join(
        rng.choices(rng.choice([string.ascii_lowercase, string.hexdigits]), k=length)
    )
    return rng.choice(
        [
            (key, "app/.env", 'token = "', '"', True),
            (key, "src/main.py", "password: ", "", True),
            (key, "tests/login.py", "password: ", "", False),
            (key, "app/.env", 'checksum = "', '"', False),
            (key, "src/main.py", "password: ", " # a dummy", False),
            (
                "".join(rng.choices(DICTIONARY, k=15))[:length],
                "app/.env",
                'token = "',
                '"',
                False,
            ),
            ("x" * length, "app/.env", 'token = "', '"', False),
            (key * 20, "app/.env", 'token = "', '"', False),
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [
        (None, None, None, None, True),
        ("unlabelled", "a", "b", "c", None),
        ("", None, None, None, False),
    ]
    return train_secret_classifier(
        spark.createDataFrame(
            [*map(finding, range(800)), *edge_cases], FINDINGS_SCHEMA
        ),
        DICTIONARY,
    )


def test_filters_each_kind_of_false_positive_in_unseen_files(spark, classifier):
    held_out = {n: finding(n) for n in range(1_000, 1_400)}
    rows = [
        (n, path, f"{random_text(5, n)}\n{before}{value}{after}")
        for n, (value, path, before, after, _) in held_out.items()
    ]
    scanned_df = scan_secrets(make_documents_df(spark, rows, FILES_SCHEMA), classifier)
    predictions = collect_rows(scanned_df, "doc_id", "is_secret")
    assert len(predictions) == len(held_out)
    assert sum(is_secret != held_out[n][-1] for n, is_secret in predictions) <= 4
    assert_native_plan(scanned_df)


def test_candidates_include_offsets_and_context(spark):
    text = (
        "é🙂 the_long_setting_name = 'Zm9vYmFyYmF6==' pin=1234 pass:12345678 12345678"
    )
    candidates_df = find_candidates(
        make_documents_df(spark, [(1, None, text)] * 2, FILES_SCHEMA)
    )
    assert_same_rows(
        collect_rows(candidates_df, "start", "value", "before", "after"),
        [
            (3, "the_long_setting_name", "é🙂 ", " = '"),
            (28, "Zm9vYmFyYmF6==", "the_long_setting_name = '", "' pin=1234 pass:"),
            (58, "12345678", "Zm9vYmFyYmF6==' pin=1234 pass:", " 12345678"),
        ],
    )


def test_extracts_full_assigned_values_after_any_whitespace(spark):
    cases = [
        ('password = "P@ssw0rd!2024"', ["P@ssw0rd!2024"]),
        (
            "a =  abcd1234 b:\tefgh5678, c => ijkl9012 d := m#n$o%p&q",
            ["abcd1234", "efgh5678", "ijkl9012", "m#n$o%p&q"],
        ),
        (f"pwd ={' ' * 200}'two words' empty='' short='x!=='", ["two words", "x!=="]),
        (r'{"pwd":"a\"b c","pin":"12"}', [r"a\"b c", "12"]),
        (
            'auth = "Bearer 0123456789abcdef"',
            ["Bearer 0123456789abcdef", "0123456789abcdef"],
        ),
        ("http://a.b/?pwd=P@ss!2024 pwd='not#closed", ["P@ss!2024", "not#closed"]),
    ]
    candidates_df = find_candidates(
        make_documents_df(
            spark, [(n, None, text) for n, (text, _) in enumerate(cases)], FILES_SCHEMA
        )
    )
    expected = [
        (n, text.index(value), value)
        for n, (text, values) in enumerate(cases)
        for value in values
    ]
    assert_same_rows(collect_rows(candidates_df, "doc_id", "start", "value"), expected)


def test_handles_edge_cases_long_texts_and_empty_tables(spark, classifier):
    long_text = (
        " ".join(f"{random_text(40, n)} {n:020}" for n in range(3_000))
        + " "
        + "Ab1" * 100_000
    )
    rows = [(None, None, long_text), *((n, None, text) for n, text in EDGE_CASE_ROWS)]
    findings = collect_rows(
        scan_secrets(make_documents_df(spark, rows, FILES_SCHEMA), classifier),
        "start",
        "value",
        "score BETWEEN 0 AND 1",
    )
    assert_same_rows(
        findings,
        [
            (match.start(), match[0], True)
            for match in re.finditer(r"\w{16,}", long_text)
        ],
    )
    assert (
        collect_rows(
            scan_secrets(make_documents_df(spark, [], FILES_SCHEMA), classifier)
        )
        == []
    )


def test_features_match_hand_computed_values(spark):
    finding_df = spark.createDataFrame(
        [("myCatt-42x", "docs/a.yml", "API_KEY: ", None, True)], FINDINGS_SCHEMA
    )
    length, coverage, *other_features = finding_df.select(
        build_features(["cat", "att", "my", "it's"])
    ).first()[0]
    assert (length, coverage) == (10, 0.4)
    assert other_features == [0.3, 0, 0.1, 0.1, 0.2, 0.1, 0.1, 1, 1, 1, 0, 1, 0, 0]


@pytest.mark.parametrize("labels, score", [([], 1.0), ([False], 0.0), ([True], 1.0)])
def test_trains_on_empty_or_single_class_data(spark, labels, score):
    model = train_secret_classifier(
        spark.createDataFrame(
            [("v", "p", "b", "a", label) for label in labels], FINDINGS_SCHEMA
        ),
        [],
    )
    scanned_df = scan_secrets(
        make_documents_df(spark, [(1, "p", "x" * 20)], FILES_SCHEMA), model, min_score=1
    )
    assert collect_rows(scanned_df, "score", "is_secret") == [(score, score == 1)]


def test_dictionary_counts_words_across_all_texts(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "Two two, THREE three b2b no"),
            (2, "three bbb aaa unreasonably"),
            (3, None),
        ],
    )
    assert build_corpus_dictionary(docs_df, size=3) == ["three", "two", "aaa"]
