"""Test cross-parsing against substring search, and the language model on held-out texts."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.cross_parsing import (
    SEGMENT_SYMBOLS,
    PhraseCounter,
    Segments,
    build_suffix_automaton,
)
from quayside.llm.language_id import filter_identified, train_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, load_table, collect_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for each synthetic language. The first two use the same letters.
SYLLABLES = {"ka": "ka ti mo ru ne", "ak": "ak it om ur en", "zh": "漢 字 文 語 言"}


def generate_text(language, n_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_training_rows(docs_per_language=20):
    return [
        (i, generate_text(language, 80, i), language)
        for language in SYLLABLES
        for i in range(docs_per_language)
    ]


def collect_predictions(model, docs_df):
    return collect_rows(model.predict(docs_df), "doc_id", "guess.*")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, "no label", None), (91, None, "xx"), (92, "12 34", "xx")]
    return train_language_model(
        make_documents_df(
            spark,
            make_training_rows() + make_training_rows(1) * 40 + invalid_rows,
            LABELLED_SCHEMA,
        )
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.lists(st.text("abAc .é"), min_size=1),
    st.integers(1, 80),
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, texts, repeats):
    def count_phrases(text):
        symbols = re.sub("[ .]+", " ", text.lower()).encode()
        n_phrases = 0
        for start in range(0, len(symbols), SEGMENT_SYMBOLS):
            remaining = symbols[start : start + SEGMENT_SYMBOLS]
            while remaining:
                match_length = max(
                    n
                    for n in range(min(len(remaining), 60) + 1)
                    if remaining[:n] in reference.encode()
                )
                remaining, n_phrases = remaining[max(match_length, 1) :], n_phrases + 1
        return n_phrases

    texts = [texts[0] * repeats, *texts[1:]]
    counter = PhraseCounter(build_suffix_automaton(reference.encode()))
    assert counter.count(Segments.of(pa.array(texts))).tolist() == list(
        map(count_phrases, texts)
    )


def test_classifies_unseen_texts_and_scores_long_text_in_full(
    spark, model, tiny_batches
):
    cases = [
        (n, generate_text(language, 12, 500 + n).upper(), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    cases.append(
        (
            99,
            f"{generate_text('ka', 50_000, 1)} {generate_text('ak', 150_000, 2)}",
            "ak",
        )
    )
    predictions = collect_predictions(
        model, make_documents_df(spark, cases, LABELLED_SCHEMA)
    )
    assert model.languages == sorted(SYLLABLES)
    assert_same_rows(
        [row[:2] for row in predictions], [(n, language) for n, _, language in cases]
    )
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    predictions = collect_predictions(model, make_documents_df(spark, EDGE_CASE_ROWS))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert_same_rows(
        [row for row in predictions if row[1] == "und"],
        [(n, "und", 0.0) for n in (-1, -2, -3, None)],
    )

    valid_rows = [(1, generate_text("ka", 20, 1))] * 2 + [
        (None, generate_text("zh", 20, 1))
    ]
    docs_df = make_documents_df(
        spark, [*valid_rows, (2, None), (3, ""), (4, "12 + 3"), (5, "щи да каша")]
    )
    assert_same_rows(
        collect_rows(filter_identified(docs_df, model)),
        collect_rows(make_documents_df(spark, valid_rows)),
    )


@pytest.mark.parametrize("taught", [["ka"], list(SYLLABLES)])
def test_rejects_long_unknown_language_texts_for_any_number_of_trained_languages(
    spark, taught
):
    model = train_language_model(
        make_documents_df(
            spark,
            [row for row in make_training_rows() if row[2] in taught],
            LABELLED_SCHEMA,
        )
    )
    # Synthetic words built from random letters.
    rng = random.Random(0)
    alphabets = ["абвгдежзиклмн", "αβγδεζηθικλμν", "abcdefghijklmnopqrstuvwxyz"]
    unknown_rows = [
        (-1, " ".join("".join(rng.choices(letters, k=5)) for _ in range(400)))
        for letters in alphabets
    ]
    valid_rows = [
        (n, generate_text(language, n, 900 + n))
        for language in taught
        for n in (5, 40, 400, 4_000)
    ]
    identified_df = filter_identified(
        make_documents_df(spark, valid_rows + unknown_rows), model
    )
    assert_same_rows(
        collect_rows(identified_df, "doc_id"), [(n,) for n, _ in valid_rows]
    )


def test_breaks_ties_by_language_order(spark):
    docs_df = make_documents_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA
    )
    assert_same_rows(
        collect_predictions(train_language_model(docs_df), docs_df),
        [(1, "a", 0.5), (2, "a", 0.5)],
    )


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    assert_same_rows(
        collect_predictions(empty_model, docs_df), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert collect_rows(filter_identified(docs_df, empty_model), "doc_id") == [(1,)]
    assert collect_predictions(model, make_documents_df(spark, [])) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    models = [
        train_language_model(
            make_documents_df(spark, make_training_rows(), LABELLED_SCHEMA, n), 5, 30
        )
        for n in (1, 4)
    ]
    first, second = (
        [(length, edges.tolist()) for length, edges in model.references.value]
        for model in models
    )
    assert first == second and all(length <= 5 * 31 * 3 for length, _ in first)
    with pytest.raises(ValueError, match="too large"):
        train_language_model(
            make_documents_df(spark, make_training_rows(1), LABELLED_SCHEMA),
            passages=1 << 20,
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in load_table(sample_dir, "documents")}
    predictions = collect_rows(queries.predict_languages(spark, sample_dir))
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
    )
    assert sum(is_correct) >= 0.97 * len(is_correct)
