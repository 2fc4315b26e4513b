"""Test the Bloom filter, encoder and batch helpers shared by the operators."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import tokens
from quayside.llm.batches import bounded_slices, group_sorted_batches
from quayside.llm.bloom import BlockedBloomFilter
from quayside.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, random_text
from tests.support import collect_rows


def encode_texts(encoder, texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [
        ids for _, id_lists in encoder.encode([batch]) for ids in id_lists.to_pylist()
    ]


@pytest.mark.parametrize("max_blocks, most_false", [(1 << 18, 0.005), (40, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_blocks, most_false):
    keys_df = spark.range(50_000).selectExpr("id", "string(id) AS name")
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 5000"), "name", max_blocks)
    positive_ids = {
        n
        for (n,) in collect_rows(
            bloom.probe(keys_df, "name", "may_hit").filter("may_hit"), "id"
        )
    }
    assert bloom.blocks.count() <= max_blocks
    assert (
        set(range(5_000)) < positive_ids
        and len(positive_ids) - 5_000 <= most_false * 45_000
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \t\n\x0b\x1c\x85\u2003\u0301'sTe1.!ΣİßÉÿ×")
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_full_word_cache_and_small_slices_do_not_affect_encoding(
    spark, encode, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 500)
    texts = [random_text(n, n, vocabulary=300) for n in range(120)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    assert encode_texts(Encoder(spark, "word_bpe_49k.json"), texts) == list(
        map(encode, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["two  spaces\n\nand lines", "", random_text(50, 1)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(Encoder(spark, path), texts) == expected


def test_slices_respect_size_limit_unless_single_item_exceeds_it():
    sizes = np.array([2, 3, 9, 0, 5, 1])
    assert [sizes[rows].tolist() for rows in bounded_slices(sizes, 5)] == [
        [2, 3],
        [9],
        [0, 5],
        [1],
    ]


def test_key_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2, 3])
    ]
    assert [
        (key, sum(map(len, parts))) for key, parts in group_sorted_batches(batches, "k")
    ] == [(1, 2), (2, 2), (3, 1)]
