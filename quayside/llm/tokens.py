"""Text tokenization inside Spark tasks."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayside.llm.batches import bounded_slices, release_memory

_SLICE_BYTES = 4 << 20
_REMEMBERED_WORDS = 400_000
_SPACING_PROBE = " It's  one\ttest,\r\nof 12 \x0b\x0c spaces .\n\n"
# A plain word consists of these letters, optionally followed by this punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&)*,.:;?'


class Encoder:
    """A tokenizer loaded from a ``tokenizers`` JSON file and broadcast for use in tasks.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. The file is read once, on the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        # Workers cache broadcast values across tasks, so the tokenizer stored here by the first task is reused.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices with the token ids of their ``text`` column, without truncating or adding special tokens.

        Null texts are treated as empty.
        """
        state = self._worker_state.value
        if "codec" not in state:
            state["codec"] = _FastTokenizer(state["definition"])
        for batch in batches:
            texts = batch["text"].fill_null("")
            for row_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                yield batch[row_slice], state["codec"].encode(texts[row_slice])
            release_memory()


def append_id(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the flattened ids and the updated lengths."""
    lengths = ids.value_lengths().to_numpy().astype(np.int64)
    return np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id), lengths + 1


class _FastTokenizer:
    """A tokenizer with two fast paths, each enabled only if it matches the full pipeline's ids on a probe input.

    If whitespace is discarded, each distinct word is encoded once and cached. If letters are preprocessed
    independently, plain words go straight to the tokenizer's model, which is ten times as fast as the full pipeline.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array(_SPACING_PROBE.split())
        self._word_ids = self._encode_each(self._words)
        self._by_word = (
            self._word_ids.flatten()
            == self._encode_each(pa.array([_SPACING_PROBE])).flatten()
        )

        self._prepared = {ord(letter): self._prepare(letter) for letter in _LETTERS}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _LETTERS + _PUNCTUATION,
                *_LETTERS,
                *(f"Word{mark}" for mark in _PUNCTUATION),
                *added_tokens,
            ]
        )
        self._by_model = self._encode_by_model(probe) == self._encode_each(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(word_lists.offsets), word_ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words using the cache. Frequent words appear early, so a full cache just stops growing."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = (
            self._encode_by_model(new_words)
            if self._by_model
            else self._encode_each(new_words)
        )
        ids = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            len(self._words) < _REMEMBERED_WORDS
            and self._word_ids.nbytes < 64 * _REMEMBERED_WORDS
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        order = np.empty(len(words), np.int32)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return ids.take(order)

    def _encode_by_model(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words with the model directly; their punctuation and all other words use the full pipeline."""
        remainders = pc.replace_substring_regex(
            words, f"^[{_LETTERS}]+([{_PUNCTUATION}]*)$", r"\1"
        )
        stems = pc.if_else(
            pc.equal(remainders, words), "", pc.ascii_rtrim(words, _PUNCTUATION)
        ).dictionary_encode()
        remainders = remainders.dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        normalized_stems = (
            stem.translate(self._prepared)
            for stem in stems.dictionary.to_numpy(zero_copy_only=False)
        )
        stem_ids = _to_list_array(
            [token.id for token in tokenize(stem)] for stem in normalized_stems
        )

        parts = pa.concat_arrays([stem_ids, self._encode_each(remainders.dictionary)])
        interleaved = parts.take(
            np.column_stack(
                [stems.indices, pc.add(remainders.indices, len(stem_ids))]
            ).ravel()
        )
        return pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return _to_list_array(
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )

    def _prepare(self, letter: str) -> str:
        """Normalize and pre-tokenize a single letter into the model's input form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
