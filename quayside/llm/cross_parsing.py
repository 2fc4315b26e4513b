"""Executor-side helpers for language identification: suffix automata and vectorised greedy parsing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import lengths_to_offsets, unpack_bytes

SEGMENT_SYMBOLS = 256
_PAD, _SPACE = 0, ord(" ")


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the symbol count per text.

    Symbols are the UTF-8 bytes of the lower-cased text, with each run of non-letter ASCII collapsed to one space.
    """
    data, lengths = unpack_bytes(pc.utf8_lower(texts.fill_null("")))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[starts] = True
    counts = np.zeros(len(lengths), np.int64)
    counts[lengths > 0] = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    return np.where(in_word, data, np.uint8(_SPACE))[keep_mask], counts


@dataclass(frozen=True)
class Segments:
    """Texts split into padded, fixed-length segments, so that each parsing step is vectorised across all of them."""

    steps: np.ndarray
    per_text: np.ndarray
    n_symbols: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        symbols, counts = encode_symbols(texts)
        segments_per_text = counts // SEGMENT_SYMBOLS + 1
        run_lengths = np.column_stack(
            [counts, segments_per_text * SEGMENT_SYMBOLS - counts]
        ).ravel()
        is_symbol = np.repeat(np.tile([True, False], len(counts)), run_lengths)
        padded = np.full(len(is_symbol), _PAD, np.uint8)
        padded[is_symbol] = symbols
        return cls(
            np.ascontiguousarray(padded.reshape(-1, SEGMENT_SYMBOLS).T),
            segments_per_text,
            counts,
        )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of ``reference`` and return its (state, symbol, next state) edges.

    Every substring corresponds to a path from state 0. There are fewer than three edges per symbol (Blumer et al.,
    "The smallest automaton recognizing the subwords of a text", 1985).
    """
    edges: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for symbol in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_link[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        np.int32,
    )


class PhraseCounter:
    """Counts the phrases in a greedy parse. A phrase is the longest match in the reference, or one unknown symbol.

    The automaton is compiled to a transition table with one row per state. Each entry stores the next row's offset
    shifted left by one bit, with the low bit set if the symbol starts a new phrase.
    """

    def __init__(self, edges: np.ndarray):
        state, symbol, target = edges.T
        alphabet = np.unique(symbol)
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        width = len(alphabet) + 2
        self._column = np.full(256, unknown_col, np.int32)
        self._column[alphabet] = np.arange(len(alphabet))
        self._column[_PAD] = padding_col

        new_phrase_row = np.ones(width, np.int32)
        new_phrase_row[padding_col] = 0
        new_phrase_row[self._column[symbol[state == 0]]] += (
            2 * width * target[state == 0]
        )
        table = np.tile(new_phrase_row, (target.max() + 1, 1))
        table[state, self._column[symbol]] = 2 * width * target
        table[0] = new_phrase_row
        self._table = table.ravel()

    def count(self, segments: Segments) -> np.ndarray:
        """Return the number of phrases in each text. Phrases never cross segment boundaries."""
        entry = np.zeros(segments.steps.shape[1], np.int32)
        phrase_counts = np.zeros_like(entry)
        for symbols in segments.steps:
            entry = self._table.take((entry >> 1) + self._column.take(symbols))
            phrase_counts += entry & 1
        return np.add.reduceat(
            phrase_counts, lengths_to_offsets(segments.per_text)[:-1], dtype=np.int64
        )
