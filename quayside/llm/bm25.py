"""One shard of a BM25 inverted index (Robertson and Zaragoza, "The probabilistic relevance framework", 2009)."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from quayside.llm.batches import bounded_slices, lengths_to_offsets, concat_ranges

BM25_K1 = 1.2
BM25_B = 0.75
_DENSE_TERM_RATIO = 1 / 12
_POSTINGS_AT_ONCE = 1 << 18
_SKETCH_SIZE = 2048
_SKETCH_BATCH_SIZE = 512
_KMEANS_ITERATIONS = 6
_CENTROID_SIMILARITY_THRESHOLD = 0.9


class CorpusStatistics(NamedTuple):
    """Corpus-wide counts that keep term weights consistent across shards."""

    n_docs: int
    n_tokens: int
    docs_with_term: np.ndarray


def build_postings(
    terms: np.ndarray, lengths: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document, term, frequency) arrays with one entry per distinct pair, sorted by document and term."""
    key_type = np.int32 if len(lengths) * n_terms < 1 << 31 else np.int64
    keys = np.repeat(np.arange(len(lengths), dtype=key_type) * n_terms, lengths) + terms
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    return *np.divmod(unique_keys, n_terms), frequencies


def _compute_bm25_weights(
    docs: np.ndarray,
    terms: np.ndarray,
    frequencies: np.ndarray,
    lengths: np.ndarray,
    corpus: CorpusStatistics,
) -> np.ndarray:
    idf = np.log1p(
        (corpus.n_docs - corpus.docs_with_term + 0.5) / (corpus.docs_with_term + 0.5)
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * lengths * (corpus.n_docs / corpus.n_tokens)
    )
    return idf[terms] * frequencies * (BM25_K1 + 1) / (frequencies + length_norm[docs])


def score_upper_bounds(
    docs: np.ndarray,
    terms: np.ndarray,
    frequencies: np.ndarray,
    lengths: np.ndarray,
    corpus: CorpusStatistics,
) -> np.ndarray:
    """Return an upper bound on each document's score: the sum of its term weights plus a rounding margin."""
    sums = np.bincount(
        docs,
        _compute_bm25_weights(docs, terms, frequencies, lengths, corpus),
        len(lengths),
    )
    return sums * (1 + 2 * np.finfo(np.float32).eps)


def cluster_term_sets(
    terms: np.ndarray, offsets: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Assign each set of distinct terms, delimited by ``offsets``, to one of at most ``n_clusters`` k-means clusters.

    Grouping similar documents narrows the weight matrix, and grouping similar queries tightens the score bound.
    This is only an optimisation and does not affect scores.
    """

    def build_sketches(rows: np.ndarray) -> np.ndarray:
        sizes = offsets[rows + 1] - offsets[rows]
        sketches = np.zeros((len(rows), _SKETCH_SIZE), np.float32)
        columns = terms.take(concat_ranges(offsets[rows], sizes)) % _SKETCH_SIZE
        sketches[np.repeat(np.arange(len(rows)), sizes), columns] = np.repeat(
            sizes**-0.5, sizes
        )
        return sketches

    all_rows = np.arange(len(offsets) - 1)
    n_batches = math.ceil((len(offsets) - 1) / _SKETCH_BATCH_SIZE)
    sample = build_sketches(all_rows[::n_batches])
    centroids = sample[:: math.ceil(len(sample) / n_clusters)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = (sample @ centroids.T).argmax(axis=1)
        centroids = (labels == np.unique(labels)[:, None]) @ sample
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    merged_labels = (centroids @ centroids.T >= _CENTROID_SIMILARITY_THRESHOLD).argmax(
        axis=1
    )
    batches = np.array_split(all_rows, n_batches)
    return merged_labels[
        np.concatenate(
            [(build_sketches(rows) @ centroids.T).argmax(axis=1) for rows in batches]
        )
    ]


class InvertedIndex:
    """BM25 term weights for a set of documents, built from their concatenated ``terms``.

    Rare terms use sparse posting lists. Common terms use dense rows with one entry per document, which sum faster.
    """

    def __init__(
        self, terms: np.ndarray, lengths: np.ndarray, corpus: CorpusStatistics
    ):
        n_terms = len(corpus.docs_with_term)
        self._n_docs = len(lengths)
        docs, self._terms, frequencies = build_postings(terms, lengths, n_terms)
        self._term_offsets = lengths_to_offsets(
            np.bincount(docs, minlength=self._n_docs)
        )
        weights = _compute_bm25_weights(docs, self._terms, frequencies, lengths, corpus)

        shard_doc_freqs = np.bincount(self._terms, minlength=n_terms)
        self._is_common = shard_doc_freqs > self._n_docs * _DENSE_TERM_RATIO
        self._row_of = np.cumsum(self._is_common) - 1
        is_dense = self._is_common[self._terms]
        self._rows = np.zeros((self._is_common.sum(), self._n_docs), np.float32)
        self._rows[self._row_of[self._terms[is_dense]], docs[is_dense]] = weights[
            is_dense
        ]

        term_order = np.flatnonzero(~is_dense)[
            np.argsort(self._terms[~is_dense], kind="stable")
        ]
        self._list_docs = docs[term_order]
        self._list_weights = weights[term_order]
        self._list_lengths = np.where(self._is_common, 0, shard_doc_freqs)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def scores(self, doc: int) -> np.ndarray:
        """Score every document, using the distinct terms of ``doc`` as the query."""
        query = self._terms[self._term_offsets[doc] : self._term_offsets[doc + 1]]
        posting_idx = concat_ranges(self._list_starts[query], self._list_lengths[query])
        sparse_scores = np.bincount(
            self._list_docs[posting_idx], self._list_weights[posting_idx], self._n_docs
        )
        return sparse_scores + self._rows[
            self._row_of[query[self._is_common[query]]]
        ].sum(axis=0)


class QueryBatch(NamedTuple):
    """Queries scored together. ``asked`` is a boolean mask with a row per entry of ``terms`` and a column per query."""

    terms: np.ndarray
    asked: np.ndarray

    @classmethod
    def of(cls, queries: list[np.ndarray]) -> "QueryBatch":
        flat_terms = np.concatenate(queries).astype(np.intp)
        terms = np.flatnonzero(np.bincount(flat_terms) > 0)
        term_to_row = np.empty(terms[-1] + 1, np.intp)
        term_to_row[terms] = np.arange(len(terms))
        term_mask = np.zeros((len(terms), len(queries)), bool)
        term_mask[
            term_to_row.take(flat_terms),
            np.repeat(np.arange(len(queries)), list(map(len, queries))),
        ] = True
        return cls(terms, term_mask)


class PostingLists(NamedTuple):
    """An index shard that is serialised as a single row and scores external queries.

    ``positions`` holds each document's position in the corpus and ``highest`` its score upper bound. ``docs`` and
    ``weights`` hold the concatenated posting lists of all terms.
    """

    positions: np.ndarray
    lengths: np.ndarray
    highest: np.ndarray
    per_term: np.ndarray
    docs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        positions: np.ndarray,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        corpus: CorpusStatistics,
    ) -> "PostingLists":
        n_terms = len(corpus.docs_with_term)
        docs, terms, _ = postings = build_postings(term_ids, lengths, n_terms)
        weights = _compute_bm25_weights(*postings, lengths, corpus)
        order = np.argsort(terms.astype(term_ids.dtype), kind="stable")
        max_scores = score_upper_bounds(*postings, lengths, corpus)
        return cls(
            positions,
            lengths,
            max_scores,
            np.bincount(terms, minlength=n_terms),
            docs[order],
            weights[order],
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> "PostingLists":
        buffers = [batch[name][row].as_buffer() for name in cls._fields]
        return cls(*map(np.frombuffer, buffers, _storage_dtypes(buffers[0].size // 8)))

    def as_row(self) -> pa.RecordBatch:
        columns = [
            [array.astype(dtype).tobytes()]
            for array, dtype in zip(self, _storage_dtypes(len(self.positions)))
        ]
        return pa.record_batch(columns, self._fields)

    def only(self, doc_mask: np.ndarray) -> "PostingLists":
        """Return a copy of the shard filtered to the documents selected by ``doc_mask``."""
        posting_mask = doc_mask.take(self.docs)
        doc_freqs = np.diff(
            lengths_to_offsets(posting_mask).take(lengths_to_offsets(self.per_term))
        )
        postings = (
            doc_freqs,
            (np.cumsum(doc_mask) - 1).take(self.docs[posting_mask]),
            self.weights[posting_mask],
        )
        return PostingLists(
            self.positions[doc_mask],
            self.lengths[doc_mask],
            self.highest[doc_mask],
            *postings,
        )

    def scorer(
        self, doc_mask: np.ndarray, vocabulary: np.ndarray | None = None
    ) -> Callable[[QueryBatch, ArrayLike], tuple[np.ndarray, np.ndarray]]:
        """Build a function that maps queries and a minimum score to the candidates in ``doc_mask`` and their scores.

        The minimum score can be set per query. A document is pruned only if it cannot reach any threshold, based on
        either the union of all query terms or single-precision scores with an error margin. Scores have one row per
        query. They are summed in double precision and then rounded, so that identical documents tie across shards.
        Passing a ``vocabulary`` saves work; it must contain every query term exactly once.
        """
        doc_idx = np.flatnonzero(doc_mask)
        offsets = lengths_to_offsets(self.per_term)
        vocabulary = np.flatnonzero(self.per_term) if vocabulary is None else vocabulary
        # The matrix product is amortised over many queries, so a lower dense-term threshold pays off.
        is_dense = self.per_term.take(vocabulary) > max(
            len(doc_mask) * _DENSE_TERM_RATIO / 4, 1
        )
        dense_terms = vocabulary[is_dense]
        sparse_terms = vocabulary[~is_dense]
        # Excluded documents map to a scratch row. Non-dense terms map to column 0, which is then overwritten with
        # the sum of the sparse term weights.
        doc_to_row = np.where(doc_mask, np.cumsum(doc_mask) - 1, len(doc_idx))
        term_to_col = np.zeros(len(self.per_term), np.intp)
        term_to_col[dense_terms] = np.arange(len(dense_terms)) + 1
        matrix, shard_terms = np.zeros(
            (len(doc_idx) + 1, len(dense_terms) + 1), np.float32
        ), np.flatnonzero(self.per_term > 0)
        cell_idx = (doc_to_row * matrix.shape[1]).take(self.docs)
        cell_idx += np.repeat(
            term_to_col.take(shard_terms), self.per_term.take(shard_terms)
        )
        matrix.ravel()[cell_idx] = self.weights
        matrix, sparse_idx = matrix[:-1], concat_ranges(
            offsets.take(sparse_terms), self.per_term.take(sparse_terms)
        )
        matrix[:, 0] = np.bincount(
            self.docs.take(sparse_idx), self.weights.take(sparse_idx), len(doc_mask)
        )[doc_idx]
        error_factor = 1 + 2 * matrix.shape[1] * np.finfo(np.float32).eps

        def score_sparse_terms(
            terms: np.ndarray, term_mask: np.ndarray, docs: np.ndarray
        ) -> np.ndarray:
            sums = np.zeros((len(docs) + 1, term_mask.shape[1]))
            sum_rows = np.full(len(doc_mask), len(docs))
            sum_rows[docs] = np.arange(len(docs))
            term_idx, query_idx = np.divmod(
                np.flatnonzero(term_mask), term_mask.shape[1]
            )
            starts = offsets.take(terms).take(term_idx)
            sizes = self.per_term.take(terms).take(term_idx)
            for chunk in bounded_slices(sizes, _POSTINGS_AT_ONCE):
                posting_idx = concat_ranges(starts[chunk], sizes[chunk])
                flat_idx = sum_rows.take(self.docs.take(posting_idx)) * sums.shape[
                    1
                ] + np.repeat(query_idx[chunk], sizes[chunk])
                np.add.at(
                    sums.ravel(), flat_idx, self.weights.take(posting_idx).astype(float)
                )
            return sums[:-1]

        def score_queries(
            queries: QueryBatch, min_score: ArrayLike
        ) -> tuple[np.ndarray, np.ndarray]:
            columns = term_to_col.take(queries.terms)
            thresholds = np.ravel(min_score) / error_factor
            union_query = np.zeros(matrix.shape[1], np.float32)
            union_query[columns] = union_query[0] = 1
            if not len(
                candidates := np.flatnonzero(matrix @ union_query >= thresholds.min())
            ):
                return candidates, np.empty((queries.asked.shape[1], 0), np.float32)

            query_matrix = np.zeros(
                (len(union_query), queries.asked.shape[1]), np.float32
            )
            query_matrix[columns], query_matrix[0] = queries.asked, 0
            rows = (
                matrix
                if len(candidates) == len(matrix)
                else matrix.take(candidates, axis=0)
            )
            sparse_scores = score_sparse_terms(
                queries.terms[columns == 0],
                queries.asked[columns == 0],
                doc_idx[candidates],
            )
            hits = np.flatnonzero(
                (
                    rows @ query_matrix + sparse_scores.astype(np.float32) >= thresholds
                ).any(axis=1)
            )
            scores = rows.take(hits, axis=0).astype(float) @ query_matrix.astype(
                float
            ) + sparse_scores.take(hits, axis=0)
            return doc_idx[candidates][hits], scores.T.astype(np.float32, order="C")

        return score_queries


def _storage_dtypes(n_docs: int) -> tuple[str, ...]:
    """Return the storage dtypes of the :class:`PostingLists` fields, kept narrow because every search reads them."""
    count_dtype = "<u2" if n_docs < 1 << 16 else "<u4"
    return "<i8", "<u4", "<f8", count_dtype, count_dtype, "<f4"
