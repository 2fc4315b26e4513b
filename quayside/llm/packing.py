"""Pack related documents into the same training sequence using lexical retrieval.

The first document in a context window is its seed. All of the seed's terms form the query, and its top unused BM25
neighbours across the corpus fill the window. The last neighbour is split at the window boundary, and its remainder
seeds the next window in the same lane (a stream of consecutive sequences).

Terms are token ids, so the corpus statistics fit in one vocabulary-sized array. A corpus that fits in one index shard
uses a single lane and is ordered in a single task. Larger corpora are searched by :mod:`quayside.llm.retrieval`, which
sends each seed to every shard. Only the last sequence of a lane needs padding.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from quayside.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    release_memory,
    group_sorted_batches,
    unpack_bytes,
)
from quayside.llm.bm25 import (
    CorpusStatistics,
    InvertedIndex,
    PostingLists,
    cluster_term_sets,
    score_upper_bounds,
    build_postings,
)
from quayside.llm.retrieval import LAST_POSITION, place_documents, store_shards
from quayside.llm.tokens import Encoder, append_id
from quayside.scaling.scratch import materialize_with_row_number, materialize_as_parquet
from quayside.scaling.sizing import broadcast_if_small, get_task_count

# Each document counts as at least this many tokens when sizing shards, which also caps the documents per shard.
_MIN_LOAD = 64
_SEQUENCES_PER_LANE = 1 << 32
# Keeps padding below 1%.
_WINDOWS_PER_LANE = 100
_MAX_LANES = 512
# Each task sorts one stripe (partition) of documents and splits it into shards, so this caps the task's input size.
_SHARDS_PER_STRIPE = 32
_SHARDS_PER_TIER = 8


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``window`` is the sequence length in tokens. A task indexes about ``shard_tokens`` tokens at a time, but retrieval
    covers all shards.
    """

    end_id: int
    window: int = 2048
    shard_tokens: int = 2_000_000


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    config: PackingConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document chunk.

    Every token of a document, including the appended end token, belongs to exactly one chunk. A chunk has a ``doc_id``,
    its ``start`` within the document's ``doc_tokens`` tokens, its ``length``, its token ``ids`` as little-endian
    uint32, and its ``offset`` in the sequence ``sequence_id``. The result is independent of input order and
    partitioning; ties between neighbours are broken by ascending id.

    Null or empty text is encoded as just the end token. Long documents span consecutive sequences. Every row is packed,
    including duplicates and rows with a null id. Empty input produces an empty result.
    """
    n_terms = max(encoder.n_ids, config.end_id + 1)
    id_type = np.dtype("<u2" if n_terms <= 1 << 16 else "<u4")
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    encoded = _encode_documents(texts, encoder, config.end_id, id_type).withColumn(
        "serial", monotonically_increasing_id()
    )
    encoded = materialize_as_parquet(encoded, "token-ids", {"compression": "zstd"})
    encoded = encoded.withColumn("load", greatest("n_tokens", lit(_MIN_LOAD)))

    n_docs, n_tokens, total_load = encoded.agg(
        count("*"), F.sum("n_tokens"), F.sum("load")
    ).first()
    stats = CorpusStatistics(
        n_docs, n_tokens or 0, _document_frequencies(encoded, n_terms, id_type)
    )
    n_shards = math.ceil((total_load or 0) / config.shard_tokens)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, lane_batches in group_sorted_batches(batches, "lane"):
            lane_offset = 0
            for batch in _rebatch_by_load(lane_batches, config.shard_tokens):
                ids = unpack_bytes(batch["ids"])[0].view(id_type)
                lengths = batch["n_tokens"].to_numpy()
                if n_shards == 1:
                    batch = batch.take(
                        retrieval_order(
                            InvertedIndex(ids, lengths, stats), lengths, config.window
                        )
                    )
                yield _split_into_pieces(
                    batch,
                    id_type,
                    config.window,
                    lane_offset,
                    lane * _SEQUENCES_PER_LANE,
                )
                lane_offset += len(ids)
                release_memory()

    if n_shards > 1:
        with_lanes = _assign_lanes(encoded, stats, config, n_shards, id_type)
        sort_cols = ["ahead"]
    else:
        with_lanes = encoded.withColumn("lane", lit(0))
        sort_cols = ["doc_id", "ids"]
    ordered = with_lanes.repartition(
        get_task_count(docs.sparkSession), "lane"
    ).sortWithinPartitions("lane", *sort_cols)
    numeric_fields = (
        "start long, length long, doc_tokens long, sequence_id long, offset long"
    )
    return ordered.mapInArrow(
        pack_partition, f"doc_id {texts.dtypes[0][1]}, {numeric_fields}, ids binary"
    )


def retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int, lane_offset: int = 0
) -> list[int]:
    """Return document indices in packing order, given that ``lane_offset`` tokens are already packed."""
    penalty = np.zeros(len(lengths))
    order, doc_idx, scores = [], 0, None
    for _ in lengths:
        order.append(doc_idx)
        starts_window = -lane_offset % window < lengths[doc_idx]
        if starts_window or scores is None:
            scores = index.scores(doc_idx) + penalty
        scores[doc_idx] = penalty[doc_idx] = -np.inf
        lane_offset += int(lengths[doc_idx])
        doc_idx = int(scores.argmax())
    return order


def _encode_documents(
    texts: DataFrame, encoder: Encoder, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize each document, append the end token, and store the token ``ids`` as a binary column."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_ids in encoder.encode(batches):
            ids, lengths = append_id(text_ids, end_id)
            binary_ids = _to_binary_array(
                ids.astype(id_type), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": lengths, "ids": binary_ids}
            )

    return texts.mapInArrow(
        encode_partition, f"doc_id {texts.dtypes[0][1]}, n_tokens long, ids binary"
    )


def _document_frequencies(
    encoded: DataFrame, n_terms: int, id_type: np.dtype
) -> np.ndarray:
    """Compute each term's document frequency across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            lengths = batch["n_tokens"].to_numpy()
            for rows in bounded_slices(lengths, 1 << 18):
                _, terms, _ = build_postings(
                    unpack_bytes(batch["ids"][rows])[0].view(id_type),
                    lengths[rows],
                    n_terms,
                )
                counts += np.bincount(terms, minlength=n_terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "n_docs": counts[counts > 0]}
        )

    partial_counts = encoded.select("n_tokens", "ids").mapInArrow(
        count_partition, "term long, n_docs long"
    )
    frequencies = np.zeros(n_terms, np.int64)
    for term, n_docs in partial_counts.groupBy("term").sum("n_docs").collect():
        frequencies[term] = n_docs
    return frequencies


def _assign_lanes(
    encoded: DataFrame,
    stats: CorpusStatistics,
    config: PackingConfig,
    n_shards: int,
    id_type: np.dtype,
) -> DataFrame:
    """Build and search a sharded index to assign each document a ``lane`` and a token offset (``ahead``) within it."""
    if stats.n_docs > LAST_POSITION:
        raise ValueError(f"{stats.n_docs} documents are too many to number in 32 bits.")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, stripe_batches in group_sorted_batches(batches, "stripe"):
            for tier in _rebatch_by_load(
                stripe_batches, _SHARDS_PER_TIER * config.shard_tokens
            ):
                yield from (
                    shard.as_row()
                    for shard in _build_shards(
                        tier, stats, config.shard_tokens, id_type
                    )
                )
                release_memory()

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in (
                batch[rows]
                for rows in bounded_slices(batch["n_tokens"].to_numpy(), 1 << 18)
            ):
                ids = unpack_bytes(docs["ids"])[0].view(id_type)
                lengths = docs["n_tokens"].to_numpy()
                doc_indices, terms, frequencies = postings = build_postings(
                    ids, lengths, len(stats.docs_with_term)
                )
                offsets = lengths_to_offsets(np.bincount(doc_indices))
                docs = docs.drop_columns("ids").append_column(
                    "terms", _to_binary_array(terms.astype(id_type), offsets)
                )
                docs = docs.append_column(
                    "frequencies", _to_binary_array(frequencies.astype("<u4"), offsets)
                )
                yield docs.append_column(
                    "highest", pa.array(score_upper_bounds(*postings, lengths, stats))
                )

    keys = encoded.select("serial", "doc_id", xxhash64("ids").alias("digest")).orderBy(
        "doc_id", "digest"
    )
    positions = materialize_with_row_number(
        keys.select("serial"), "position"
    ).withColumn("position", col("position") - 1)
    numbered = encoded.join(
        broadcast_if_small(materialize_as_parquet(positions, "positions")), "serial"
    ).drop("serial")

    query_schema = "position long, n_tokens long, load long, terms binary, frequencies binary, highest double"
    queries = numbered.select("position", "n_tokens", "load", "ids").mapInArrow(
        compute_term_stats, query_schema
    )
    queries = materialize_as_parquet(queries, "terms")

    # Assign documents round-robin so each stripe samples the corpus evenly, then sort by descending score upper bound.
    n_cores = encoded.sparkSession.sparkContext.defaultParallelism
    n_stripes = min(
        n_cores * math.ceil(n_shards / (n_cores * _SHARDS_PER_STRIPE)), n_shards
    )
    striped = queries.withColumn("stripe", (col("position") % n_stripes).cast("int"))
    striped = striped.repartitionById(n_stripes, "stripe").sortWithinPartitions(
        "stripe", desc("highest"), "position"
    )
    shards = store_shards(
        striped.mapInArrow(
            index_partition,
            ", ".join(f"{name} binary" for name in PostingLists._fields),
        )
    )

    n_lanes = min(
        max(stats.n_tokens // (config.window * _WINDOWS_PER_LANE), 1), _MAX_LANES
    )
    assignments = place_documents(
        shards, queries, id_type, stats.n_docs, n_lanes, config.window
    )
    return numbered.join(broadcast_if_small(assignments), "position")


def _build_shards(
    tier: pa.RecordBatch, stats: CorpusStatistics, max_load: int, id_type: np.dtype
) -> Iterator[PostingLists]:
    """Cluster documents by term similarity and yield shards capped at ``max_load``, ordered by their first document."""
    (terms, byte_lengths), loads = unpack_bytes(tier["terms"]), tier["load"].to_numpy()
    n_clusters = 2 * min(math.ceil(loads.sum() / max_load), _SHARDS_PER_TIER) - 1
    clusters = cluster_term_sets(
        terms.view(id_type),
        lengths_to_offsets(byte_lengths // id_type.itemsize),
        n_clusters,
    )
    # Merge small clusters, since each shard adds overhead to every search.
    clusters[np.bincount(clusters, loads)[clusters] < max_load / 4] = -1
    cluster_members = [
        np.flatnonzero(clusters == cluster) for cluster in np.unique(clusters)
    ]
    for doc_indices in sorted(
        (
            members[rows]
            for members in cluster_members
            for rows in bounded_slices(loads[members], max_load)
        ),
        key=np.min,
    ):
        docs = tier.take(doc_indices)
        ids = np.repeat(
            unpack_bytes(docs["terms"])[0].view(id_type),
            unpack_bytes(docs["frequencies"])[0].view("<u4"),
        )
        yield PostingLists.of(
            docs["position"].to_numpy(), ids, docs["n_tokens"].to_numpy(), stats
        )


def _rebatch_by_load(
    batches: Iterable[pa.RecordBatch], max_load: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, starting a new batch when the total load would exceed ``max_load``."""
    buffer, buffered_load = [], 0
    for batch in batches:
        loads = batch["load"].to_numpy()
        for rows in bounded_slices(loads, max_load):
            if buffer and buffered_load + loads[rows].sum() > max_load:
                yield pa.concat_batches(buffer)
                buffer, buffered_load = [], 0
            buffer.append(batch[rows])
            buffered_load += loads[rows].sum()
    yield pa.concat_batches(buffer)


def _split_into_pieces(
    batch: pa.RecordBatch,
    id_type: np.dtype,
    window: int,
    lane_offset: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Concatenate documents starting at ``lane_offset`` and split into chunks at document and window boundaries."""
    lengths = batch["n_tokens"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    boundaries = np.union1d(
        offsets, np.arange(-lane_offset % window, offsets[-1], window)
    )
    doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    sequence_indices, sequence_offsets = np.divmod(
        lane_offset + boundaries[:-1], window
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": boundaries[:-1] - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": sequence_offsets,
            "ids": _to_binary_array(
                unpack_bytes(batch["ids"])[0].view(id_type).astype("<u4"), boundaries
            ),
        }
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose elements are the raw bytes of ``values`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
