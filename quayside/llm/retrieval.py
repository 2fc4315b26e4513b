"""Order a corpus that spans multiple index shards using distributed BM25 retrieval.

Several lanes (streams of consecutive sequences) are built together. Each pass broadcasts the seed documents of all
lanes to every shard and merges the shards' top unused documents. The lanes then fill their windows one after another.
A lane whose candidates were all consumed by other lanes retries in the next pass, so each assigned document is the best
remaining match in the whole corpus.

A document is pruned without scoring if its score upper bound rules it out of a seed's top candidates. Each task reads
the documents with the highest upper bounds first, so most seeds can skip its later shards. Every pass still reads all
shards, so the total cost is quadratic in corpus size.

The driver holds one flag per document, plus the seeds and candidates of the current pass. It initially fetches a few
candidates per seed, and fetches more only for lanes that exhaust theirs.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quayside.llm.batches import lengths_to_offsets, release_memory
from quayside.llm.bm25 import PostingLists, QueryBatch, cluster_term_sets
from quayside.scaling.scratch import scratch_folder

# A rank packs a positive score into the high bits and the inverted position into the low bits, so ties are broken in
# favour of the earliest position.
LAST_POSITION = (1 << 32) - 1
_CANDIDATE = np.dtype([("rank", "<i8"), ("length", "<u4")])
# Search depth per pass. A lane that exhausts its candidates retries next pass rather than accepting a worse neighbour.
_LEAST_CANDIDATES = 256
_CANDIDATES_PER_LANE = 4
# Request sizing within a pass. These settings affect performance only, not results.
_FIRST_CANDIDATES = 64
_CANDIDATES_AT_ONCE = 1 << 17
_SEED_BATCH_SIZE = 128
_MIN_SEEDS_PER_GROUP = 12
_WEAK_SCORE = 0.75
_UNMERGED_TASKS = 8
_PLACES_PER_WRITE = 1 << 16
# Write one shard per row group so that readers never load many shards at once.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": "false",
}
# An Arrow batch is flushed as soon as a row takes it past this size, so each batch holds one shard.
_SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "64k"}
# Prevent files from being split or combined, so that shards are read in the order they were written.
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass
class _Lane:
    seed: int | None = None
    filled: int = 0


def store_shards(shards: DataFrame) -> DataFrame:
    """Write :class:`PostingLists` rows to Parquet and read them back so that each task loads one shard at a time.

    Arrow batch size is a session-level setting, so the read uses a new session to leave the caller's config unchanged.
    """
    spark = shards.sparkSession
    path = scratch_folder(spark, "index-shards")
    read_session = spark.newSession()
    shards.write.options(**_SINGLE_ROW_GROUP_OPTIONS).parquet(path, compression="none")
    for name, value in (
        spark.conf.getAll | _SINGLE_ROW_BATCH_CONF | _NO_FILE_SPLIT_CONF
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    return read_session.read.schema(shards.schema).parquet(path)


def place_documents(
    shards: DataFrame,
    queries: DataFrame,
    id_type: np.dtype,
    n_docs: int,
    n_lanes: int,
    window: int,
) -> DataFrame:
    """Assign each document ``position`` a ``lane`` and a token offset (``ahead``) within that lane.

    ``shards`` must come from :func:`store_shards`. ``queries`` provides ``n_tokens`` and ``terms`` for each position,
    with the terms encoded as ``id_type``.
    """
    spark = shards.sparkSession
    path = scratch_folder(spark, "places")
    assignments = _fill_lanes(shards, queries, id_type, n_docs, n_lanes, window)
    while len(
        batch := np.fromiter(islice(assignments, _PLACES_PER_WRITE), (np.int64, 3))
    ):
        table = pa.table(list(batch.T), ["position", "lane", "ahead"])
        spark.createDataFrame(table).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _fill_lanes(
    shards: DataFrame,
    queries: DataFrame,
    id_type: np.dtype,
    n_docs: int,
    n_lanes: int,
    window: int,
) -> Iterator[tuple[int, int, int]]:
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    shards = shards.coalesce(n_cores)
    queries = queries.select("position", "n_tokens", "terms").coalesce(n_cores)
    lanes, used = [_Lane() for _ in range(n_lanes)], np.zeros(n_docs, bool)
    max_depth = max(_LEAST_CANDIDATES, _CANDIDATES_PER_LANE * n_lanes)
    partition_fraction = _max_partition_fraction(shards)
    estimated_depth = 0
    while not used.all():
        cursor = 0
        for lane in (lane for lane in lanes if not lane.filled):
            lane.seed = (
                None if used[cursor:].all() else cursor + int(used[cursor:].argmin())
            )
            cursor = n_docs if lane.seed is None else lane.seed + 1
        seed_list_sql = ", ".join(
            str(lane.seed) for lane in lanes if lane.seed is not None
        )
        seeds = sorted(
            queries.filter(f"position IN ({seed_list_sql})").collect(),
            key=lambda row: row.position,
        )
        terms = {row.position: np.frombuffer(row.terms, id_type) for row in seeds}
        n_tokens = {row.position: row.n_tokens for row in seeds}

        initial_depth = min(
            max(estimated_depth, _FIRST_CANDIDATES),
            max(_CANDIDATES_AT_ONCE // len(terms), 1),
            max_depth,
        )
        candidates = _search(shards, terms, used, initial_depth, partition_fraction)
        while True:
            updated_lanes, assignments, scan_depths = _simulate_pass(
                lanes, n_tokens, candidates, used, window
            )
            truncated_seeds = [
                seed
                for seed in scan_depths
                if len(candidates[seed][0]) == initial_depth < max_depth
            ]
            if (
                all(scan_depths[seed] <= initial_depth for seed in truncated_seeds)
                or len(used) - used.sum() == initial_depth
            ):
                break
            # A lane that advances further consumes other lanes' candidates, so also refetch for nearly exhausted seeds.
            refetch_terms = {
                seed: terms[seed]
                for seed in truncated_seeds
                if 2 * scan_depths[seed] > initial_depth
            }
            candidates |= _search(
                shards, refetch_terms, used, max_depth, partition_fraction
            )

        lanes, estimated_depth = updated_lanes, 2 * max(scan_depths.values())
        used[[position for position, _, _ in assignments]] = True
        del candidates
        release_memory()
        yield from assignments


def _simulate_pass(
    lanes: list[_Lane],
    n_tokens: dict[int, int],
    found: dict[int, tuple[np.ndarray, np.ndarray]],
    used: np.ndarray,
    window: int,
) -> tuple[list[_Lane], list[tuple[int, int, int]], dict[int, int]]:
    """Simulate one pass and return the updated lanes, the document assignments, and each seed's candidate scan depth.

    If a seed's candidates do not fill its window, its scan depth is the number of candidates plus one.
    """
    lanes, used, assignments, scan_depths = (
        [replace(lane) for lane in lanes],
        used.copy(),
        [],
        {},
    )
    for lane_id, lane in enumerate(lanes):
        if not lane.filled:
            if lane.seed is None or used[lane.seed]:
                continue
            assignments.append((lane.seed, lane_id, 0))
            used[lane.seed], lane.filled = True, n_tokens[lane.seed]
        positions, lengths = found[lane.seed]
        scan_depths[lane.seed] = len(positions) + 1
        for rank in map(int, np.flatnonzero(~used[positions])):
            position = int(positions[rank])
            length = int(lengths[rank])
            assignments.append((position, lane_id, lane.filled))
            starts_window = -lane.filled % window < length
            used[position], lane.filled = True, lane.filled + length
            if starts_window:
                scan_depths[lane.seed] = rank + 1
                lane.seed = position
                break
    return lanes, assignments, scan_depths


def _iter_shards_with_unused_docs(
    batches: Iterator[pa.RecordBatch], used_bitmap: np.ndarray
) -> Iterator[tuple[PostingLists, np.ndarray]]:
    """Yield each shard that has unused documents, with a mask of them. ``used_bitmap`` marks the used positions."""
    is_used = np.unpackbits(used_bitmap).view(bool)
    for shard in (
        PostingLists.from_row(batch, row)
        for batch in batches
        for row in range(len(batch))
    ):
        if (unused := ~is_used[shard.positions]).any():
            yield shard, unused


def _max_partition_fraction(shards: DataFrame) -> float:
    """Return the fraction of all shards that are in the largest partition."""
    partition_counts = (
        shards.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0]


def _search(
    shards: DataFrame,
    terms: dict[int, np.ndarray],
    used: np.ndarray,
    depth: int,
    portion: float,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the positions and lengths of each seed's top ``depth`` unused documents across all shards, best first.

    The first attempt limits each task to the most candidates that a fraction ``portion`` of the shards is likely to
    contribute. Seeds for which that limit may have dropped a better candidate are retried at full depth. Seeds are
    queried in batches to keep the collected results small.
    """
    expected_per_task = depth * portion
    initial_limit, results = (
        min(math.ceil(expected_per_task + 5 * math.sqrt(expected_per_task)), depth),
        {},
    )
    for task_limit in (initial_limit, depth):
        pending_seeds = [seed for seed in terms if seed not in results]
        batch_size = max(_CANDIDATES_AT_ONCE // depth * initial_limit // task_limit, 1)
        for start in range(0, len(pending_seeds), batch_size):
            results |= _ask(
                shards,
                {
                    seed: terms[seed]
                    for seed in pending_seeds[start : start + batch_size]
                },
                used,
                depth,
                task_limit,
            )
    return results


def _ask(
    shards: DataFrame,
    terms: dict[int, np.ndarray],
    used: np.ndarray,
    depth: int,
    share: int,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Run one request for :func:`_search`, with each task returning at most ``share`` candidates per seed.

    Only seeds whose top ``depth`` results are guaranteed to be complete are returned.
    """
    sc = shards.sparkSession.sparkContext
    flat_terms = np.concatenate(list(terms.values()))
    offsets = lengths_to_offsets(list(map(len, terms.values())))
    seed_clusters = cluster_term_sets(
        flat_terms, offsets, math.ceil(2 * len(terms) / _SEED_BATCH_SIZE)
    )
    request = sc.broadcast(
        (list(terms), flat_terms, offsets[1:-1], seed_clusters, np.packbits(used))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, all_terms, split_offsets, clusters, used_bitmap = request.value
        best = _search_shards(
            _iter_shards_with_unused_docs(batches, used_bitmap),
            np.split(all_terms, split_offsets),
            clusters,
            share,
        )
        yield pa.record_batch(
            {
                "seed": seeds,
                "found": [row.tobytes() for row in best],
                "floor": _rank_cutoffs(best, share),
            }
        )
        release_memory()

    def merge_seed_results(table: pa.Table) -> pa.Table:
        candidates, cutoff = _merge_candidates(table.to_pylist(), depth)
        return pa.table(
            {
                "seed": table["seed"][:1],
                "found": [candidates.tobytes()],
                "floor": [cutoff],
            }
        )

    results = shards.mapInArrow(search_partition, "seed long, found binary, floor long")
    if sc.defaultParallelism > _UNMERGED_TASKS:
        results = results.groupBy("seed").applyInArrow(
            merge_seed_results, results.schema
        )
    by_seed, merged = defaultdict(list), {}
    for result in results.toArrow().to_pylist():
        by_seed[result["seed"]].append(result)
    for seed, rows in by_seed.items():
        candidates, cutoff = _merge_candidates(rows, depth)
        if not cutoff or (candidates["rank"] >= cutoff).sum() == depth:
            merged[seed] = (
                LAST_POSITION - candidates["rank"].astype(np.uint32),
                candidates["length"].copy(),
            )
    request.destroy()
    return merged


def _search_shards(
    shards: Iterable[tuple[PostingLists, np.ndarray]],
    queries: list[np.ndarray],
    clusters: np.ndarray,
    share: int,
) -> np.ndarray:
    """Return one row per query with its top ``share`` candidates among the shards' unused documents.

    A query skips any shard whose score upper bound is below the query's current score threshold.
    """
    best, batches = np.empty((len(queries), 0), _CANDIDATE), {}
    for shard, unused in shards:
        thresholds = _score_thresholds(best, share)
        if not (
            groups := _group_seeds(
                np.flatnonzero(thresholds <= shard.highest[unused].max()),
                clusters,
                thresholds,
            )
        ):
            continue
        batches = {
            group: batches.get(group) or QueryBatch.of([queries[i] for i in group])
            for group in groups
        }
        vocabulary = np.flatnonzero(
            np.bincount(np.concatenate([batch.terms for batch in batches.values()])) > 0
        )
        scorer = shard.scorer(unused & (shard.highest >= thresholds.min()), vocabulary)
        # Until each row has ``share`` candidates, every query accepts every document.
        previous_best = best
        if best.shape[1] < share:
            best = np.empty(
                (len(best), min(best.shape[1] + unused.sum(), share)), _CANDIDATE
            )
        for rows, batch in zip(map(np.array, batches), batches.values()):
            docs, scores = scorer(batch, thresholds[rows])
            if len(docs):
                ranks = scores.view(np.int32).astype(np.int64) << 32 | (
                    LAST_POSITION - shard.positions[docs]
                )
                candidates = np.empty(scores.shape, _CANDIDATE)
                candidates["rank"], candidates["length"] = ranks, shard.lengths[docs]
                best.view(np.uint8)[rows] = _top_candidates(
                    [previous_best.take(rows, axis=0), candidates], share
                ).view(np.uint8)
        # Free the scorer's matrix, the largest allocation here, before building the next one.
        del scorer
    return best


def _group_seeds(
    seed_indices: np.ndarray, clusters: np.ndarray, thresholds: np.ndarray
) -> list[tuple[int, ...]]:
    """Group ``seed_indices`` by cluster into batches to be scored together.

    Seeds with low score thresholds would make pruning ineffective for their cluster, so they are pooled with the seeds
    of small clusters.
    """
    groups, pooled = [], seed_indices[:0]
    for cluster in np.unique(clusters[seed_indices]):
        members = seed_indices[clusters[seed_indices] == cluster]
        should_pool = (
            thresholds[members] < _WEAK_SCORE * np.median(thresholds[members])
        ) | (len(members) < _MIN_SEEDS_PER_GROUP)
        groups.append(members[~should_pool])
        pooled = np.append(pooled, members[should_pool])
    batches_by_group = (
        np.array_split(group, math.ceil(len(group) / _SEED_BATCH_SIZE))
        for group in (*groups, pooled)
        if len(group)
    )
    return [tuple(batch.tolist()) for batches in batches_by_group for batch in batches]


def _score_thresholds(found: np.ndarray, share: int) -> np.ndarray:
    """Return, per query, the minimum score a document needs to enter the task's top candidates."""
    return (_rank_cutoffs(found, share) >> 32).astype(np.int32).view(np.float32)


def _rank_cutoffs(found: np.ndarray, share: int) -> np.ndarray:
    """Return each query's lowest retained rank, which exceeds all discarded ranks, or zero if its row is not full."""
    return (
        found["rank"].min(axis=1)
        if found.shape[1] == share
        else np.zeros(len(found), np.int64)
    )


def _merge_candidates(results: list[dict], depth: int) -> tuple[np.ndarray, int]:
    """Merge one seed's per-task results into its top ``depth`` candidates, best first, and the highest rank cutoff."""
    candidates = np.frombuffer(
        b"".join(result["found"] for result in results), _CANDIDATE
    )
    return candidates.take(np.argsort(-candidates["rank"])[:depth]), max(
        result["floor"] for result in results
    )


def _top_candidates(arrays: list[np.ndarray], depth: int) -> np.ndarray:
    """Concatenate candidate arrays and return the ``depth`` highest-ranked candidates per row, in arbitrary order."""
    # Structured arrays are much faster to concatenate as raw bytes.
    candidates = np.hstack([array.view(np.uint8) for array in arrays]).view(_CANDIDATE)
    if candidates.shape[1] <= depth:
        return candidates
    row_offsets = lengths_to_offsets(np.full(len(candidates) - 1, candidates.shape[1]))
    return candidates.take(
        np.argpartition(candidates["rank"], -depth)[:, -depth:] + row_offsets[:, None]
    )
