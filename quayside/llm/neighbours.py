"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are projected, keyed by several Hilbert curves and range-partitioned into one sort order per curve
(Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves", 2001). Each query scans
the row blocks within a window around its position on each curve, and the candidates are merged and ranked by exact
score. A task processes a range of adjacent blocks, so a query is shuffled once per range rather than once per block.

The window size is tuned automatically: a bounded sample of the queries is answered by brute force, and the window is
sized to reach the target recall on that sample. Clustered vectors need only a narrow window. Unstructured vectors need
one that covers much of the table, which costs as much as a full scan per query.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from quayside.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    group_sorted_batches,
    unpack_lists,
)
from quayside.llm.hilbert import Curve
from quayside.scaling.joins import skew_safe_join
from quayside.scaling.scratch import (
    materialize,
    materialize_with_row_number,
    materialize_with_unique_id,
    materialize_as_parquet,
)
from quayside.scaling.sizing import get_task_count

_MATCHES_SCHEMA = "probe long, ids array<long>, scores array<double>"
_MATCHES_ARROW_SCHEMA = pa.schema(
    {"probe": pa.int64(), "ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())}
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SCORE_BATCH_SIZE = 1 << 20
_STRETCH_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. ``fit_rows`` caps the curve-fitting sample and ``trial_queries`` the window-tuning sample."""

    k: int = 20
    target_recall: float = 0.95
    curves: int = 4
    block_rows: int = 1024
    fit_rows: int = 2000
    trial_queries: int = 250
    seed: int = 0


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result ``rows``, the search ``window`` in rows per side, and the recall measured on the tuning sample."""

    rows: DataFrame
    window: int
    trial_recall: float


@dataclass(frozen=True)
class _Points:
    """The vectors searched by one task. ``shares_id`` flags vectors whose id occurs more than once."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray
    shares_id: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> "_Points":
        ids = batch["id"].to_numpy()
        matrix = _to_matrix(batch["vector"], width)
        _, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
        return cls(ids, matrix, np.linalg.norm(matrix, axis=1), counts[inverse] > 1)

    def __getitem__(self, rows: slice) -> "_Points":
        return _Points(
            self.ids[rows], self.matrix[rows], self.norms[rows], self.shares_id[rows]
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: CurveSearchConfig = CurveSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourSearchResult:
    """Find up to k approximate nearest neighbours for each query, excluding vectors with the query's own id.

    Result rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is the inner product in
    double precision, summed from left to right. Ties are broken by ascending id.

    Rows are ignored if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    Shorter vectors are zero-padded and duplicate rows are dropped. An id with multiple vectors is matched by its
    highest-scoring vector and, as a query, gets one ranking per vector. If either input is empty, so is the result.
    """
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col)
    nodes = materialize_with_unique_id(
        _build_points_and_probes(
            _filter_valid_vectors(vectors, id_col, vector_col), valid_queries, config.k
        )
    )
    norm = expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    agg_exprs = (
        count("*"),
        count_if("is_probe"),
        F.max(F.size("vector")),
        F.max(when(~col("is_probe"), norm)),
    )
    n_nodes, n_probes, width, max_norm = nodes.agg(*agg_exprs).first()
    if n_probes in (0, n_nodes):
        return NeighbourSearchResult(
            valid_queries.sparkSession.createDataFrame([], _RESULT_SCHEMA),
            window=0,
            trial_recall=1.0,
        )

    positions = _rank_on_curves(
        _compute_curve_keys(nodes, config, width, max_norm), n_nodes
    )
    indexed_nodes = materialize_as_parquet(
        nodes.join(positions, "serial"), "curve-places"
    )
    query_vector = col("vector").cast(dict(valid_queries.dtypes)["vector"])
    probes = indexed_nodes.filter("is_probe").select(
        col("serial").alias("probe"), query_vector, "places"
    )
    window, trial_recall = _tune_window(
        indexed_nodes.filter("NOT is_probe"), probes, valid_queries, config, width
    )
    matches = _merge_matches(
        _search_windows(indexed_nodes, window, n_nodes, config, width), config.k + 1
    )

    matches_by_vector = materialize(
        matches.join(probes, "probe").drop("probe", "places")
    )
    top_k_expr = f"slice(filter(arrays_zip(ids, scores), found -> found.ids != id), 1, {config.k})"
    ranked = skew_safe_join(
        valid_queries.distinct(), matches_by_vector, ["vector"], "id"
    ).selectExpr("id", f"posexplode({top_k_expr})")
    rows = ranked.selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )
    return NeighbourSearchResult(rows, window, trial_recall)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _build_points_and_probes(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Union the searchable points with one probe per distinct query vector.

    Among identical vectors, only the k + 1 lowest ids are kept, since no others can appear in a result.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = (
        vectors.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    probes = (
        queries.groupBy("vector")
        .agg(F.min("id").alias("id"))
        .withColumn("is_probe", lit(True))
    )
    return points.selectExpr("id", "vector", "false AS is_probe").unionByName(probes)


def _compute_curve_keys(
    nodes: DataFrame, config: CurveSearchConfig, width: int, max_norm: float
) -> DataFrame:
    """Compute each node's Hilbert ``key`` on each ``curve``, with a ``tie`` column as the tiebreaker."""
    sample = _to_matrix(
        _collect_as_arrow(
            _sample_vectors(nodes.filter("NOT is_probe"), config.fit_rows)
        )["vector"],
        width,
    )
    rng = np.random.default_rng(config.seed)
    # Every other curve ignores vector norms, which keeps a query close to its own cluster.
    curves = [
        Curve.fit(sample, max_norm if i % 2 else None, rng)
        for i in range(config.curves)
    ]

    @arrow_udf("array<long>")
    def hilbert_keys(vectors: pa.Array, is_probe: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, width)
        is_query = is_probe.to_numpy(zero_copy_only=False)
        keys = np.column_stack([curve.keys(matrix, is_query) for curve in curves])
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * len(curves), keys.ravel()
        )

    keys = posexplode(hilbert_keys("vector", "is_probe")).alias("curve", "key")
    return nodes.select(
        "serial", struct(F.hash("vector"), F.hash("id", "is_probe")).alias("tie"), keys
    )


def _rank_on_curves(keys: DataFrame, n_nodes: int) -> DataFrame:
    """Return each node's 0-based position on every curve, in the ``places`` array column."""
    sort_cols = ("curve", "key", "tie")
    sorted_keys = keys.repartitionByRange(
        get_task_count(keys.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    nodes = materialize_with_row_number(sorted_keys.select("serial"), "number").groupBy(
        "serial"
    )
    return nodes.agg(
        expr(
            f"transform(sort_array(collect_list(number)), n -> (n - 1) % {n_nodes}) AS places"
        )
    )


def _tune_window(
    points: DataFrame,
    probes: DataFrame,
    queries: DataFrame,
    config: CurveSearchConfig,
    width: int,
) -> tuple[int, float]:
    """Return the smallest window that meets the target recall on a query sample, and the recall it achieves.

    Samples queries rather than deduplicated probes, so that each vector is weighted by how often it is queried.
    """
    sample = broadcast(_sample_vectors(queries, config.trial_queries))
    trial = materialize(
        probes.join(sample, "vector").withColumnsRenamed(
            {"id": "own_id", "places": "own_places"}
        )
    )
    trial_probes = _collect_as_arrow(trial.select("probe", "vector").distinct())
    probe_ids = trial_probes["probe"].to_numpy()
    matrix = _to_matrix(trial_probes["vector"], width)
    top_k = config.k + 1

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = []
        for batch in batches:
            matches = _exact_knn(probe_ids, matrix, _Points.of(batch, width), top_k)
            top_matches = [_merge_top_k([*top_matches, *matches], top_k)]
        yield from top_matches

    ground_truth = _merge_matches(
        points.select("id", "vector").mapInArrow(scan_partition, _MATCHES_SCHEMA), top_k
    )
    neighbours_expr = f"explode(slice(array_remove(ids, own_id), 1, {config.k})) AS id"
    # Safe to broadcast: there are at most k neighbours per sampled query.
    pairs = materialize(
        trial.join(ground_truth, "probe").selectExpr("own_places", neighbours_expr)
    )
    gaps_df = points.join(broadcast(pairs), "id").selectExpr(
        "array_min(zip_with(places, own_places, (a, b) -> abs(a - b))) AS gap"
    )
    gaps = gaps_df.toArrow()["gap"].to_numpy()
    if not len(gaps):
        return 2 * top_k, 1.0
    window = max(
        2 * top_k, int(np.quantile(gaps, config.target_recall, method="higher"))
    )
    return window, float(np.mean(gaps <= window))


def _search_windows(
    nodes: DataFrame, window: int, n_nodes: int, config: CurveSearchConfig, width: int
) -> DataFrame:
    """Find each probe's top matches per block range, scanning the ``first`` to ``last`` blocks its window overlaps."""
    n_tasks = get_task_count(nodes.sparkSession)
    # A block range need not exceed the window, must fit in task memory, and should be small enough to use every task.
    rows_per_range = min(
        2 * window, _STRETCH_COMPONENTS // width, n_nodes * config.curves // n_tasks
    )
    blocks_per_range = max(1, rows_per_range // config.block_rows)

    exploded = nodes.selectExpr(
        "*",
        f"if(is_probe, {window}, 0) AS reach",
        "posexplode(places) AS (curve, place)",
    )
    with_bounds = exploded.selectExpr(
        "*",
        f"greatest(place - reach, 0) div {config.block_rows} AS first",
        f"least(place + reach, {n_nodes - 1}) div {config.block_rows} AS last",
    )
    assignments = with_bounds.selectExpr(
        "*",
        f"explode(sequence(first div {blocks_per_range}, last div {blocks_per_range})) AS nth",
    ).selectExpr(
        f"nth * {config.curves} + curve AS stretch",
        "if(is_probe, first + last, -1) AS turn",
        "first",
        "last",
        "if(is_probe, serial, id) AS id",
        "vector",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, range_batches in group_sorted_batches(batches, "stretch"):
            yield from _search_block_range(range_batches, width, config.k + 1)

    partitioned = assignments.repartitionById(
        n_tasks, (col("stretch") % n_tasks).cast("int")
    )
    return partitioned.sortWithinPartitions("stretch", "turn", "first").mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )


def _search_block_range(
    range_batches: Iterable[pa.RecordBatch], width: int, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top matches within one block range.

    Points sort first and are buffered in memory. Probes are then streamed, with one ``turn`` per span of blocks.
    """
    points = None
    for group_key, batches in group_sorted_batches(range_batches, "turn"):
        if group_key < 0:
            point_batch = pa.concat_batches(list(batches))
            points = _Points.of(point_batch, width)
            block_ids = point_batch["first"].to_numpy()
        elif points is not None:
            for probes in batches:
                window_slice = slice(
                    *np.searchsorted(
                        block_ids,
                        [probes["first"][0].as_py(), probes["last"][0].as_py() + 1],
                    )
                )
                yield from _exact_knn(
                    probes["id"].to_numpy(),
                    _to_matrix(probes["vector"], width),
                    points[window_slice],
                    top_k,
                )


def _merge_matches(found: DataFrame, top_k: int) -> DataFrame:
    """Merge partial matches into one top-k row per probe. Only the last probe's row is carried over between batches."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            merged = _merge_top_k([*pending, batch], top_k)
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    return (
        found.repartition("probe")
        .sortWithinPartitions("probe")
        .mapInArrow(merge_partition, _MATCHES_SCHEMA)
    )


def _sample_vectors(df: DataFrame, size: int) -> DataFrame:
    return df.select("id", "vector").orderBy(xxhash64("id", "vector")).limit(size)


def _collect_as_arrow(sample: DataFrame) -> pa.RecordBatch:
    return pa.concat_batches(sample.toArrow().to_batches())


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, lengths = unpack_lists(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _exact_knn(
    probe_ids: np.ndarray, queries: np.ndarray, points: _Points, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's top-k points by brute force.

    Matrix multiplication has variable rounding error, so it is only used to select candidates within a tolerance.
    These are rescored with a left-to-right sum, so that a pair gets an identical score in every batch and task.
    """
    if not (n_points := len(points.ids)):
        return
    batch_size = max(1, _SCORE_BATCH_SIZE // n_points)
    n_candidates = min(top_k + points.shares_id.sum(), n_points)
    tolerance = 4 * points.matrix.shape[1] * np.finfo(float).eps * points.norms.max()
    for start in range(0, len(probe_ids), batch_size):
        query_batch = queries[start : start + batch_size]
        approx_scores = query_batch @ points.matrix.T
        thresholds = np.partition(approx_scores, -n_candidates, axis=1)[
            :, -n_candidates
        ] - tolerance * np.linalg.norm(query_batch, axis=1)
        rows, columns = np.nonzero(~(approx_scores < thresholds[:, None]))
        scores = np.zeros(len(rows))
        for query_components, point_components in zip(query_batch.T, points.matrix.T):
            scores += query_components[rows] * point_components[columns]
        yield _select_top_k(probe_ids[start + rows], points.ids[columns], scores, top_k)


def _merge_top_k(found: Iterable[pa.RecordBatch], top_k: int) -> pa.RecordBatch:
    matches = pa.concat_batches([batch.cast(_MATCHES_ARROW_SCHEMA) for batch in found])
    ids, lengths = unpack_lists(matches["ids"])
    return _select_top_k(
        np.repeat(matches["probe"].to_numpy(), lengths),
        ids,
        unpack_lists(matches["scores"])[0],
        top_k,
    )


def _select_top_k(
    probe_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, top_k: int
) -> pa.RecordBatch:
    """Return each probe's top-k distinct ids by descending score, with rows sorted by probe."""
    by_id = np.lexsort((-scores, ids, probe_ids))
    distinct = by_id[
        np.append(True, (np.diff(probe_ids[by_id]) != 0) | (np.diff(ids[by_id]) != 0))
    ]
    ranked = distinct[np.lexsort((-scores[distinct], probe_ids[distinct]))]
    unique_probe_ids, starts, counts = np.unique(
        probe_ids[ranked], return_index=True, return_counts=True
    )
    counts = np.minimum(counts, top_k)
    top_indices = ranked[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[top_indices])
        for values in (ids, scores)
    )
    return pa.record_batch(
        [pa.array(unique_probe_ids), *list_arrays], schema=_MATCHES_ARROW_SCHEMA
    )
