"""Near-duplicate detection with SimHash, using a similarity join on a segment-popcount embedding.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its two-bit segments. Flipping a bit
changes one coordinate by one, so the points' Manhattan distance is a lower bound on the fingerprints' Hamming distance.

The range join buckets the points into several unit grids. The axes are split into g groups, and each grid ignores r of
them. Points within Manhattan distance r differ in at most r groups, so they share a cell in at least one grid.
Candidate pairs that share a cell and are within that distance are verified by their exact Hamming distance.

Identical fingerprints are deduplicated first. Skewed cells are split into tiles that are distributed across tasks, and
each task emits only a spanning forest of the edges it finds, so a near-duplicate group is never collected into one
task or expanded into all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from quayside.llm.batches import bounded_slices, release_memory, unpack_lists
from quayside.llm.frames import (
    document_key,
    join_documents,
    let,
    positions,
    extract_words,
)
from quayside.scaling.components import connected_components
from quayside.scaling.joins import skew_safe_join
from quayside.scaling.scratch import materialize, materialize_as_parquet
from quayside.scaling.sizing import get_task_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TILE_ROWS = 256
_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount: (1 + 4 + 1) / 16.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_CHANCE_CELL_MATES = 32


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts are near-duplicates if their fingerprints differ in at most ``max_distance`` bits."""

    shingle_words: int = 4
    max_distance: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < _SEGMENTS:
            raise ValueError(
                f"A shingle needs a word, and the distance must be from 0 to {_SEGMENTS - 1}."
            )


def fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Repeated shingles count each time. A text shorter than one shingle is a single shingle; null or no words gives 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = positions(
            1, greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
        )
        return transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )

    def compute_simhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": _majority_bits(batch["hashes"])}
            )
            release_memory()

    hashes = let(extract_words(col(text_col), WORD_PATTERN), hash_shingles).alias(
        "hashes"
    )
    hashed = docs.select(document_key(id_col, text_col), hashes)
    return hashed.mapInArrow(
        compute_simhashes, f"key {hashed.dtypes[0][1]}, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with null or duplicate ids are grouped
    by their own text; a component with only null ids has a null ``component_id``. Empty input returns no rows.
    """
    members = _assign_components(docs, simhash, id_col, text_col)
    min_ids = materialize(
        members.groupBy("component").agg(
            F.min("key.id").alias("first"), count("*").alias("n")
        )
    )
    with_min_id = skew_safe_join(
        members, min_ids.filter("n > 1"), ["component"], "key", "left"
    )
    return with_min_id.selectExpr(
        "key.id AS doc_id", "fingerprint", "coalesce(first, key.id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged. Ties on both id and text are broken arbitrarily.
    """
    members = _assign_components(docs, simhash, id_col, text_col)
    key_counts = materialize(members.groupBy("component", "key").count())
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"].alias("first")
    representatives = materialize(
        key_counts.groupBy("component")
        .agg(min_key, F.sum("count").alias("n"))
        .filter("n > 1")
    )
    flagged_keys = skew_safe_join(
        key_counts, representatives, ["component"], "key"
    ).selectExpr("key", "key = first AS stays", "count")
    duplicate_keys = materialize(
        flagged_keys.filter("NOT stays OR count > 1").drop("count")
    )

    key = document_key(id_col, text_col)
    deduplicated = join_documents(docs, key, duplicate_keys.select("key"), "left_anti")
    tied_keys = duplicate_keys.filter("stays").select("key")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_documents(docs, key, tied_keys, "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def link_fingerprints(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (source, target) edges with the same connected components as the full near-duplicate graph.

    The input must be materialized and contain distinct ``fingerprint`` values.
    """
    masks = lit(grid_masks(max_distance, distinct_fingerprints.count())).cast(
        "array<long>"
    )
    grid_points = distinct_fingerprints.select(
        "fingerprint",
        _encode_unary_counts(col("fingerprint")).alias("point"),
        explode(masks),
    )
    cells = grid_points.selectExpr("fingerprint", "xxhash64(col, point & col) AS cell")
    block_counts = cells.groupBy("cell").agg(
        ceil(count("*") / TILE_ROWS).alias("blocks")
    )
    with_block_counts = skew_safe_join(
        cells,
        materialize(block_counts.filter("blocks > 1")),
        ["cell"],
        "fingerprint",
        "left",
    )

    # Each pair of blocks in a cell forms a tile. Replicate each point to every tile that includes its block.
    block_expr = "pmod(xxhash64(fingerprint), blocks) AS own"
    block_pairs = with_block_counts.fillna({"blocks": 1}).selectExpr(
        "*", block_expr, "explode(sequence(0, blocks - 1)) AS other"
    )
    tiles = block_pairs.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile", "fingerprint"
    )
    sorted_tiles = tiles.repartition(
        get_task_count(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _align_batches_to_tiles(batches):
            yield _spanning_forest(*complete_tiles, max_distance)

    return sorted_tiles.withColumn(
        "point", _encode_unary_counts(col("fingerprint"))
    ).mapInArrow(find_edges, "source long, target long")


def grid_masks(radius: int, n_points: int) -> list[int]:
    """Return one signed integer bitmask per grid, selecting the axes that the grid uses.

    Larger inputs use more and finer grids to limit random cell collisions. The grid choice does not affect the matches.
    """
    n_groups = radius + 1
    while (
        n_groups < _SEGMENTS
        and n_points * _EQUAL_COUNT_PROBABILITY ** (_SEGMENTS * (1 - radius / n_groups))
        > _CHANCE_CELL_MATES
    ):
        n_groups += 1
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = [sum(subset) for subset in combinations(group_masks, n_groups - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, simhash: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component``, identified by a representative fingerprint."""
    doc_fingerprints = materialize_as_parquet(
        fingerprints(docs, simhash.shingle_words, id_col, text_col), "simhashes"
    )
    edges = link_fingerprints(
        materialize(doc_fingerprints.select("fingerprint").distinct()),
        simhash.max_distance,
    )
    components = materialize(
        connected_components(edges.distinct()).selectExpr(
            "id AS fingerprint", "component"
        )
    )
    members = skew_safe_join(
        doc_fingerprints, components, ["fingerprint"], "key", "left"
    )
    return materialize_as_parquet(
        members.withColumn("component", coalesce("component", "fingerprint")),
        "simhash-groups",
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return the bitwise majority of each hash list, deriving bit counts from a histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    majority = np.zeros((len(hash_lists), 8), np.uint8)
    for row_slice in bounded_slices(
        hash_lists.value_lengths().to_numpy() + 256, 1 << 17
    ):
        hashes, lengths = unpack_lists(hash_lists[row_slice])
        bin_offsets = np.repeat(np.arange(len(lengths)) * 256, lengths)
        for byte_index, values in enumerate(
            hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
        ):
            bit_counts = (
                np.bincount(bin_offsets + values, minlength=len(lengths) * 256).reshape(
                    -1, 256
                )
                @ byte_to_bits
            )
            majority[row_slice, byte_index] = np.packbits(
                2 * bit_counts > lengths[:, None], bitorder="little"
            )
    return pa.array(majority.view("<i8").ravel())


def _encode_unary_counts(bits: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so that Hamming distance equals Manhattan distance."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _align_batches_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of tile-sorted batches, carrying each batch's last tile over so that no tile is split."""
    remainder = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack(
            [
                remainder,
                [batch[name].to_numpy() for name in ("tile", "fingerprint", "point")],
            ]
        )
        complete_tiles, remainder = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete_tiles
    yield remainder


def _spanning_forest(
    tiles: np.ndarray, simhashes: np.ndarray, points: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Merge matching pairs within each tile using union-find, and return one edge per non-root row to its root."""

    def filter_within_radius(
        values: np.ndarray, rows: np.ndarray, offset: int
    ) -> np.ndarray:
        return rows[
            np.bitwise_count((values[rows] ^ values[rows + offset]).view(np.uint64))
            <= radius
        ]

    indices = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - indices - 1
    root, active = indices.copy(), indices
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        active = active[remaining_in_tile[active] >= offset]
        matched = filter_within_radius(
            simhashes, filter_within_radius(points, active, offset), offset
        )
        endpoints = root[np.stack([matched, matched + offset])]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
    return pa.record_batch(
        {
            "source": simhashes[root[root != indices]],
            "target": simhashes[root != indices],
        }
    )
