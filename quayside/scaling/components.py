"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size. A task contracts each component within its
partition to one root, and a node assigned several roots connects them in the next, smaller graph. Roots are chosen
by a hash reseeded on each iteration, which shrinks even a long chain geometrically (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Edges are range-partitioned by (node, neighbour), so a
high-degree node is split across partitions.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from quayside.scaling.groups import with_group_aggregates
from quayside.scaling.scratch import materialize, materialize_as_parquet

EDGES_PER_TASK = 500_000


def build_shared_key_edges(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Link each row's ``id`` to the minimum id with the same key, giving one edge per row instead of all pairs."""
    with_source = with_group_aggregates(
        df, key, "min(id) AS source", having="n_rows > 1"
    )
    return (
        with_source.filter("id != source")
        .selectExpr("source", "id AS target")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of a (source, target) edge list.

    Returns each node's ``id``, its ``component`` (the minimum id in it) and the component size ``n_nodes``.
    """
    roots = _find_roots(edges, edges_per_task, depth=0)
    components = with_group_aggregates(roots, ["root"], "min(node) AS component")
    return components.selectExpr("node AS id", "component", "n_rows AS n_nodes")


def _find_roots(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    """Return one (node, root) row per node, where connected nodes share the same root."""
    edges = materialize_as_parquet(edges, "edges")
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    undirected = edges.union(edges.select("target", "source")).repartitionByRange(
        n_tasks, "source", "target"
    )
    ranked = undirected.withColumns(
        {f"{col}_rank": xxhash64(lit(depth), col) for col in ("source", "target")}
    )
    local_roots = materialize(
        ranked.mapInArrow(_make_contraction_task(), "node bigint, root bigint")
    )
    if n_tasks == 1:
        return local_roots

    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("chosen"))
    )
    root_edges = (
        local_roots.join(min_roots, "node")
        .filter("root != chosen")
        .selectExpr("chosen AS source", "root AS target")
    )
    merged_roots = _find_roots(
        root_edges.distinct(), edges_per_task, depth + 1
    ).withColumnRenamed("node", "chosen")
    return materialize(
        min_roots.join(merged_roots, "chosen", "left").selectExpr(
            "node", "coalesce(root, chosen) AS root"
        )
    )


def _make_contraction_task() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function. Closures are pickled by value, so executors don't need this package."""

    def contract_partition(batches):
        batches = list(batches)
        if not batches:
            return
        source, target, source_rank, target_rank = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_index, endpoints = np.unique(
            np.concatenate([source, target]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([source_rank, target_rank])[first_index], kind="stable"
        )
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    return contract_partition
