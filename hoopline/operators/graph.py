"""Iterative graph algorithms that materialize each iteration and run until convergence.

Within an iteration, each task traverses entire paths in its own bounded subgraph.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import skew_safe_join
from hoopline.operators.ordered import running_totals
from hoopline.sources.scratch import materialize

EDGES_PER_BLOCK = 200_000

_UNREACHED_DEPTH = 2**31 - 1
_ROOTS_SCHEMA = "node long, root long, rank long"


def _relax(block: pa.Table) -> pa.Table:
    """Relax a block's edges from its open nodes and emit candidate depths for external nodes."""
    nodes, targets = (block[name].combine_chunks() for name in ("node", "targets"))
    adjacency = pa.ListArray.from_arrays(
        targets.offsets, pc.index_in(targets.values, nodes)
    )
    depths, is_changed = (np.array(block[name]) for name in ("depth", "is_open"))
    frontier = np.flatnonzero(is_changed)
    while len(frontier):
        neighbours = adjacency.take(frontier)
        new_depths = np.repeat(depths[frontier] + 1, neighbours.value_lengths())
        target_idx = neighbours.flatten().fill_null(-1).to_numpy()
        is_shorter = (target_idx >= 0) & (new_depths < depths[target_idx])
        np.minimum.at(depths, target_idx[is_shorter], new_depths[is_shorter])
        frontier = np.unique(target_idx[is_shorter])
        is_changed[frontier] = True

    sources = pc.list_parent_indices(targets).to_numpy()
    is_outgoing = is_changed[sources] & np.array(adjacency.flatten().is_null())
    return pa.table(
        {
            "node": pa.concat_arrays(
                [nodes.filter(is_changed), targets.flatten().filter(is_outgoing)]
            ),
            "depth": np.append(depths[is_changed], depths[sources[is_outgoing]] + 1),
            "is_open": np.repeat([False, True], [is_changed.sum(), is_outgoing.sum()]),
        }
    )


def breadth_first_depths(
    nodes: DataFrame,
    key: str,
    targets: Column,
    is_start: Column,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Add each node's ``depth``: its shortest distance from a start node, or null if unreachable.

    ``nodes`` has one row per ``key``, and ``targets`` is its adjacency list. Nodes are partitioned
    by key into blocks of about ``edges_per_block`` edges. Each iteration processes only blocks in
    which another block lowered a depth, so the iteration count depends on how often paths cross
    block boundaries rather than on path length.
    """
    graph = nodes.select(
        F.col(key).alias("node"),
        F.coalesce(targets, F.array()).alias("targets"),
        F.when(is_start, 0).otherwise(_UNREACHED_DEPTH).alias("depth"),
    )
    with_totals = running_totals(graph, {"through": F.size("targets") + 1}, ["node"])
    graph = materialize(
        with_totals.selectExpr(
            *graph.columns, f"through div {edges_per_block} AS block"
        )
    )
    state = graph.select(
        "node", "block", "depth", (F.col("depth") == 0).alias("is_open")
    )
    while not (active := state.filter("is_open")).isEmpty():
        min_depths = (
            graph.drop("depth")
            .join(active.select("block").distinct(), "block", "left_semi")
            .join(state.drop("block"), "node")
            .groupBy("block")
            .applyInArrow(_relax, state.drop("block").schema.toNullable())
            .groupBy("node")
            .agg(F.min(F.struct("depth", "is_open")).alias("best"))
        )
        closed_state = F.struct("depth", F.lit(False).alias("is_open"))
        merged = state.join(min_depths, "node", "left").withColumn(
            "best", F.least(closed_state, "best")
        )
        state = materialize(merged.select("node", "block", "best.*"))
    depth = F.nullif(F.col("depth"), F.lit(_UNREACHED_DEPTH)).alias("depth")
    return nodes.join(state.select(F.col("node").alias(key), depth), key, "left")


def min_connected_nodes(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest zero-based node index in each node's component, given edges ``a``-``b``."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _local_roots(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within an edge batch."""
    nodes, first_idx, endpoint_idx = np.unique(
        np.concatenate([batch["a"], batch["b"]]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])[first_idx]
    rank_order = np.argsort(ranks, kind="stable")
    root = min_connected_nodes(
        len(nodes), *np.split(np.argsort(rank_order)[endpoint_idx], 2)
    )
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    return pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in an edge list of longs ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges a node into
    the lowest-hashed node known to be reachable from it, so the graph is expected to shrink by a
    constant factor regardless of topology. Tasks traverse entire paths within their own edge
    batches, so few iterations are needed when connected nodes have nearby IDs.
    """
    root_mappings = []
    while True:
        ranks = {
            f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(len(root_mappings)))
            for endpoint in "ab"
        }
        roots = materialize(
            edges.repartitionByRange("a", "b")
            .sortWithinPartitions("a", "b")
            .withColumns(ranks)
            .mapInArrow(lambda batches: map(_local_roots, batches), _ROOTS_SCHEMA)
        )
        root_mappings.append(
            roots.groupBy("node").agg(F.min(F.struct("rank", "root"))["root"])
        )
        edges = _relabel(
            _relabel(roots, "node", root_mappings[-1]), "root", root_mappings[-1]
        )
        edges = materialize(
            edges.filter("node != root").select("node", "root").distinct()
        )
        if edges.isEmpty():
            break
        edges = edges.toDF("a", "b")

    labels = root_mappings.pop().toDF("node", "component")
    while root_mappings:
        labels = _relabel(
            root_mappings.pop().toDF("node", "component"), "component", labels
        )
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, keeping nodes missing from ``labels``."""
    joined = skew_safe_join(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
