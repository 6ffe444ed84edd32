"""Connected components and shortest paths on graphs of any size and diameter.

Edges have the columns ``source`` and ``target`` and must be listed in both directions. Geographic
graphs have long paths, so one Spark job per hop would be slow. Instead, each iteration solves
bounded blocks of edges locally within tasks and shuffles the results between blocks. Each
iteration's output is materialized to shared storage, and its intermediate tables are released.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.operators.ranking import with_position
from epistats.runtime import (
    materialize,
    materialize_and_count,
    release,
    pickle_module_by_value,
)

EDGES_PER_BLOCK = 50_000

pickle_module_by_value(__name__)


def _label_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the lowest-ranked node of its connected component within the block."""
    ranks = np.concatenate([edges["source_rank"], edges["target_rank"]])
    by_rank = np.argsort(ranks)
    codes = np.empty(len(ranks), dtype=np.int64)
    codes[by_rank], nodes = pd.factorize(
        np.concatenate([edges["source"], edges["target"]])[by_rank]
    )
    src, dst = codes, np.roll(codes, len(edges))
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return pd.DataFrame({"node": nodes, "component": nodes[labels]})


def _rebatch(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Regroup a partition's batches into blocks of ``size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pd.concat([buffer, batch])
        while len(buffer) > size:
            yield buffer.iloc[:size]
            buffer = buffer.iloc[size:]
    if buffer is not None:
        yield buffer


def _merge_neighbours(
    edges: DataFrame, seed: int, num_blocks: int, edges_per_block: int
) -> DataFrame:
    """Map each node to a connected representative. Random ranks make many nodes share one."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_label_block, _rebatch(batches, edges_per_block))

    ranks = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("source", "target")
    }
    schema = "node {0}, component {0}".format(dict(edges.dtypes)["source"])
    if num_blocks <= 1:
        return edges.coalesce(1).withColumns(ranks).mapInPandas(label_partition, schema)
    sorted_edges = edges.repartitionByRange(
        num_blocks, "source", "target"
    ).sortWithinPartitions("source")
    representative = F.min_by("component", F.xxhash64("component", F.lit(seed)))
    block_labels = sorted_edges.withColumns(ranks).mapInPandas(label_partition, schema)
    return block_labels.groupBy("node").agg(representative.alias("component"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = edges.join(node_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    cross_edges = edges.where(F.col("new_source") != F.col("new_target"))
    return (
        cross_edges.select("new_source", "new_target")
        .toDF("source", "target")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Assign each ``node`` that has an edge to a ``component``, identified by one of its members.

    Each iteration contracts connected nodes, shrinking the graph by a constant factor; components
    that fit in a block collapse in one step (Łącki, Mirrokni and Włodarczyk, "Connected Components at
    Scale via Local Contractions", 2018).
    """
    (edges, edge_count), mappings = materialize_and_count(edges), []
    for seed in count():
        num_blocks = ceil(edge_count / edges_per_block)
        mappings.append(
            materialize(_merge_neighbours(edges, seed, num_blocks, edges_per_block))
        )
        if num_blocks <= 1:
            break
        contracted, edge_count = materialize_and_count(
            _contract_edges(edges, mappings[-1])
        )
        release(edges)
        edges = contracted
    release(edges)
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _bfs_block(edges: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source breadth-first search from ``starts`` over one block's edges."""
    codes, nodes = pd.factorize(
        np.concatenate([edges["source"], edges["target"], starts["node"]])
    )
    sources, targets, frontier = np.split(codes, [len(edges), 2 * len(edges)])
    targets = targets[np.argsort(sources)]
    degrees = np.bincount(sources, minlength=len(nodes))
    end_offsets = np.cumsum(degrees)
    # Encode each path's cost as one integer that sorts by hops, then by origin.
    origin_codes, origins = pd.factorize(starts["origin"], sort=True)
    max_cost = np.iinfo(np.int64).max
    cost = np.full(len(nodes), max_cost)
    cost[frontier] = starts["hops"].to_numpy(np.int64) * len(origins) + origin_codes
    while len(frontier):
        counts = degrees[frontier]
        offsets = np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
        neighbours = targets[offsets + np.arange(len(offsets))]
        candidate_cost = np.repeat(cost[frontier] + len(origins), counts)
        frontier = np.unique(neighbours[candidate_cost < cost[neighbours]])
        np.minimum.at(cost, neighbours, candidate_cost)
    hops, origin_codes = np.divmod(cost, len(origins))
    return pd.DataFrame({"node": nodes, "hops": hops, "origin": origins[origin_codes]})[
        cost < max_cost
    ]


def _traverse_blocks(blocks: DataFrame, starts: DataFrame) -> DataFrame:
    """Search the blocks that contain ``starts`` and return the shortest path found to each node."""
    active_block_ids = starts.agg(F.collect_set("block")).first()[0]
    block_paths = (
        blocks.where(F.col("block").isin(active_block_ids))
        .groupBy("block")
        .cogroup(starts.groupBy("block"))
        .applyInPandas(_bfs_block, "node string, hops int, origin string")
    )
    return block_paths.groupBy("node").agg(
        F.min(F.struct("hops", "origin")).alias("path")
    )


def shortest_hops_from(
    origins: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` (smallest on ties) and ``hops``.

    ``origins`` has the string column ``node``. Edges with a similar ``locality`` share a block,
    which saves iterations but doesn't affect the result. Each block is written once, to its own
    directory. An iteration reads only blocks with an updated node and writes only updated nodes.
    """
    block_id = F.expr(f"position div {edges_per_block}").alias("block")
    sorted_edges = with_position(edges, ["locality", "source", "target"])
    blocks = materialize(
        sorted_edges.select("source", "target", block_id), folder_column="block"
    )
    block_index = materialize(blocks.selectExpr("source AS node", "block").distinct())
    initial_path = F.struct(
        F.lit(0).alias("hops"), F.col("node").alias("origin")
    ).alias("path")
    frontier, frontier_size = materialize_and_count(
        origins.select("node", initial_path)
    )
    visited = frontier
    while frontier_size:
        starts = materialize(
            frontier.select("node", "path.*").join(block_index, "node")
        )
        candidates = _traverse_blocks(blocks, starts)
        is_dominated = F.expr("node = known_node AND path >= known_path")
        improved = candidates.join(
            visited.toDF("known_node", "known_path"), is_dominated, "left_anti"
        )
        frontier, frontier_size = materialize_and_count(improved)
        visited = visited.union(frontier)
        release(starts)
    release(blocks)
    release(block_index)
    return (
        visited.groupBy("node")
        .agg(F.min("path").alias("path"))
        .select("node", "path.*")
    )
