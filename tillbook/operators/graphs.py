"""Connected components and nearest marked node search for graphs with high-degree nodes and arbitrarily long paths."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.operators.relational import join_skewed
from tillbook.tasks import register_pickle_by_value
from tillbook.workspace import materialize, materialize_table

register_pickle_by_value(__name__)

# Approximate maximum number of edges that a task holds in memory at a time.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (`node`, `hub`) with its `component`, identified by one of its members.

    Each task contracts its edges to one root per local component. Roots that share a node form a smaller
    graph, which is contracted in turn. Roots are chosen with a different hash salt at each level, so even a
    long path shrinks by a roughly constant factor and takes a logarithmic number of levels. The final level
    runs once the remaining edges fit in a single task.
    """
    node_type = edges.schema["node"].dataType.simpleString()
    roots_schema = f"node {node_type}, leader {node_type}"
    edges = materialize_table(edges)
    parents_by_level = []
    while edges.count() > edges_per_task:
        contract = partial(_contract_partition, edges_per_task, len(parents_by_level))
        local_roots = materialize(
            edges.hint("rebalance", "hub").mapInPandas(contract, roots_schema)
        )
        parents = local_roots.groupBy("node").agg(*named(component="min(leader)"))
        parents_by_level.append(parents)
        roots_to_merge = local_roots.join(parents, "node").where("leader != component")
        edges = materialize_table(
            roots_to_merge.selectExpr("leader AS node", "component AS hub").distinct()
        )
    last_level = edges.coalesce(1).mapInPandas(
        partial(_contract_partition, edges_per_task, 0), roots_schema
    )
    parents_by_level.append(last_level.toDF("node", "component"))
    components = parents_by_level.pop()
    for parents in reversed(parents_by_level):
        joined = join_skewed(
            parents, components.toDF("component", "merged"), ["component"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "nvl(merged, component) AS component")
        )
    return components


def find_nearest_marked(
    memberships: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find each reachable unmarked `node`'s `nearest` marked node and `hops` to it, breaking ties by smallest name.

    `memberships` has columns `node`, `marked`, `circle` (a clique, whose nodes are all one hop apart) and `component`.
    Small components are searched in memory, many per task. Larger ones use a join-based breadth-first search.
    """
    memberships = materialize(memberships)
    component_stats = memberships.groupBy("component").agg(
        *named(size="count(*)", mixed="some(marked) AND NOT every(marked)")
    )
    mixed_memberships = materialize(
        join_skewed(memberships, component_stats.where("mixed"), ["component"])
    )
    is_small = f"size <= {edges_per_task}"
    counts = mixed_memberships.agg(
        *named(small=f"count_if({is_small})", large=f"count_if(NOT {is_small})")
    ).first()
    num_buckets = max(
        mixed_memberships.sparkSession.sparkContext.defaultParallelism,
        counts.small // edges_per_task,
    )
    small_results = (
        derive_columns(
            mixed_memberships.where(is_small),
            bucket=f"pmod(xxhash64(component), {num_buckets})",
        )
        .groupBy("bucket")
        .applyInPandas(_bfs_in_memory, "node string, hops int, nearest string")
    )
    return (
        small_results.unionByName(
            _bfs_with_joins(mixed_memberships.where(f"NOT {is_small}"))
        )
        if counts.large
        else small_results
    )


def _bfs_with_joins(memberships: DataFrame) -> DataFrame:
    """Run a distributed BFS. Memberships are materialized once; each hop writes only its frontier and visited nodes."""
    memberships = materialize_table(memberships.select("node", "circle", "marked"))
    edges = memberships.drop("marked")
    unmarked = memberships.where("NOT marked")
    frontier = (
        memberships.where("marked")
        .selectExpr("node", "0 AS hops", "node AS nearest")
        .distinct()
    )
    visited = frontier.limit(0)
    while not frontier.isEmpty():
        next_hop_exprs = named(hops="min(hops) + 1", nearest="min(nearest)")
        frontier_cliques = materialize_table(
            join_skewed(edges, frontier, ["node"])
            .groupBy("circle")
            .agg(*next_hop_exprs)
        )
        candidates = (
            join_skewed(unmarked, frontier_cliques, ["circle"])
            .groupBy("node", "hops")
            .agg(*named(nearest="min(nearest)"))
        )
        frontier = materialize_table(candidates.join(visited, "node", "left_anti"))
        visited = materialize_table(visited.unionByName(frontier))
    return visited


def _bfs_in_memory(memberships: pd.DataFrame) -> pd.DataFrame:
    cliques_by_node = defaultdict(list)
    nodes_by_clique = defaultdict(list)
    for node, clique in zip(memberships["node"], memberships["circle"]):
        cliques_by_node[node].append(clique)
        nodes_by_clique[clique].append(node)
    # Enqueue marked nodes in name order, so each node is first visited from the nearest one with the smallest name.
    queue = [
        (node, 0, node)
        for node in sorted(set(memberships["node"][memberships["marked"]]))
    ]
    visited = {node for node, _, _ in queue}
    for node, hops, nearest in queue:
        for clique in cliques_by_node[node]:
            neighbors = set(nodes_by_clique.pop(clique, ())) - visited
            visited |= neighbors
            queue.extend((neighbor, hops + 1, nearest) for neighbor in neighbors)
    return pd.DataFrame(
        [entry for entry in queue if entry[1]], columns=["node", "hops", "nearest"]
    )


def _contract_partition(
    edges_per_task: int, level: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), edges_per_task):
            buffer.append(batch[start : start + edges_per_task])
            if sum(map(len, buffer)) >= edges_per_task:
                yield _find_component_roots(pd.concat(buffer), level)
                buffer = []
    if buffer:
        yield _find_component_roots(pd.concat(buffer), level)


def _find_component_roots(edges: pd.DataFrame, level: int) -> pd.DataFrame:
    """Run vectorized union-find. A node's root (`leader`) is the member of its local component with the lowest hash."""
    codes, nodes = pd.factorize(np.concatenate([edges["node"], edges["hub"]]))
    hash_order = np.argsort(
        pd.util.hash_array(
            pd.util.hash_array(nodes, categorize=False) + np.uint64(level)
        )
    )
    left, right = np.argsort(hash_order)[codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        endpoint_roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame(
        {"node": nodes[hash_order], "leader": nodes[hash_order][parent]}
    )
