"""Connected components of a graph with integer nodes.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each pass removes a constant fraction of the nodes in expectation,
regardless of the graph's diameter. The remaining graph is small enough for a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_lookup
from faunaflow.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each node that has an edge to another node.

    `component` is the smallest node in the component. `edges` has two columns, the endpoints of
    each edge. The graph is contracted until at most `edges_per_task` edges remain.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        parents = materialize(_choose_parents(edges, seed=len(contractions)))
        contractions.append(parents)
        parent_edges = join_lookup(edges, parents.toDF("low", "low_parent"), ["low"])
        parent_edges = join_lookup(
            parent_edges, parents.toDF("high", "high_parent"), ["high"]
        )
        edges = _deduplicate_edges(parent_edges.select("low_parent", "high_parent"))

    labels = materialize(
        edges.groupBy().applyInArrow(_label_components, "node bigint, component bigint")
    )
    if not contractions:
        return labels
    for parents in reversed(contractions):
        parent_labels = join_lookup(
            parents, labels.toDF("parent", "component"), ["parent"]
        )
        labels = materialize(
            parent_labels.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_lookup(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest as component"
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of each row's node as `output_col`; isolated nodes use their own id."""
    components = connected_components(edges).toDF(node_col, output_col)
    return join_lookup(df, components, [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node connected to each zero-based node by in-memory (left, right) edges."""
    root = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized_edges = edges.select(
        F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias("high")
    )
    return materialize(normalized_edges.filter("low < high").distinct())


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a parent: the node with the smallest hash among it and its neighbours."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("low", "high")
    ]
    return (
        edges.select(
            F.explode(F.array("low", "high")).alias("node"),
            F.least(*ranked_endpoints).alias("end"),
        )
        .groupBy("node")
        .agg(F.min_by("end.node", "end.rank").alias("parent"))
    )


def _label_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = local_connected_components(*np.split(indices, 2), len(nodes))
    return pa.table({"node": nodes, "component": nodes[roots]})
