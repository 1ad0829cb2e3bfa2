"""Connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from panelcast.llm.shuffles import salted_lookup
from panelcast.runtime.workspace import stage

EDGES_PER_TASK = 250_000


def _label_components_locally(edges: pa.Table) -> pa.Table:
    """Label components in memory using hooking and pointer jumping.

    Each round attaches every tree to its smallest neighbour and compresses paths, until no edges
    remain between trees.
    """
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "label": nodes[parent]})


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, salt_column: str
) -> DataFrame:
    joined = salted_lookup(df, labels.toDF(column, "relabelled"), column, salt_column)
    return joined.withColumn(column, coalesce("relabelled", column)).select(*df.columns)


def _label_components(
    edges: DataFrame, edges_per_task: int, level: int = 0
) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its component.

    Nodes are ranked randomly, and each merges into the lowest-ranked of itself and its neighbours.
    This shrinks the graph by a constant factor on average. The graph is always contracted at least
    once, then finished in a single task once at most ``edges_per_task`` edges remain.
    """
    if level > 0 and edges.count() <= edges_per_task:
        grouped = edges.groupBy(lit("all"))
        return stage(
            grouped.applyInArrow(_label_components_locally, "node long, label long"),
            "labels",
        )

    def rank_key(node: str):
        return struct(xxhash64(lit(level), node).alias("rank"), col(node).alias("id"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_key("a"), rank_key("b")).alias("offer"),
    )
    labels = stage(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("label")), "merges"
    )
    partly_relabelled = stage(_relabel(edges, "a", labels, "b"), "edges")
    cross_edges = _relabel(partly_relabelled, "b", labels, "a").filter("a != b")
    contracted = cross_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    parent_labels = _label_components(
        stage(contracted, "edges"), edges_per_task, level + 1
    )
    return stage(_relabel(labels, "label", parent_labels, "node"), "labels")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its smallest reachable node as ``component``."""
    labels = _label_components(stage(edges.select("a", "b"), "edges"), edges_per_task)
    min_nodes = labels.groupBy("label").agg(F.min("node"))
    return _relabel(labels, "label", min_nodes, "node").withColumnRenamed(
        "label", "component"
    )
