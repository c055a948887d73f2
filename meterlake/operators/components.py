"""Connected components by recursive graph contraction.

The edges are range-partitioned into partitions of bounded size, and each task contracts its partition to one root
per component. A node that appears in several partitions links their roots, producing a smaller graph that is
solved recursively. Roots are chosen by node hash, so long paths shrink by a constant factor per level regardless
of node numbering, and no task ever holds an entire component or all edges of a high-degree node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import join_lookup
from meterlake.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per `node` of the undirected edges (`a`, `b`), with a representative member as `component`.

    The first contraction uses all cores regardless of edge count. A single task only handles the remaining graph.
    """
    return _compute_components(
        edges,
        edges_per_task,
        min_tasks=edges.sparkSession.sparkContext.defaultParallelism,
    )


def _compute_components(
    edges: DataFrame, edges_per_task: int, min_tasks: int = 1
) -> DataFrame:
    edges = materialize(edges.select("a", "b"), "edges")
    num_tasks = max(min_tasks, math.ceil(edges.count() / edges_per_task))
    roots = materialize(
        edges.repartitionByRange(num_tasks, "a", "b").mapInPandas(
            _contract, "node long, root long"
        ),
        "roots",
    )
    if num_tasks == 1:
        return roots.withColumnRenamed("root", "component")

    # A node has at most one root per task.
    nodes = roots.groupBy("node").agg(
        F.min("root").alias("root"), F.collect_set("root").alias("roots")
    )
    root_edges = nodes.select(
        F.col("root").alias("a"), F.explode("roots").alias("b")
    ).where(F.col("a") != F.col("b"))
    root_components = _compute_components(
        root_edges.distinct(), edges_per_task
    ).withColumnRenamed("node", "root")
    labelled = join_lookup(
        nodes.drop("roots"), root_components, ["root"], "left", spread_by=["node"]
    )
    return materialize(
        labelled.select("node", F.coalesce("component", "root").alias("component")),
        "components",
    )


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a partition to the lowest-hash member of its local component."""
    arrays = [batch.to_numpy(np.int64) for batch in batches]
    if not arrays:
        return
    edges = np.concatenate(arrays)
    nodes = np.unique(edges)
    nodes = nodes[np.argsort(pd.util.hash_array(nodes), kind="stable")]
    a, b = pd.Index(nodes).get_indexer(edges.ravel()).reshape(-1, 2).T

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pd.DataFrame({"node": nodes, "root": nodes[parent]})
