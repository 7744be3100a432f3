"""Connected components by iterative graph contraction.

Each iteration labels every node with the lowest-ranked node among itself and its neighbours, then
merges nodes with the same label. Ranks are hashes that change every iteration, so even a long chain
shrinks by a constant factor each time (Lacki, Mirrokni and Wlodarczyk, "Connected Components at
Scale via Local Contractions", 2018). Only the first iteration ranks by node id, which immediately
collapses every component whose nodes are all adjacent to its smallest node. Adjacency lists are
never collected. Once the remaining edge count fits in a task, a single task finishes the work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.operators.joins import null_safe_join
from linkflow.operators.sizes import fits_in_task
from linkflow.runtime import counting, materialise, register_pickle_by_value

register_pickle_by_value(__name__)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where("a <> b").select(*endpoints).distinct()


def _compute_merged_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col) if iteration else F.col(node_col)

    lower_ranked = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_ranked.alias("component")
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", rank("component")).alias("component")
    )


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression, linking each edge's larger root to its smaller one."""
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    nodes, edges = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    yield pa.record_batch([nodes, nodes[parent]], ["node", "component"])


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component id; isolated nodes keep their own id."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_name")
    )
    labelled = null_safe_join(df, labels, [node_col])
    return labelled.withColumn(node_col, F.coalesce("_name", node_col)).drop("_name")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` has bigint columns ``a`` and ``b``. A component's id is the id of one of its nodes.
    """
    edges, edge_count = counting(materialise, edges.select("a", "b").where("a <> b"))
    label_history = []
    while not fits_in_task(edges.sparkSession, edge_count):
        labels = materialise(_compute_merged_labels(edges, len(label_history)))
        label_history.append(labels)
        contracted = relabel(relabel(edges, "a", labels), "b", labels)
        edges, edge_count = counting(materialise, _normalise_edges(contracted))

    components = materialise(
        edges.coalesce(1).mapInArrow(
            _solve_components_locally, "node bigint, component bigint"
        )
    )
    for labels in reversed(label_history):
        components = relabel(labels, "component", components)
    return components
