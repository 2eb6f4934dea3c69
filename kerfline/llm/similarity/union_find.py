"""Distributed connected components using per-partition union-find and graph contraction.

Results are *labels*: one ``(node, component)`` row per node, where ``component`` is the smallest
node in the component. That smallest node has no row of its own.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.operators.joins import lookup
from kerfline.workspace import stage

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return staged component labels for ``edges``, which has two node columns of type long.

    Edges are partitioned on both endpoints so that high-degree nodes cause no skew, and each task
    runs union-find on its partition. Every node then takes the smallest root any task assigned it.
    The remaining edges between trees form a smaller graph, which is solved recursively. The node
    count halves at least every two rounds.
    """
    edges = stage(edges.toDF("node", "component"), "links")
    num_partitions = math.ceil(edges.count() / edges_per_task)
    partitioned = (
        edges.repartition(num_partitions, *edges.columns)
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_labels = stage(partitioned.mapInArrow(_union_find, edges.schema), "stars")
    if num_partitions <= 1:
        return local_labels
    roots = _compress_paths(
        local_labels.groupBy("node").agg(F.min("component").alias("component"))
    )
    cross_edges = relabel(
        relabel(local_labels, "node", roots), "component", roots
    ).filter("node != component")
    return compose_labels(
        roots, connected_components(cross_edges.distinct(), edges_per_task)
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup(df, mapping, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def compose_labels(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Merge the components in ``labels`` according to ``coarse_labels`` and stage the result."""
    return stage(
        relabel(labels, "component", coarse_labels).unionByName(coarse_labels), "labels"
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root; each iteration halves the tree height."""
    parents = stage(parents, "parents")
    previous_total = None
    # Parent pointers only ever decrease, so an unchanged sum means they have converged.
    while (
        total := parents.agg(F.sum(F.col("component").cast("decimal(38)"))).first()
    ) != previous_total:
        parents = stage(relabel(parents, "component", parents), "parents")
        previous_total = total
    return parents


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[parent[is_non_root]]}
    )
