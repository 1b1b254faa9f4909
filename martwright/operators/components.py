"""Connected components by randomised contraction.

Each iteration labels every node with the minimum-hash node known to be connected to it, then merges
nodes that share a label. The hash changes every iteration, which shrinks even a sorted chain by a
constant factor, so the iteration count is logarithmic (Bögeholz, Brand and Todor, 2020).
Each task runs union-find on its whole partition rather than one hop, saving most later iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from martwright.operators.joins import skew_join
from martwright.session import runs_in_tasks
from martwright.sources.scratch import materialize

# Number of edges each task holds in memory; uses about 100 MB during processing.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` to every ``node`` connected to another by the bigint edges (``a``, ``b``).

    The component ID is the ID of an arbitrary node in the component.
    """
    label_history = []
    for iteration in count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned_edges = (
            edges.repartition(n_partitions, "a", "b")
            if n_partitions > 1
            else edges.coalesce(1)
        )
        labels = materialize(_label_nodes(partitioned_edges, iteration))
        label_history.append(labels)
        if n_partitions == 1:
            break
        edges = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)

    # Later label mappings are smaller, so compose them first and join the largest only once.
    components = label_history.pop()
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "label", components)
    return components.select("node", col("label").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("label").alias("_label")
    )
    relabelled = skew_join(df, label_lookup, [column], "left")
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_nodes(edges: DataFrame, iteration: int) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "a",
        "b",
        f"xxhash64(a, {iteration}) AS a_hash",
        f"xxhash64(b, {iteration}) AS b_hash",
    )
    candidate_labels = hashed_edges.mapInArrow(
        _propose_labels, "node bigint, label bigint, hash bigint"
    )
    return candidate_labels.groupBy("node").agg(min_by("label", "hash").alias("label"))


@runs_in_tasks
def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum-hash node reachable through this partition's edges."""
    if not (edge_batches := list(batches)):
        return
    a, b, a_hash, b_hash = (
        column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    hashes = np.concatenate([a_hash, b_hash])[first_indices]
    hash_order = np.argsort(hashes)
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    left, right = np.argsort(hash_order)[endpoints].reshape(2, -1)

    roots = union_pairs(np.arange(len(nodes)), left, right)
    yield pa.record_batch({"node": nodes, "label": nodes[roots], "hash": hashes[roots]})


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets connected by each pair. ``roots`` maps each index to the smallest index in its set."""
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
