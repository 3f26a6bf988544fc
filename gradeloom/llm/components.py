"""Connected components of a graph of duplicates."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from gradeloom.llm.staging import checkpoint_rows
from gradeloom.operators.distribution import join_lookup

LINKS_PER_TASK = 2**20


def connected_components(
    input_edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, root) for every non-root node of the materialized edges (a, b).

    The root is the smallest node in a component. Each iteration contracts every partition's edges to stars, then
    points each node at its grandparent (pointer jumping). Edges are partitioned by both endpoints at first and by
    the child afterwards, so the edges of a high-degree node are spread across all tasks.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    partition_hash = xxhash64("node", "root")
    while True:
        partitioned = edges.repartitionById(
            n_tasks, pmod(partition_hash, lit(n_tasks)).cast("int")
        )
        stars = checkpoint_rows(
            partitioned.mapInArrow(_contract_links, "node long, root long")
        )
        parents = stars.select(col("root").alias("node")).distinct()
        by_node = stars.unionByName(parents, allowMissingColumns=True).groupBy("node")
        # A node is unresolved if it has multiple parents, or both a parent and a child.
        unresolved = checkpoint_rows(
            by_node.agg(count("*").alias("n"), F.min("root").alias("above")).filter(
                "n > 1"
            )
        )
        if not unresolved.count():
            return stars
        grandparents = unresolved.select(col("node").alias("root"), "above")
        edges = join_lookup(stars, grandparents, ["root"], ["node"], "left")
        edges = edges.select("node", coalesce("above", "root").alias("root"))
        partition_hash = xxhash64("node")


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges (a, b) to a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[
        merge_labels(np.arange(len(nodes)), endpoints[: len(a)], endpoints[len(a) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the component labels after adding edges (a, b). A label is the smallest index in its component."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        nodes, roots = spanning_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
