"""Connected components using per-partition union-find and iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.arrays import hash64
from jobloom.llm.documents import join_by_size
from jobloom.session import materialize

EDGES_PER_FOREST = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` must be a materialized DataFrame with columns ``a`` and ``b``.

    In each iteration, every task runs union-find on its edges. A node that appears in several trees
    connects their roots, and those connections become the next iteration's edges. Roots are chosen
    by a hash that is reseeded each iteration, so the graph shrinks by a constant factor regardless
    of partitioning. A high-degree node's edges are split across tasks, and it emits only one row
    per forest.
    """
    mappings = []
    while not edges.isEmpty():
        find_roots = partial(_find_roots, seed=len(mappings), limit=EDGES_PER_FOREST)
        trees = edges.hint("rebalance", "a").mapInArrow(
            find_roots, "node long, root long"
        )
        roots = materialize(
            trees.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        mappings.append(roots.select("node", F.array_min("roots").alias("component")))
        edges = roots.selectExpr("array_min(roots) AS a", "explode(roots) AS b").filter(
            "a != b"
        )

    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, labels))
    return labels


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``df`` that matches a node in ``labels`` with that node's label."""
    joined = join_by_size(
        df, labels.select("node", "component").toDF("component", "label"), "component"
    )
    return joined.withColumn("component", F.coalesce("label", "component")).select(
        *df.columns
    )


def _find_roots(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered, num_edges = [first_batch], first_batch.num_rows
        while num_edges < limit and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_edges += batch.num_rows
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in buffered]
        )
        _, first_indices, codes = np.unique(
            hash64(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = _union_edges(len(nodes), *codes.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def _union_edges(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root, linking larger roots to smaller ones with full path compression."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent
