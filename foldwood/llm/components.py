"""Distributed connected components over an edge list. No component has to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.operators.joins import lookup_join
from foldwood.runtime import checkpoint

EDGE_SCHEMA = "node bigint, parent bigint"
LINKS_PER_FOREST = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``edges`` must match ``EDGE_SCHEMA``, with ``parent < node``. Each iteration contracts every
    partition into a star forest with the same components, then points each node at its grandparent
    (pointer jumping). The edge count never grows, and path lengths halve with each iteration.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node", "parent")
        edges = checkpoint(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        unconverged = checkpoint(_find_unconverged_nodes(edges))
        if not unconverged.count():
            return edges.withColumnRenamed("parent", "root")
        joined = lookup_join(edges, unconverged, ["parent"], "left")
        edges = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add ``smallest``, the minimum ``value_col`` per component. ``nodes`` must be distinct."""
    roots = connected_components(edges)
    rooted = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    rooted = checkpoint(rooted)
    components = rooted.groupBy("root").agg(
        F.min(value_col).alias("smallest"), F.count("*").alias("size")
    )
    components = checkpoint(components.filter("size > 1").drop("size"))
    labelled = lookup_join(rooted, components, ["root"], "left")
    return labelled.withColumn("smallest", F.coalesce("smallest", value_col))


class UnionFind:
    """Vectorised union-find over the given nodes."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the pairs at indices ``left`` and ``right`` of the constructor's ``nodes``."""
        left = self._numbers[left]
        right = self._numbers[right]
        while True:
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.Table:
        """Return an edge from each non-root node to the smallest node in its component."""
        is_child = self._roots != np.arange(len(self._nodes))
        return pa.table(
            {
                "node": self._nodes[is_child],
                "parent": self._nodes[self._roots[is_child]],
            }
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into star forests, buffering a bounded number at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= LINKS_PER_FOREST:
            star_edges = _build_star_edges(buffer)
            # The last node may have more edges in later batches, so carry its edge over.
            yield from star_edges[:-1].to_batches()
            buffer = star_edges[-1:].to_batches()
    if buffer:
        yield from _build_star_edges(buffer).to_batches()


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.Table:
    edges = pa.Table.from_batches(batches)
    union_find = UnionFind(
        np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    )
    union_find.unite(np.arange(len(edges)), len(edges) + np.arange(len(edges)))
    return union_find.links().cast(edges.schema)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with several parents, or both a parent and a child."""
    parent_nodes = edges.select(
        F.col("parent").alias("node"), F.lit(None).alias("parent")
    )
    by_node = edges.union(parent_nodes).groupBy("node")
    node_stats = by_node.agg(
        F.min("parent").alias("grandparent"), F.count("*").alias("n_links")
    )
    unconverged = node_stats.filter("grandparent IS NOT NULL AND n_links > 1")
    return unconverged.select(F.col("node").alias("parent"), "grandparent")
