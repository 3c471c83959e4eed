"""Route rows to the leaves of the trees in a node table.

A join per level would shuffle the rows once for each level of the deepest tree. Instead, rows and
nodes are cogrouped once, in groups of bounded size: the rows of a skewed tree are salted into
slices, and its nodes are replicated to each slice. A tree too large for one task is split into
pages of a few levels, which its rows traverse in successive passes. A single tree that fits in one
page is broadcast, so its rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwood.functions.expressions import array_literal
from foldwood.operators.batches import columns_to_matrix, lookup_row_indices
from foldwood.operators.joins import SLICE_KEYS, lookup_join, add_salt_keys
from foldwood.runtime import checkpoint

# A page of this many levels has fewer than 2**PAGE_LEVELS nodes; a smaller tree is one page.
PAGE_LEVELS = 16
BUNDLE_NODES = 2_048
SLICE_ROWS = 250_000
# Target partition size, and maximum slice size, when partitions are sized by row count.
PARTITION_ROWS = 125_000

_LEAF, _UNKNOWN_FEATURE = -2, -1


class TreeRouter:
    """Routes rows to the leaves of one tree per ``by`` group and appends ``leaf_columns``.

    ``nodes`` is read more than once, so checkpoint it first if it is expensive to compute.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str],
        by: Sequence[str] = (),
        leaf_columns: Sequence[str] = (),
    ):
        sizes = nodes.groupBy(*by).agg(
            F.count("*").alias("_nodes"), F.max(F.length("node_path")).alias("_depth")
        )
        stats = sizes.agg(F.sum("_nodes"), F.max("_nodes"), F.max("_depth")).first()
        n_nodes, max_tree_size, self._depth = (stat or 0 for stat in stats)
        self._large_trees = None
        if max_tree_size >= 2**PAGE_LEVELS:
            self._large_trees = checkpoint(
                sizes.where(F.col("_nodes") >= 2**PAGE_LEVELS)
            )
        self._bundles = n_nodes // BUNDLE_NODES + 1

        position = F.array_position(array_literal(features, "string"), F.col("feature"))
        self._nodes = nodes.select(
            *by,
            "node_path",
            F.coalesce(position - 1, F.lit(_LEAF)).alias("_feature"),
            F.col("threshold").alias("_threshold"),
            *leaf_columns,
        )
        self._by = list(by)
        self._leaf_schema = nodes.selectExpr(
            "node_path AS leaf_path", *leaf_columns
        ).schema
        self._open = partial(_PageArrays, list(by), list(features), list(leaf_columns))

    def pin(self) -> None:
        """Checkpoint the prepared nodes for reuse across many batches."""
        self._nodes = checkpoint(self._nodes)

    def route(
        self, df: DataFrame, rows_per_tree: int | None = None, n_rows: int | None = None
    ) -> DataFrame:
        """Add ``leaf_path`` and the leaf columns to rows, which must have an id or be distinct.

        The new columns are null if traversal hits a missing node, an unknown feature, or a missing
        value or threshold. Missing values in features that are not tested on a row's path are
        ignored. If all trees get about the same number of rows, pass ``rows_per_tree`` to skip the
        scan that counts them. If given, ``n_rows`` determines the cogroup's partition count.
        """
        # ``_page`` is the root path of the next page that a row will traverse.
        df = df.withColumn("_page", F.lit(""))
        schema = StructType([*df.schema, *self._leaf_schema]).toNullable()
        all_levels = range(self._depth + 1)
        if self._large_trees is None and not self._by:
            routed_dfs = [self._walk_in_place(df, schema)]
        elif self._large_trees is None:
            routed_dfs = [
                self._walk(df, self._nodes, schema, all_levels, n_rows, rows_per_tree)
            ]
        elif not self._by:
            routed_dfs = list(self._walk_page_by_page(df, self._nodes, schema, n_rows))
        else:
            small, large = zip(*map(self._small_and_large, (df, self._nodes)))
            routed_dfs = [self._walk(*small, schema, all_levels, n_rows, rows_per_tree)]
            routed_dfs += self._walk_page_by_page(*large, schema, n_rows)
        return reduce(DataFrame.unionByName, routed_dfs).drop("_page")

    def _small_and_large(self, df: DataFrame) -> list[DataFrame]:
        joined = lookup_join(df, self._large_trees, self._by, "left")
        is_small = F.isnull("_nodes")
        return [
            joined.where(condition).select(*df.columns)
            for condition in (is_small, ~is_small)
        ]

    def _walk_page_by_page(
        self, df: DataFrame, nodes: DataFrame, schema: StructType, n_rows: int | None
    ) -> Iterator[DataFrame]:
        for start_depth in range(0, self._depth + 1, PAGE_LEVELS):
            levels = range(start_depth, start_depth + PAGE_LEVELS)
            routed = checkpoint(self._walk(df, nodes, schema, levels, n_rows))
            is_pending = F.length("_page").eqNullSafe(start_depth + PAGE_LEVELS)
            df = routed.where(is_pending).select(*df.columns)
            yield (
                routed.where(~is_pending)
                if start_depth + PAGE_LEVELS <= self._depth
                else routed
            )

    def _walk_in_place(self, df: DataFrame, schema: StructType) -> DataFrame:
        nodes = self._nodes.withColumn("_page", F.lit("")).toArrow()
        broadcast_nodes = df.sparkSession.sparkContext.broadcast(nodes)
        load_pages = self._open
        arrow_schema = to_arrow_schema(schema)

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = load_pages(broadcast_nodes.value)
            for batch in batches:
                yield from tree.walk(pa.table(batch), arrow_schema).to_batches()

        return df.mapInArrow(route_partition, schema)

    def _walk(
        self,
        df: DataFrame,
        nodes: DataFrame,
        schema: StructType,
        levels: range,
        n_rows: int | None,
        rows_per_tree: int | None = None,
    ) -> DataFrame:
        nodes = nodes.where(F.length("node_path").between(levels[0], levels[-1]))
        nodes = nodes.withColumn("_page", F.substring("node_path", 1, levels[0]))
        load_pages = self._open
        arrow_schema = to_arrow_schema(schema)

        def route_group(group_rows: pa.Table, group_nodes: pa.Table) -> pa.Table:
            return load_pages(group_nodes).walk(group_rows, arrow_schema)

        keys, counts = [*self._by, "_page"], None
        if rows_per_tree is not None:
            counts = nodes.where("node_path = ''").withColumn(
                "n", F.lit(max(rows_per_tree, 1))
            )
        slice_rows = SLICE_ROWS if n_rows is None else min(SLICE_ROWS, PARTITION_ROWS)
        salted_dfs = add_salt_keys(
            df, nodes, keys, self._bundles, slice_rows, counts=counts
        )
        if n_rows is not None:
            n_partitions = _choose_partition_count(df.sparkSession, n_rows)
            salted_dfs = [
                side.repartition(n_partitions, *SLICE_KEYS) for side in salted_dfs
            ]
        row_groups, node_groups = (side.groupBy(*SLICE_KEYS) for side in salted_dfs)
        return row_groups.cogroup(node_groups).applyInArrow(route_group, schema)


def _choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for cogrouping ``n_rows`` rows with their nodes.

    Above the bypass merge threshold, Spark buffers a task's shuffle output in memory, so the count
    exceeds that threshold only if the session's shuffle partition setting already does.
    """
    sc = spark.sparkContext
    target = max(sc.defaultParallelism, n_rows // PARTITION_ROWS)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        target
        if shuffle_partitions > bypass_threshold
        else min(target, bypass_threshold)
    )


class _PageArrays:
    """Tree pages stored as arrays within a task. A sentinel node represents all missing nodes."""

    def __init__(
        self, by: list[str], features: list[str], extras: list[str], nodes: pa.Table
    ):
        self._by = by
        self._features = features
        self._absent = nodes.num_rows
        self._leaves = nodes.select(["node_path", *extras]).rename_columns(
            ["leaf_path", *extras]
        )
        self._feature = np.append(nodes["_feature"].to_numpy(), _UNKNOWN_FEATURE)
        self._threshold = nodes["_threshold"].to_numpy()

        keys = nodes.select([*by, "node_path"])
        paths = (
            pc.binary_join_element_wise(keys["node_path"], suffix, "")
            for suffix in "FT"
        )
        children = pa.concat_tables(
            keys.set_column(len(by), "node_path", path) for path in paths
        )
        self._child_path = children["node_path"]
        self._child = lookup_row_indices(keys, children)

        page_roots = np.flatnonzero(
            pc.equal(nodes["node_path"], nodes["_page"]).to_numpy()
        )
        self._entrances, self._entered = keys.take(page_roots), np.append(
            page_roots, self._absent
        )

    def walk(self, rows: pa.Table, schema: pa.Schema) -> pa.Table:
        """Route all rows level by level. Rows that exit a page get their next path as ``_page``."""
        node = self._entered[
            lookup_row_indices(self._entrances, rows.select([*self._by, "_page"]))
        ]
        last_edge = np.full(rows.num_rows, -1)
        values = columns_to_matrix(rows, self._features)
        active = np.arange(rows.num_rows)
        while (active := active[self._feature[node[active]] >= 0]).size:
            current = node[active]
            value = values[self._feature[current], active]
            threshold = self._threshold[current]
            is_true = value >= threshold
            is_comparable = is_true | (value < threshold)
            active = active[is_comparable]
            edge = (current + self._absent * is_true)[is_comparable]
            node[active], last_edge[active] = self._child[edge], edge

        exited_page = (node == self._absent) & (last_edge >= 0)
        leaves = self._leaves.take(pa.array(node, mask=self._feature[node] != _LEAF))
        columns = dict(
            zip(rows.column_names + leaves.column_names, rows.columns + leaves.columns)
        )
        columns["_page"] = self._child_path.take(pa.array(last_edge, mask=~exited_page))
        return pa.table(columns, schema)
