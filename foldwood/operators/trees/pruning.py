"""Reduced-error pruning (Quinlan, 1987): removing splits that do not improve holdout accuracy.

A node keeps its split only if its best subtree classifies more holdout rows correctly than the node
would as a leaf. This is evaluated bottom-up. An unpruned tree can be as large as its training set,
so it is partitioned into pages (subtrees a few levels deep), and all pages at the same depth are
pruned in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.errors import EmptyTrainingSetError
from foldwood.functions.class_counts import (
    get_class_count,
    get_majority_class,
    total_count,
)
from foldwood.operators.batches import group_row_indices
from foldwood.operators.ordering import RowOrder
from foldwood.operators.prepare import drop_incomplete
from foldwood.operators.trees import routing
from foldwood.operators.trees.cells import count_by_chunk, build_fold_instances
from foldwood.operators.trees.classifier import ExactTreeModel
from foldwood.operators.trees.growth import grow_from_instances
from foldwood.operators.trees.splits import feature_name_expr
from foldwood.runtime import checkpoint

TRAIN_FRACTION = Fraction(7, 10)

_SCORE_COLUMNS = ["node_path", "n_correct_before", "n_correct"]
_PRUNING_SCHEMA = (
    "node_path string, n_correct_before bigint, n_correct bigint, asks boolean"
)


def fit_pruned_tree(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    train_share: Fraction = TRAIN_FRACTION,
) -> ExactTreeModel:
    """Fit a tree on the first complete rows ordered by unique ``keys``, and prune it on the rest.

    ``train_share`` is the fraction used for training, with the row count rounded down. See
    ``prune`` for the schema of the model's nodes.
    """
    if not 0 < train_share < 1:
        raise ValueError(
            f"train_share must lie strictly between 0 and 1, not {train_share}"
        )
    df = drop_incomplete(df, ["label", *features])
    order = RowOrder(df, keys)
    n_train = int(order.n_rows * train_share)
    if n_train == 0:
        raise EmptyTrainingSetError()
    # A single fold holds out chunk 0, so assign the later rows to that chunk.
    chunked_df = (
        order.cut_at([n_train])
        .assign(df, "chunk")
        .withColumn("chunk", 1 - F.col("chunk"))
    )
    nodes = grow_from_instances(
        build_fold_instances(count_by_chunk(chunked_df, features), 1, features)
    )
    return ExactTreeModel(
        checkpoint(prune(nodes.select("*", feature_name_expr(features)))), [*features]
    )


def prune(nodes: DataFrame) -> DataFrame:
    """Prune one tree to the smallest subtree that maximises accuracy on its ``held_counts``.

    In addition to the node table columns, each node has its ``prediction``, the training and
    holdout row counts ``n_train`` and ``n_held``, and the number of holdout rows classified
    correctly before pruning (``n_correct_before``) and after it (``n_correct``).
    """
    nodes = checkpoint(
        nodes.withColumn(
            "prediction", get_majority_class(F.col("class_counts"))["label"]
        )
    )
    leaf_score = get_class_count(F.col("held_counts"), F.col("prediction"))
    retained_nodes = _select_retained_nodes(
        nodes.select("node_path", leaf_score, leaf_score).toDF(*_SCORE_COLUMNS)
    )
    return nodes.join(retained_nodes, "node_path").select(
        "node_path",
        *(
            F.when(F.col("asks"), F.col(name)).alias(name)
            for name in ("feature", "threshold")
        ),
        "class_counts",
        "prediction",
        total_count(F.col("class_counts")).alias("n_train"),
        total_count(F.col("held_counts")).alias("n_held"),
        "n_correct_before",
        "n_correct",
    )


def _select_retained_nodes(scores: DataFrame) -> DataFrame:
    """Return the nodes retained after pruning, given the score each would have as a leaf."""
    depth = F.length("node_path")
    n_nodes, max_depth = scores.agg(
        F.count("*"), F.coalesce(F.max(depth), F.lit(0))
    ).first()
    page_levels = (
        routing.PAGE_LEVELS if n_nodes >= 2**routing.PAGE_LEVELS else max_depth + 1
    )
    start_depths = range(0, max_depth + 1, page_levels)
    n_bundles = n_nodes // routing.BUNDLE_NODES + 1

    pages = {}
    for start_depth in reversed(start_depths):
        end_depth = start_depth + page_levels
        page_scores = scores.filter((depth >= start_depth) & (depth < end_depth))
        if end_depth in pages:
            page_scores = page_scores.union(
                pages[end_depth].filter(depth == end_depth).select(*_SCORE_COLUMNS)
            )
        bundled_df = page_scores.withColumn(
            "_bundle", F.pmod(F.xxhash64(_ancestor(start_depth)), F.lit(n_bundles))
        )
        pruned_df = bundled_df.groupBy("_bundle").applyInArrow(
            _prune_pages, _PRUNING_SCHEMA
        )
        pages[start_depth] = checkpoint(pruned_df.filter(depth < end_depth))

    for start_depth in start_depths[1:]:
        parents = pages[start_depth - page_levels].filter(
            F.col("asks") & (depth == start_depth - 1)
        )
        parents = parents.select(F.col("node_path").alias("_parent"))
        is_reachable = _ancestor(start_depth - 1) == F.col("_parent")
        pages[start_depth] = checkpoint(
            pages[start_depth].join(parents, is_reachable, "semi")
        )
    return reduce(DataFrame.union, pages.values())


def _ancestor(depth: int) -> Column:
    return F.substring("node_path", 1, depth)


def _prune_pages(pages: pa.Table) -> pa.Table:
    """Prune pages rooted at the same depth, treating the roots of their child pages as leaves."""
    paths = pages["node_path"].combine_chunks()
    parent_index = (
        pc.index_in(pc.utf8_slice_codeunits(paths, 0, -1), paths)
        .fill_null(0)
        .to_numpy()
    )
    unpruned_scores, best_scores = (
        pages[name].to_numpy().copy() for name in _SCORE_COLUMNS[1:]
    )
    _, *levels = group_row_indices(pc.binary_length(paths).to_numpy())

    is_split = np.zeros(len(paths), bool)
    for level in reversed(levels):
        siblings = level[np.argsort(parent_index[level])].reshape(-1, 2)
        parents = parent_index[siblings[:, 0]]
        split_scores = best_scores[siblings].sum(axis=1)
        unpruned_scores[parents] = unpruned_scores[siblings].sum(axis=1)
        is_split[parents] = split_scores > best_scores[parents]
        best_scores[parents] = np.maximum(best_scores[parents], split_scores)

    is_retained = np.ones(len(paths), bool)
    for level in levels:
        is_retained[level] = (
            is_retained[parent_index[level]] & is_split[parent_index[level]]
        )
    return pa.table(
        [paths, unpruned_scores, best_scores, is_split], [*_SCORE_COLUMNS, "asks"]
    ).filter(is_retained)
