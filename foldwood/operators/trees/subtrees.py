"""Grow the subtrees of a bucket of small nodes together, level by level, within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwood.operators.batches import factorise_keys, columns_to_matrix
from foldwood.operators.trees.sweep import (
    NodeStats,
    distinct,
    select_int_dtype,
    sum_by_key,
    sweep_splits,
)

NO_SPLIT = -1
# Folds are batched together until their replicated instances reach this count.
INSTANCES_PER_BATCH = 30_000

_PATH_SUFFIXES = pa.array(["F", "T"])
_NO_SEPARATOR = pa.scalar("")


def finish_subtrees(
    cells: pa.Table,
    by: Sequence[str],
    features: Sequence[str],
    folds: Sequence[int] = (0,),
    categorical: Sequence[str] = (),
    max_depth: int | None = None,
) -> Iterator[pa.Table]:
    """Grow the subtrees rooted at the nodes in ``cells``, producing one row per fold and node.

    ``cells`` has the columns of ``WeightedInstances`` plus ``node_path`` and ``_branch``, a mask
    with one digit per fold: 1 if that fold shares the node.
    """
    encoded = _RankEncodedInstances(cells.combine_chunks(), by, features, categorical)
    node = factorise_keys(cells.select([*by, "node_path", "_branch"]))
    branches = cells["_branch"].combine_chunks().dictionary_encode()
    is_shared = (
        np.array([list(mask) for mask in branches.dictionary.to_pylist()]) == "1"
    )
    holdout = cells["held"].combine_chunks()
    holdout_instance = holdout.value_parent_indices().to_numpy()
    holdout_fold, holdout_counts = (
        field.to_numpy() for field in holdout.flatten().flatten()
    )

    def select_fold_instances(fold: int) -> tuple[np.ndarray, ...]:
        indices = np.flatnonzero(is_shared[branches.indices.to_numpy(), fold])
        entries = np.flatnonzero(holdout_fold == fold)
        held_out = sum_by_key(
            holdout_instance[entries], holdout_counts[entries], len(cells)
        )
        return indices, np.full(len(indices), fold, np.int32), held_out[indices]

    folds_per_batch = INSTANCES_PER_BATCH // len(cells) + 1
    for start in range(0, len(folds), folds_per_batch):
        fold_instances = map(
            select_fold_instances, folds[start : start + folds_per_batch]
        )
        indices, fold, held_out = map(np.concatenate, zip(*fold_instances))
        roots = fold.astype(np.int64) * len(cells) + node[indices]
        yield from encoded.grow(indices, fold, held_out, roots, max_depth)


class _RankEncodedInstances:
    """Weighted instances with their feature values and labels encoded as ranks."""

    def __init__(
        self,
        cells: pa.Table,
        by: Sequence[str],
        features: Sequence[str],
        categorical: Sequence[str],
    ):
        self._keys = cells.select(by)
        self._paths = cells["node_path"].chunk(0)
        self._n = cells["n"].to_numpy()
        self._is_categorical = [name in categorical for name in features]
        columns = columns_to_matrix(cells, features)
        values, ranks = zip(
            *(np.unique(column, return_inverse=True) for column in columns)
        )
        self._ranks = np.stack(ranks)
        self._widths = np.array(list(map(len, values)))
        self._values = pa.array(np.concatenate(values))
        self._labels = cells["label"].unique().sort()
        self._label = pc.index_in(cells["label"], self._labels).to_numpy()

    def grow(
        self,
        indices: np.ndarray,
        fold: np.ndarray,
        held_out: np.ndarray,
        roots: np.ndarray,
        max_depth: int | None,
    ) -> Iterator[pa.Table]:
        """Grow subtrees at ``roots`` from the instances at ``indices``; yield a table per level."""
        _, origin, node = np.unique(roots, return_index=True, return_inverse=True)
        keys, group = np.unique(
            node * len(self._labels) + self._label[indices], return_inverse=True
        )
        node_of_group, label = np.divmod(keys, len(self._labels))
        n = (self._n[indices] - held_out).astype(select_int_dtype(self._n.sum()))
        ranks, paths = self._ranks.take(indices, axis=1), self._paths.take(
            indices[origin]
        )
        while len(paths):
            counts = sum_by_key(group, n, len(label))
            totals = (
                sum_by_key(node_of_group, term, len(paths))
                for term in (counts, counts**2)
            )
            stats = NodeStats(node_of_group, counts, *totals)
            feature, split_rank = self._best_questions(group, ranks, n, stats)
            if max_depth is not None:
                feature[pc.binary_length(paths).to_numpy() >= max_depth] = NO_SPLIT

            has_split = feature != NO_SPLIT
            threshold_index = (np.cumsum(self._widths) - self._widths)[
                feature
            ] + split_rank
            yield pa.table(
                {
                    **{
                        name: self._keys[name].take(indices[origin])
                        for name in self._keys.column_names
                    },
                    "fold": fold[origin],
                    "node_path": paths,
                    "feature_index": pa.array(feature, pa.int32(), mask=~has_split),
                    "threshold": self._values.take(
                        pa.array(threshold_index, mask=~has_split)
                    ),
                    "class_counts": self._by_node(stats, label, counts),
                    "held_counts": self._by_node(
                        stats, label, sum_by_key(group, held_out, len(label))
                    ),
                }
            )

            active = np.flatnonzero(has_split[node_of_group][group])
            group = group[active]
            n = n[active]
            held_out = held_out[active]
            node = node_of_group[group]
            ranks = ranks.take(active, axis=1)
            rank = ranks[feature[node], np.arange(len(node))]
            is_ordered = ~np.take(self._is_categorical, feature)
            is_true = (rank == split_rank[node]) | (
                is_ordered[node] & (rank > split_rank[node])
            )
            keys, group = distinct(2 * group + is_true, 2 * len(label))
            node_of_group = (
                2 * (np.cumsum(has_split) - 1)[node_of_group[keys // 2]] + keys % 2
            )
            label = label[keys // 2]
            parents = np.repeat(np.flatnonzero(has_split), 2)
            origin, paths = origin[parents], _build_child_paths(paths.take(parents))

    def _best_questions(
        self, group: np.ndarray, ranks: np.ndarray, n: np.ndarray, stats: NodeStats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split feature and its threshold's rank among the feature values.

        Gains are quantised and must be at least 1. Ties go to the higher feature index.
        """
        best_gain = np.ones(len(stats.rows))
        best_feature = np.full(len(stats.rows), NO_SPLIT)
        best_rank = np.zeros(len(stats.rows), np.int64)
        for feature, (rank, n_values) in enumerate(zip(ranks, self._widths)):
            node, split_rank, gain = sweep_splits(
                group, rank, n, n_values, stats, self._is_categorical[feature]
            )
            np.maximum.at(best_gain, node, gain)
            best_indices = np.flatnonzero(gain == best_gain[node])
            best_feature[node[best_indices]], best_rank[node[best_indices]] = feature, 0
            np.maximum.at(best_rank, node[best_indices], split_rank[best_indices])
        return best_feature, best_rank

    def _by_node(
        self, stats: NodeStats, label: np.ndarray, counts: np.ndarray
    ) -> pa.ListArray:
        """Collect the positive group counts into a ``(label, n)`` list per node, in label order."""
        nonzero = np.flatnonzero(counts)
        nonzero = nonzero[np.argsort(stats.node_of_group[nonzero], kind="stable")]
        sizes = np.bincount(stats.node_of_group[nonzero], minlength=len(stats.rows))
        fields = [self._labels.take(label[nonzero]), counts[nonzero].astype(np.int64)]
        entries = pa.StructArray.from_arrays(fields, ["label", "n"])
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), entries
        )


def _build_child_paths(parent_paths: pa.Array) -> pa.Array:
    """Append F and T alternately to ``parent_paths``, which lists each parent twice in a row."""
    suffixes = _PATH_SUFFIXES.take(np.arange(len(parent_paths)) % 2)
    return pc.binary_join_element_wise(parent_paths, suffixes, _NO_SEPARATOR)
