"""An additive ensemble of regression trees, stored as NumPy arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel threshold for a node with no split: every finite value goes left.
NO_SPLIT = sys.float_info.max
# Trees are traversed in batches of up to this many leaves in total (at least one tree per batch).
_LEAVES_PER_WALK = 512


@dataclass(frozen=True, eq=False)
class Trees:
    """An ensemble of complete binary trees of equal depth, with one row per tree in each array.

    Nodes use heap indexing, with root 1 and children ``2i`` and ``2i + 1``. A row goes right
    if its value for ``features[tree, i]`` exceeds ``thresholds[tree, i]``. ``values`` holds each
    leaf's contribution to the prediction, and ``leaf_rows`` its training row count.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    leaf_rows: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the prediction for each row. All values in ``columns[feature, row]`` must be finite."""
        scores = np.full(columns.shape[1], self.base)
        for values, leaves in zip(self.values, self._leaves(columns)):
            scores += values.take(leaves)
        return scores

    def node_values(self) -> np.ndarray:
        """Return the mean leaf value over the training rows that reach each node, indexed by ``[tree, node]``."""
        sums, counts = (
            np.tile(leaf_totals, 2)
            for leaf_totals in (self.values * self.leaf_rows, self.leaf_rows)
        )
        for node in reversed(range(1, self.values.shape[1])):
            for totals in (sums, counts):
                totals[:, node] = totals[:, 2 * node] + totals[:, 2 * node + 1]
        return sums / np.maximum(counts, 1)

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return feature contributions, indexed by ``[feature, row]``.

        Each change in ``node_values`` along a row's decision paths is attributed to the split feature.
        """
        contributions = np.zeros(columns.shape[::-1])
        n_leaves = self.values.shape[1]
        for features, node_values, leaves in zip(
            self.features, self.node_values(), self._leaves(columns)
        ):
            by_leaf = np.zeros((n_leaves, len(columns)))
            nodes = np.arange(n_leaves, 2 * n_leaves)
            while nodes[0] > 1:
                by_leaf[np.arange(n_leaves), features[nodes // 2]] += (
                    node_values[nodes] - node_values[nodes // 2]
                )
                nodes //= 2
            contributions += by_leaf.take(leaves, axis=0)
        return contributions.T

    def reachable(self, known_features: Sequence[int], rows: np.ndarray) -> np.ndarray:
        """Return a ``[row, tree, leaf]`` mask of the leaves each row can reach given only ``known_features``."""
        padded = np.full(
            (len(rows), max(self.features.max(), *known_features) + 1), np.nan
        )
        padded[:, known_features] = rows
        reached = np.ones((len(rows), len(self.values), 1), bool)
        while (width := reached.shape[2]) < self.values.shape[1]:
            feature_values = padded[:, self.features[:, width : 2 * width]]
            thresholds = self.thresholds[:, width : 2 * width]
            children = reached & ~(feature_values > thresholds), reached & ~(
                feature_values <= thresholds
            )
            reached = np.stack(children, axis=3).reshape(
                len(rows), len(self.values), 2 * width
            )
        return reached

    def cut_points(self, feature: int) -> list[float]:
        """Return a feature's distinct thresholds in ascending order, ending with ``NO_SPLIT``.

        Values between two consecutive thresholds produce the same prediction.
        """
        return np.union1d(self.thresholds[self.features == feature], NO_SPLIT).tolist()

    def to_json(self) -> dict:
        return {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }

    @classmethod
    def from_json(cls, data: dict) -> Trees:
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    @cached_property
    def _splits(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct ``(feature, threshold)`` splits across all trees, and a ``[tree, node]`` index into them."""
        pairs = np.column_stack([self.features.ravel(), self.thresholds.ravel()])
        splits, split_ids = np.unique(pairs, axis=0, return_inverse=True)
        return splits, split_ids.reshape(self.features.shape)

    def _leaves(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one array per tree.

        Trees share most splits, so each distinct split is evaluated once into a bitmask with one bit per row.
        """
        (splits, split_ids), n_rows, n_leaves = (
            self._splits,
            columns.shape[1],
            self.values.shape[1],
        )
        split_masks = np.array(
            [
                np.packbits(columns[int(feature)] > threshold)
                for feature, threshold in splits
            ]
        )
        batch_size = max(1, _LEAVES_PER_WALK // n_leaves)
        for batch in np.split(split_ids, range(batch_size, len(split_ids), batch_size)):
            leaves = np.zeros((len(batch), n_rows), np.min_scalar_type(n_leaves - 1))
            reached = np.full((len(batch), 1, split_masks.shape[1]), 0xFF, np.uint8)
            while (width := reached.shape[1]) < n_leaves:
                right = reached & split_masks[batch[:, width : 2 * width]]
                leaves += leaves + np.unpackbits(
                    np.bitwise_or.reduce(right, axis=1), axis=1, count=n_rows
                )
                reached = np.stack([reached ^ right, right], axis=2).reshape(
                    len(batch), 2 * width, split_masks.shape[1]
                )
            yield from leaves
