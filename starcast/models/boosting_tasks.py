"""Executor-side NumPy routines that process blocks of rows for ``boosting``.

The bins of all features share one global index, so a split is a single number: the last bin that goes
left. Aggregated statistics (``tallies``) are complex numbers, with the residual sum in the real part and
the row count in the imaginary part. Residuals are quantized to multiples of ``RESOLUTION``, so their sums
are exact and results do not depend on partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa

# Each row is a data block for the fits sharing ``held_out`` or, if ``fit`` is set, one task's statistics for that fit.
ROW_SCHEMA = "fit int, tallies binary, held_out int, n_train int, codes binary, residuals binary, nodes binary"
RESOLUTION = 2.0**-20
_BLOCK_ROWS = 30_000
_BATCHES_PER_BLOCK = 3
# A joint histogram has one cell per feature code and node code. These limits keep it in the CPU cache.
_FEATURE_CODES = 128
_NODE_CODES = 256
# With this many rows per node, a vectorized comparison per node is faster than looking up each row's split.
_ROWS_TO_COMPARE = 800

Batches = Iterator[pa.RecordBatch]


class Binning:
    """The bin layout of all features. Each feature has one more bin than it has ``edges``.

    Features with few bins are bundled under a joint code, so one histogram update covers them all.
    Blocks store features only as these codes.
    """

    def __init__(self, edges: Mapping[str, Sequence[float]]) -> None:
        self.edges = edges
        self.sizes = np.array(
            [len(feature_edges) + 1 for feature_edges in edges.values()]
        )
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.features = np.repeat(np.arange(len(edges)), self.sizes)
        self.bundles = _bundle_keys(
            dict(enumerate(self.sizes.tolist())), _FEATURE_CODES
        )
        widths = [int(self.sizes[bundle].prod()) for bundle in self.bundles]
        *self.first_codes, self.n_codes = np.cumsum([0, *widths])
        self.width = max(widths)
        self.dtype = np.min_scalar_type(max(widths))
        self.bundle_of, self.strides = np.zeros((2, len(edges)), np.intp)
        for index, bundle in enumerate(self.bundles):
            self.bundle_of[bundle], self.strides[bundle] = (
                index,
                widths[index] // self.sizes[bundle].cumprod(),
            )

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Encode ``bins[feature, row]`` as ``codes[bundle, row]``."""
        by_bundle = [
            sum(self.strides[feature] * bins[feature] for feature in bundle)
            for bundle in self.bundles
        ]
        return np.array(by_bundle, self.dtype)

    def goes_right(self, splits: np.ndarray) -> np.ndarray:
        """Return a ``[split, code]`` mask of the codes that go right, for the bundle containing the split's feature."""
        features = self.features[splits, None]
        bins = np.arange(self.width) // self.strides[features] % self.sizes[features]
        return self.firsts[features] + bins > splits[:, None]

    def by_bin(self, by_code: np.ndarray) -> np.ndarray:
        """Convert histograms indexed by ``[node, code]`` to histograms indexed by ``[node, bin]``."""
        by_feature = {}
        for bundle, stats in zip(
            self.bundles, np.split(by_code.T.copy(), self.first_codes[1:])
        ):
            by_feature.update(zip(bundle, _marginal_sums(stats, self.sizes[bundle])))
        return np.concatenate([by_feature[feature] for feature in sorted(by_feature)]).T


@dataclass(frozen=True)
class PassPlan:
    """The work for one fit in one pass. There is an unfinished tree at each of ``levels``; the root is level 0.

    ``splits`` and ``estimates`` are indexed by node, and each level belongs to a different tree. An estimate is the
    tree's output if that node were a leaf. ``open_nodes`` lists the nodes that need a histogram, in ascending order.
    """

    levels: Sequence[int]
    splits: np.ndarray
    estimates: np.ndarray
    open_nodes: np.ndarray
    leaf_values: np.ndarray | None

    @property
    def depth(self) -> int:
        return len(self.splits).bit_length() - 1


def quantize(values):
    return np.round(values / RESOLUTION) * RESOLUTION


def pack_blocks(
    batches: Batches, binning: Binning, depths: Mapping[int, Mapping[int, int]]
) -> Batches:
    """Bin rows of ``held_out, trains, residual`` and features, and pack them into blocks with training rows first.

    ``depths[held_out][fit]`` is a fit's tree depth. For each fit, a block stores every row's residual and
    its current node in the unfinished tree at each level.
    """
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
        folds, is_train, residuals = (column.to_numpy() for column in table.columns[:3])
        bins = np.array(
            [
                np.searchsorted(edges, table[name].to_numpy())
                for name, edges in binning.edges.items()
            ]
        )
        codes = binning.codes(bins)
        for held_out in np.unique(folds).tolist():
            fold_indices = np.flatnonzero(folds == held_out)
            fit_depths = depths[held_out].values()
            for indices in np.array_split(
                fold_indices, -(-len(fold_indices) // _BLOCK_ROWS)
            ):
                indices = indices[np.argsort(~is_train[indices], kind="stable")]
                yield _to_single_row_batch(
                    held_out=held_out,
                    n_train=is_train[indices].sum(),
                    codes=codes[:, indices],
                    residuals=np.tile(
                        quantize(residuals[indices]).astype(np.float32), len(fit_depths)
                    ),
                    nodes=np.zeros(
                        (sum(fit_depths), len(indices)), _node_dtype(fit_depths)
                    ),
                )


def advance_blocks(
    batches: Batches,
    binning: Binning,
    depths: Mapping[int, Mapping[int, int]],
    orders: Mapping[int, PassPlan],
    missed: Sequence[Mapping[int, PassPlan]] = (),
    emit_blocks: bool = True,
) -> Batches:
    """Apply the plans in ``orders``; yield the updated blocks if ``emit_blocks`` is set, then each fit's statistics.

    The plans in ``missed``, from earlier passes that did not emit blocks, are replayed first.
    """
    accumulators: dict[int, _FitAccumulator] = {}
    steps: dict[int, list[_BoostingStep]] = {}
    for block in (row for batch in batches for row in batch.to_struct_array()):
        held_out = block["held_out"].as_py()
        n_train = block["n_train"].as_py()
        codes = np.frombuffer(block["codes"].as_buffer(), binning.dtype).reshape(
            len(binning.bundles), -1
        )
        residuals = (
            np.frombuffer(block["residuals"].as_buffer(), np.float32)
            .reshape(-1, codes.shape[1])
            .copy()
        )
        fit_depths = list(depths[held_out].values())
        nodes = (
            np.frombuffer(block["nodes"].as_buffer(), _node_dtype(fit_depths))
            .reshape(-1, codes.shape[1])
            .copy()
        )
        split_masks = _SplitMaskCache(codes, binning)

        for fit, fit_residuals, fit_nodes in zip(
            depths[held_out], residuals, np.split(nodes, np.cumsum(fit_depths))
        ):
            if fit in orders:
                if fit not in accumulators:
                    accumulators[fit] = _FitAccumulator(orders[fit], binning)
                    steps[fit] = [
                        _BoostingStep(plans[fit], binning)
                        for plans in (*missed, orders)
                    ]
                for step in steps[fit]:
                    step.apply(fit_residuals, fit_nodes, split_masks)
                accumulators[fit].add(
                    fit_residuals, fit_nodes[:, :n_train], codes[:, :n_train]
                )
        if emit_blocks:
            yield _to_single_row_batch(
                held_out=held_out,
                n_train=n_train,
                codes=codes,
                residuals=residuals,
                nodes=nodes,
            )
    for fit, accumulator in accumulators.items():
        yield _to_single_row_batch(fit=fit, tallies=accumulator.flattened())


def add_tallies(batches: Batches) -> Batches:
    """Sum the partial statistics of each fit."""
    return (
        _to_single_row_batch(fit=fit, tallies=total)
        for fit, total in totals_by_fit(batches).items()
    )


def totals_by_fit(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for fit, stats in zip(batch["fit"].to_pylist(), batch["tallies"]):
            totals[fit] = totals.get(fit, 0) + np.frombuffer(stats.as_buffer(), complex)
    return totals


class _SplitMaskCache(dict):
    """Per-split masks of the rows in a block that go right, computed once and shared by nodes, trees and fits."""

    def __init__(self, codes: np.ndarray, binning: Binning) -> None:
        self.codes, self.binning = codes, binning

    def __missing__(self, split: int) -> np.ndarray:
        binning = self.binning
        feature = self.binning.features[split]
        bundle = binning.bundle_of[feature]
        stride = int(binning.strides[feature])
        codes = self.codes[bundle]
        span = stride * int(binning.sizes[feature])
        if feature != binning.bundles[bundle][0]:
            # NumPy vectorizes division by a constant, but not modulo.
            codes = codes - codes // span * span
        self[split] = codes >= stride * int(split + 1 - binning.firsts[feature])
        return self[split]


class _BoostingStep:
    """Subtracts the last finished tree from the residuals and moves rows down one level in each unfinished tree."""

    def __init__(self, orders: PassPlan, binning: Binning) -> None:
        self.orders, self.width = orders, binning.width
        self.bundles = binning.bundle_of[binning.features[orders.splits]]
        children = 2 * np.arange(len(orders.splits))[:, None] + binning.goes_right(
            orders.splits
        )
        self.children = children.astype(_node_dtype([orders.depth]))
        self.index_type = np.min_scalar_type(children.size)

    def apply(
        self, residuals: np.ndarray, nodes: np.ndarray, split_masks: _SplitMaskCache
    ) -> None:
        # All indices are in range; ``wrap`` is used because it has the cheapest bounds check.
        if (values := self.orders.leaf_values) is not None:
            residuals -= values.take(nodes[-1] - len(values), mode="wrap")
        for level in reversed(self.orders.levels):
            if level == 1:
                nodes[0] = split_masks[self.orders.splits[1]].view(np.uint8) + 2
            elif level and len(residuals) >= _ROWS_TO_COMPARE << level - 1:
                nodes[level - 1] = self._compared(
                    nodes[level - 2], 1 << level - 1, split_masks
                )
            elif level:
                nodes[level - 1] = self._looked_up(nodes[level - 2], split_masks.codes)

    def _compared(
        self, parents: np.ndarray, first: int, split_masks: _SplitMaskCache
    ) -> np.ndarray:
        goes_right = np.zeros(len(parents), bool)
        for node, split in enumerate(
            self.orders.splits[first : 2 * first].tolist(), first
        ):
            goes_right |= (parents == node) & split_masks[split]
        return parents + parents + goes_right.view(np.uint8)

    def _looked_up(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        code_indices = (self.bundles * len(parents)).take(parents, mode="wrap")
        code_indices += np.arange(len(parents))
        child_indices = np.multiply(parents, self.width, dtype=self.index_type)
        child_indices += codes.take(code_indices, mode="wrap")
        return self.children.take(child_indices, mode="wrap")


class _FitAccumulator:
    """Accumulates one fit's squared errors (training, then held-out), leaf statistics and histograms in a task.

    A row has the same weight in all unfinished trees, so levels are bundled like features: one histogram
    update records the row under the joint code of its nodes at several levels.
    """

    def __init__(self, orders: PassPlan, binning: Binning) -> None:
        self.orders, self.binning = orders, binning
        self.errors = np.zeros(2, complex)
        self.leaves = np.zeros(2 * len(orders.splits), complex)
        by_level = {
            level: orders.open_nodes[orders.open_nodes >> level == 1]
            for level in range(orders.depth)
        }
        self.open_nodes = {
            level: nodes for level, nodes in by_level.items() if len(nodes)
        }
        # Nodes that need no histogram share the last slot of their level.
        self.n_slots = {
            level: min(len(nodes) + 1, 1 << level)
            for level, nodes in self.open_nodes.items()
        }
        self.offsets = np.zeros(len(orders.splits), np.intp)
        self.histograms = {}
        for levels in _bundle_keys(self.n_slots, _NODE_CODES):
            stride = binning.n_codes
            for level in reversed(levels):
                self.offsets[1 << level : 2 << level] = stride * (
                    self.n_slots[level] - 1
                )
                self.offsets[self.open_nodes[level]] = stride * np.arange(
                    len(self.open_nodes[level])
                )
                stride *= self.n_slots[level]
            self.histograms[tuple(levels)] = np.zeros(stride, complex)
        n_cells = max(map(len, self.histograms.values()), default=0)
        self.offsets = self.offsets.astype(np.min_scalar_type(n_cells))

    def add(self, residuals: np.ndarray, nodes: np.ndarray, codes: np.ndarray) -> None:
        n_train, plan = nodes.shape[1], self.orders
        self.errors += [
            subset @ subset + 1j * len(subset)
            for subset in np.split(residuals.astype(float), [n_train])
        ]
        level_nodes = {
            level: nodes[level - 1].astype(np.intp) for level in plan.levels if level
        }
        weights = residuals[:n_train] + np.complex128(1j)
        cells = np.empty(n_train, np.intp)
        if plan.depth in level_nodes:
            np.add.at(self.leaves, level_nodes[plan.depth], weights)

        weights.real = residuals[:n_train] - sum(
            plan.estimates.take(ids, mode="wrap") for ids in level_nodes.values()
        )
        for levels, histogram in self.histograms.items():
            offsets = sum(
                self.offsets.take(level_nodes[level], mode="wrap")
                for level in levels
                if level
            )
            for first_code, bundle_codes in zip(self.binning.first_codes, codes):
                cells[:] = offsets + bundle_codes
                np.add.at(histogram[first_code:], cells, weights)

    def flattened(self) -> np.ndarray:
        by_code = np.empty((len(self.orders.open_nodes), self.binning.n_codes), complex)
        for levels, histogram in self.histograms.items():
            marginals = _marginal_sums(
                histogram.reshape(-1, self.binning.n_codes),
                [self.n_slots[level] for level in levels],
            )
            for nodes, by_slot in zip(map(self.open_nodes.get, levels), marginals):
                by_code[self.orders.open_nodes.searchsorted(nodes)] = by_slot[
                    : len(nodes)
                ]
        by_bin = self.binning.by_bin(by_code).ravel() if len(by_code) else []
        return np.concatenate(
            [self.errors, self.leaves[len(self.orders.splits) :], by_bin]
        )


def _bundle_keys(sizes: Mapping[int, int], max_codes: int) -> list[list[int]]:
    """Bin-pack keys, largest first, so a bundle's sizes multiply to at most ``max_codes``; oversized keys stay alone."""
    bundles: list[list[int]] = []
    for key in sorted(sizes, key=sizes.get, reverse=True):
        candidates = [
            bundle
            for bundle in bundles
            if math.prod(map(sizes.get, [*bundle, key])) <= max_codes
        ]
        if candidates:
            min(
                candidates, key=lambda bundle: math.prod(map(sizes.get, bundle))
            ).append(key)
        else:
            bundles.append([key])
    return bundles


def _marginal_sums(joint: np.ndarray, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the marginal sums for each dimension, treating the rows of ``joint`` as flattened from shape ``sizes``."""
    for size in sizes:
        reshaped = joint.reshape(size, -1, joint.shape[1])
        yield reshaped.sum(axis=1)
        joint = reshaped.sum(axis=0)


def _node_dtype(depths) -> np.dtype:
    return np.min_scalar_type((2 << max(depths)) - 1)


def _to_single_row_batch(**values) -> pa.RecordBatch:
    columns = {}
    for name, data_type in map(str.split, ROW_SCHEMA.split(", ")):
        value = values.get(name)
        if data_type == "int":
            columns[name] = pa.array([value], pa.int32())
        else:
            columns[name] = (
                pa.nulls(1, pa.binary()) if value is None else _as_binary(value)
            )
    return pa.record_batch(columns)


def _as_binary(values: np.ndarray) -> pa.Array:
    """Wrap the array as a single Arrow binary value, without copying if it is contiguous."""
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.array([0, data.size], np.int32)), data]
    )
