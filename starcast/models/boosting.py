"""Distributed gradient boosting of regression trees, for one or many fits at once.

This learner is used for tuning, experiments and the served model. MLlib needs a Spark job per level
of each tree, or over 100,000 for the standard grid. Two optimizations reduce that to 408:

* All fits share each pass over the data, each with its own residuals.
* Trees are pipelined: the pass that builds one tree's last level also builds the next trees' upper levels.
  Split selection uses the partial predictions of unfinished trees. The last trees also get successors,
  which are later discarded, so a fit is an exact prefix of any longer one.

Splits and leaf values are computed from all training rows, and leaf values use the current residuals,
so the training error cannot increase. Rows are not shuffled between passes. Only histograms, whose
size is independent of the data, are aggregated and collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    every,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starcast.models import boosting_tasks
from starcast.models.boosting_tasks import ROW_SCHEMA, Binning, PassPlan, quantize
from starcast.models.settings import TreeSetting
from starcast.models.training_set import TrainingSet
from starcast.models.trees import NO_SPLIT, Trees
from starcast.operators.vectors import impute_feature
from starcast.session import clone_session, task_count
from starcast.sources.storage import materialize, release, replace_materialized

# Ship the task code with the job so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(boosting_tasks)

_BYTES_PER_TASK = 64 << 20
_TALLIES_PER_SUM = 16
_PASSES_PER_SNAPSHOT = 20
# Replaying a few passes is cheaper than re-caching every block after each pass.
_PASSES_PER_CACHE = 4
# With this many rows per task, there are enough blocks to repartition whole blocks evenly.
_ROWS_TO_DEAL_BLOCKS = 250_000
# Each row is a multi-megabyte block. By default Spark would buffer thousands at once and combine the highly
# compressed files of several tasks into one partition. These settings give one row per batch and one task per file.
_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@dataclass(frozen=True)
class FitSpec:
    """A model to train on all folds except ``held_out``, using ``features`` (all features if None)."""

    setting: TreeSetting
    held_out: int = -1
    features: tuple[str, ...] | None = None


@dataclass(frozen=True)
class FitErrors:
    """Training and held-out mean squared errors; None if the corresponding set is empty."""

    train_mse: float | None
    held_out_mse: float | None


@dataclass(frozen=True)
class FitResult:
    """Fitted trees and their learning curve, which maps ``n`` to the errors of the first ``n`` trees."""

    trees: Trees
    curve: dict[int, FitErrors]


def grow(
    training: TrainingSet, fits: Sequence[FitSpec], parted_rows: DataFrame | None = None
) -> list[FitResult]:
    """Train all ``fits`` in shared passes over the data. They must have the same ``max_bins``.

    ``parted_rows`` has the columns of ``training.rows`` plus ``part``, a small integer fold id. It may include
    extra rows used only for validation: bin edges and fill values come from ``training`` alone.
    """
    (max_bins,) = {fit.setting.max_bins for fit in fits}
    rows = (
        training.rows.withColumn("part", lit(0)) if parted_rows is None else parted_rows
    )
    binning = Binning(bin_edges(training, max_bins))
    base_scores = _mean_labels(rows, {fit.held_out for fit in fits})
    growers = [_TreeGrower(fit, binning, base_scores[fit.held_out]) for fit in fits]
    depths = {
        fold: {
            i: fit.setting.max_depth
            for i, fit in enumerate(fits)
            if fit.held_out == fold
        }
        for fold in base_scores
    }

    bytes_per_row = len(base_scores) * len(binning.edges) + sum(
        4 + fit.setting.max_depth for fit in fits
    )
    n_tasks = task_count(
        rows.sparkSession,
        training.n_rows * bytes_per_row,
        least=2 << 20,
        most=_BYTES_PER_TASK,
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if n_tasks > n_cores:
        # Every pass waits for its last wave of tasks, so round up to keep all cores busy in that wave.
        n_tasks = n_cores * math.ceil(n_tasks / n_cores)
    pack = partial(boosting_tasks.pack_blocks, binning=binning, depths=depths)
    assigned = _assign_rows_to_tasks(training, rows, base_scores, n_tasks)
    if len(base_scores) == 1 and training.n_rows >= n_tasks * _ROWS_TO_DEAL_BLOCKS:
        packed = assigned.drop("task").mapInArrow(pack, ROW_SCHEMA).repartition(n_tasks)
    else:
        packed = (
            assigned.repartitionById(n_tasks, "task")
            .sortWithinPartitions("held_out")
            .mapInArrow(pack, ROW_SCHEMA)
        )
    snapshot = cached = previous = materialize(
        packed, clone_session(rows.sparkSession, _BLOCK_SETTINGS)
    )
    # With several fits per block, replaying their steps costs more than re-caching the block.
    passes_per_cache = _PASSES_PER_CACHE if len(fits) == len(base_scores) else 1
    replay_plans = ()
    advance = partial(boosting_tasks.advance_blocks, binning=binning, depths=depths)
    try:
        for pass_no in range(max(grower.n_passes for grower in growers)):
            plans = {
                i: grower.orders(pass_no)
                for i, grower in enumerate(growers)
                if pass_no < grower.n_passes
            }
            blocks, should_cache = (
                cached.filter("fit IS NULL"),
                pass_no % passes_per_cache == 0,
            )
            if pass_no and pass_no % _PASSES_PER_SNAPSHOT == 0:
                snapshot = blocks = replace_materialized(snapshot, blocks)
                should_cache = True
            output = blocks.mapInArrow(
                partial(
                    advance, orders=plans, missed=replay_plans, emit_blocks=should_cache
                ),
                ROW_SCHEMA,
            )
            if should_cache:
                previous, cached = cached, output.persist()
            for i, stats in _totals(
                output, math.ceil(n_tasks / len(base_scores))
            ).items():
                growers[i].record(pass_no, stats)
            if should_cache:
                previous.unpersist()
            replay_plans = () if should_cache else (*replay_plans, plans)
    finally:
        cached.unpersist()
        previous.unpersist()
        release(snapshot)
    return [grower.grown for grower in growers]


def bin_edges(training: TrainingSet, max_bins: int) -> dict[str, list[float]]:
    """Return each feature's distinct quantiles below its maximum. A value's bin is the number of edges below it."""
    probabilities = lit([step / max_bins for step in range(max_bins + 1)])
    columns = [impute_feature(*item) for item in training.fill_values.items()]
    # A binary feature's only quantiles are its min and max, which are much cheaper than a quantile sketch.
    binary_mask = training.rows.agg(
        *[every(column.isin(0, 1)) for column in columns]
    ).first()
    quantile_exprs = [
        (
            array(F.min(column), F.max(column))
            if is_binary
            else percentile_approx(column, probabilities, 32 * max_bins)
        )
        for column, is_binary in zip(columns, binary_mask)
    ]
    quantiles = training.rows.agg(*quantile_exprs).first()
    return {
        name: sorted(set(values))[:-1]
        for name, values in zip(training.fill_values, quantiles)
    }


class _TreeGrower:
    """Driver-side state of one fit. In pass ``p`` the rows are at level ``p - t`` of tree ``t``."""

    def __init__(self, fit: FitSpec, binning: Binning, base_score: float) -> None:
        self.setting = fit.setting
        self.bin_features = binning.features
        self.n_passes = fit.setting.n_trees + fit.setting.max_depth + 1
        self.bin_ends = np.concatenate(
            [[*edges, NO_SPLIT] for edges in binning.edges.values()]
        )
        is_used = np.array(
            [fit.features is None or name in fit.features for name in binning.edges]
        )
        self.usable_bins = is_used[binning.features]

        shape = fit.setting.n_trees, 2**fit.setting.max_depth
        trees = Trees(
            base_score,
            np.zeros(shape, int),
            np.full(shape, NO_SPLIT),
            np.zeros(shape),
            np.zeros(shape, int),
        )
        self.grown = FitResult(trees, {})
        self.splits = np.zeros(shape[1], int)
        self.node_rows = np.zeros(2 * shape[1])
        self.estimates = np.zeros(2 * shape[1], np.float32)
        self.levels = np.array(
            [max(node, 1).bit_length() - 1 for node in range(shape[1])]
        )

    def orders(self, pass_no: int) -> PassPlan:
        """Build the plan for a pass. Open nodes are the new tree's root and nodes with enough rows for two leaves."""
        depth = self.setting.max_depth
        n_nodes = len(self.splits)
        levels = range(min(pass_no, depth) + 1)
        can_split = np.isin(self.levels, levels) & (
            self.node_rows[:n_nodes] >= 2 * self.setting.min_leaf_rows
        )
        can_split[1] = True
        self.open_nodes = np.flatnonzero(can_split)
        leaf_values = (
            self.grown.trees.values[pass_no - depth - 1].astype(np.float32)
            if pass_no > depth
            else None
        )
        return PassPlan(
            levels, self.splits, self.estimates, self.open_nodes, leaf_values
        )

    def record(self, pass_no: int, tallies: np.ndarray) -> None:
        trees = self.grown.trees
        n_nodes = len(self.splits)
        n_finished = pass_no - self.setting.max_depth
        errors, leaves, histograms = np.split(tallies, [2, 2 + n_nodes])
        if n_finished > 0:
            self.grown.curve[n_finished] = FitErrors(
                *(float(e.real / e.imag) if e.imag else None for e in errors)
            )
        if 0 <= n_finished < self.setting.n_trees:
            trees.values[n_finished] = quantize(
                self.setting.learning_rate * leaves.real / np.maximum(leaves.imag, 1)
            )
            trees.leaf_rows[n_finished] = leaves.imag

        nodes = self.open_nodes
        self.splits, self.node_rows = np.full(
            n_nodes, len(self.bin_features) - 1
        ), np.zeros(2 * n_nodes)
        self.splits[nodes], child_stats = self._best_splits(
            histograms.reshape(-1, len(self.bin_features))
        )
        children, self.estimates = 2 * nodes + [[0], [1]], self.estimates[
            :n_nodes
        ].repeat(2)
        # Add back the parent's estimate: it was subtracted from the residuals, and the child estimates replace it.
        means = (
            child_stats.real / np.maximum(child_stats.imag, 1)
            + self.estimates[children]
        )
        self.estimates[children[child_stats.imag > 0]] = quantize(
            self.setting.learning_rate * means[child_stats.imag > 0]
        )
        self.node_rows[children] = child_stats.imag
        nodes = nodes[pass_no - self.levels[nodes] < self.setting.n_trees]
        indices = pass_no - self.levels[nodes], nodes
        trees.features[indices] = self.bin_features[self.splits[nodes]]
        trees.thresholds[indices] = self.bin_ends[self.splits[nodes]]

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the split that minimizes each node's squared error, and the statistics of its two children.

        A node with no valid split gets the last bin index and all-zero statistics.
        """
        # The bins of any single feature sum to the node total.
        totals = histograms[:, self.bin_features == 0].sum(axis=1, keepdims=True)
        cumsum = histograms.cumsum(axis=1)
        sums = cumsum.real - totals.real * self.bin_features
        counts = cumsum.imag - totals.imag * self.bin_features
        right_counts = totals.imag - counts
        is_valid = self.usable_bins & (
            np.minimum(counts, right_counts) >= self.setting.min_leaf_rows
        )
        gains = sums**2 / np.maximum(counts, 1) + (
            totals.real - sums
        ) ** 2 / np.maximum(right_counts, 1)
        best = np.where(is_valid, gains, -1).argmax(axis=1)
        has_split = is_valid.any(axis=1)
        left = (
            cumsum[np.arange(len(best)), best] - totals[:, 0] * self.bin_features[best]
        )
        child_stats = np.array([left, totals[:, 0] - left]) * has_split
        return np.where(has_split, best, len(self.bin_features) - 1), child_stats


def _mean_labels(rows: DataFrame, held_out_folds: set[int]) -> dict[int, float]:
    """Return, for each held-out fold, the mean label of the rows in all other folds."""
    fold_stats = sorted(
        rows.groupBy("part").agg(F.sum("stars"), F.count("*")).collect()
    )

    def mean_excluding(held_out: int) -> float:
        others = [
            (total, count) for fold, total, count in fold_stats if fold != held_out
        ]
        return float(
            quantize(
                sum(total for total, _ in others)
                / max(1, sum(count for _, count in others))
            )
        )

    return {fold: mean_excluding(fold) for fold in sorted(held_out_folds)}


def _assign_rows_to_tasks(
    training: TrainingSet,
    rows: DataFrame,
    base_scores: Mapping[int, float],
    n_tasks: int,
) -> DataFrame:
    """Replicate the rows per held-out fold and assign ``task`` ids by range, so each task aggregates for few fits."""
    groups = [
        struct(lit(index), lit(fold), lit(base))
        for index, (fold, base) in enumerate(base_scores.items())
    ]
    replicated = rows.select(
        "*", inline(array(*groups)).alias("group", "held_out", "base")
    )
    relative_position = (
        col("group") + shiftrightunsigned("row_key", 32) / float(1 << 32)
    ) / len(base_scores)
    return replicated.select(
        "held_out",
        (col("part") != col("held_out")).alias("trains"),
        (col("stars") - col("base")).alias("residual"),
        *[
            impute_feature(name, value).alias(name)
            for name, value in training.fill_values.items()
        ],
        (relative_position * n_tasks).cast("int").alias("task"),
    )


def _totals(advanced: DataFrame, senders: int) -> dict[int, np.ndarray]:
    """Sum and collect each fit's statistics from about ``senders`` tasks, using tree aggregation if there are many."""
    stats = advanced.filter("fit IS NOT NULL").select("fit", "tallies")
    while senders > _TALLIES_PER_SUM:
        senders = math.ceil(senders / _TALLIES_PER_SUM)
        repartitioned = stats.repartition(
            "fit", pmod(xxhash64("tallies"), lit(senders))
        )
        stats = repartitioned.mapInArrow(boosting_tasks.add_tallies, ROW_SCHEMA).select(
            "fit", "tallies"
        )
    return boosting_tasks.totals_by_fit(stats.toArrow().to_batches())
