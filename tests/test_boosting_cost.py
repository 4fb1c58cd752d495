"""Tests that tree training and inference avoid redundant work."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.models import boosting, boosting_tasks
from starcast.models.boosting import FitSpec, grow
from starcast.models.boosting_tasks import Binning, pack_blocks
from starcast.models.settings import TreeSetting
from starcast.models.training_set import TrainingSet
from starcast.models.trees import Trees
from starcast.operators.features import FeatureTables
from tests.traffic import shuffled

STUMP = TreeSetting(0.5, 1, 1, min_leaf_rows=20)


@pytest.fixture(scope="module")
def training(spark):
    feature_exprs = "id % 10 AS a", "id div 10 % 2 AS flag", "id % 37 AS c"
    df = spark.range(4_000).selectExpr(
        "id AS position", "double(pmod(hash(id), 5)) AS stars", *feature_exprs
    )
    return TrainingSet.of(df, ["a", "flag", "c"])


def random_trees(rng, n_trees, depth):
    features, thresholds, leaf_counts = rng.integers(3, size=(3, n_trees, 2**depth))
    return Trees(
        3.0,
        features,
        thresholds.astype(float),
        rng.normal(size=features.shape),
        leaf_counts + 1,
    )


def walked(trees, row):
    """Compute a row's score and feature contributions by traversing each tree node by node."""
    score = trees.base
    contributions = np.zeros(len(row))
    for tree, node_values in enumerate(trees.node_values()):
        node, n_leaves = 1, trees.values.shape[1]
        while node < n_leaves:
            feature = trees.features[tree, node]
            node = 2 * node + int(row[feature] > trees.thresholds[tree, node])
            contributions[feature] += node_values[node] - node_values[node // 2]
        score += trees.values[tree, node - n_leaves]
    return score, contributions


class ComparisonCountingArray(np.ndarray):
    """An array that counts ``>`` comparisons on itself and its slices."""

    n_comparisons = 0

    def __gt__(self, other):
        ComparisonCountingArray.n_comparisons += 1
        return np.asarray(self) > other


@pytest.mark.parametrize("depth, n_rows", [(1, 1), (5, 13), (9, 9)])
def test_trees_evaluate_each_distinct_split_once_and_match_reference_traversal(
    depth, n_rows, monkeypatch
):
    rng = np.random.default_rng(depth)
    trees = random_trees(rng, 40, depth)
    columns = rng.integers(4, size=(3, n_rows)).astype(float)
    scores, contributions = zip(*(walked(trees, row) for row in columns.T))
    monkeypatch.setattr(ComparisonCountingArray, "n_comparisons", 0)
    assert np.array_equal(trees.predict(columns.view(ComparisonCountingArray)), scores)
    assert np.allclose(
        trees.contributions(columns.view(ComparisonCountingArray)).T,
        contributions,
        rtol=0,
        atol=1e-12,
    )
    assert ComparisonCountingArray.n_comparisons <= 2 * 9


def test_block_packs_multiple_binary_features_per_byte():
    flags = {f"flag_{bit}": np.arange(100) >> bit & 1 for bit in range(7)}
    table = pa.table(
        {
            "held_out": [0] * 100,
            "trains": [True] * 100,
            "residual": [0.0] * 100,
            **flags,
        }
    )
    (block,) = pack_blocks(
        table.to_batches(), Binning(dict.fromkeys(flags, [0])), {0: {0: 1}}
    )
    assert block.nbytes < 100 * 7


def test_most_passes_skip_caching_without_changing_trees(training, monkeypatch):
    fit_specs = [FitSpec(TreeSetting(0.3, 4, 3))]
    persisted_dfs = []
    original_persist = type(training.rows).persist
    monkeypatch.setattr(
        type(training.rows),
        "persist",
        lambda df: persisted_dfs.append(df) or original_persist(df),
    )
    (actual,) = grow(training, fit_specs)
    assert len(persisted_dfs) == 2
    monkeypatch.setattr(boosting, "_PASSES_PER_CACHE", 1)
    (expected,) = grow(training, fit_specs)
    assert (actual.trees.to_json(), actual.curve) == (
        expected.trees.to_json(),
        expected.curve,
    )


def test_large_fit_shuffles_blocks_instead_of_rows(training, monkeypatch):
    (expected,) = grow(training, [FitSpec(STUMP)])
    monkeypatch.setattr(boosting, "_ROWS_TO_DEAL_BLOCKS", 100, raising=False)
    with shuffled(training.rows.sparkSession) as shuffle_metrics:
        (actual,) = grow(training, [FitSpec(STUMP)])
    assert (
        shuffle_metrics.n_rows < 100
        and actual.trees.to_json() == expected.trees.to_json()
    )


def test_large_block_traversal_skips_per_row_lookups_without_changing_trees(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    bin_counts = {
        "constant": 1,
        "flag": 2,
        "few": 3,
        "some": 7,
        "usual": 33,
        "many": 300,
    }
    binning = Binning(
        {name: list(range(n_bins - 1)) for name, n_bins in bin_counts.items()}
    )
    values = {
        name: rng.integers(n_bins, size=20_000) for name, n_bins in bin_counts.items()
    }
    residuals = rng.normal(size=20_000) + sum(
        values[name] / n_bins for name, n_bins in bin_counts.items()
    )
    table = pa.table(
        {
            "held_out": [0] * 20_000,
            "trains": [True] * 20_000,
            "residual": residuals,
            **values,
        }
    )

    def fit_trees():
        grower = boosting._TreeGrower(FitSpec(TreeSetting(0.3, 6, 5)), binning, 0.0)
        depths = {0: {0: 5}}
        blocks = pack_blocks(table.to_batches(), binning, depths)
        for pass_no in range(grower.n_passes):
            *blocks, partial_stats = boosting_tasks.advance_blocks(
                blocks, binning, depths, {0: grower.orders(pass_no)}
            )
            grower.record(pass_no, boosting_tasks.totals_by_fit([partial_stats])[0])
        return grower.grown.trees.to_json(), grower.grown.curve

    with monkeypatch.context() as patch:
        patch.setattr(boosting_tasks, "_ROWS_TO_COMPARE", 20_000)
        expected = fit_trees()
    monkeypatch.delattr(boosting_tasks._BoostingStep, "_looked_up")
    assert fit_trees() == expected
