"""Hyperparameters and search grids for the gradient-boosted tree model."""

from dataclasses import dataclass
from itertools import product

# Individual ratings are noisy. With much smaller leaves, large ensembles of deep trees overfit.
MIN_LEAF_ROWS = 100
MAX_BINS = 32


@dataclass(frozen=True)
class TreeSetting:
    """Hyperparameters for one gradient-boosted tree model.

    Starting from the mean label, each tree adds ``learning_rate`` times the mean residual of a leaf.
    Each leaf has at least ``min_leaf_rows`` rows. Split candidates are ``max_bins`` quantiles per feature.
    """

    learning_rate: float
    n_trees: int
    max_depth: int
    min_leaf_rows: int = MIN_LEAF_ROWS
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        if (
            not 0 < self.learning_rate <= 1
            or min(self.n_trees, self.max_depth, self.min_leaf_rows, self.max_bins) < 1
        ):
            raise ValueError(
                f"need a rate in (0, 1], and all counts must be positive: {self}"
            )


@dataclass(frozen=True)
class Grid:
    learning_rates: tuple[float, ...]
    tree_counts: tuple[int, ...]
    depths: tuple[int, ...]
    min_leaf_rows: int = MIN_LEAF_ROWS
    max_bins: int = MAX_BINS

    def settings(self) -> list[TreeSetting]:
        combinations = product(self.learning_rates, self.tree_counts, self.depths)
        return [
            TreeSetting(*values, self.min_leaf_rows, self.max_bins)
            for values in combinations
        ]


# Standard search grid (learning rates, tree counts, depths) and number of cross-validation folds.
FULL_GRID = Grid((0.01, 0.05, 0.1), (200, 300, 400), (5, 6, 7))
FOLDS = 5
# The point in FULL_GRID used for training when no tuned hyperparameters are available.
DEFAULT_SETTING = TreeSetting(learning_rate=0.05, n_trees=200, max_depth=5)

# Fewer trees and higher learning rates: a grid for trial runs, and a setting for jobs that fit an intermediate model.
QUICK_GRID = Grid((0.1, 0.2), (20, 40), (3, 5))
SHORT_SETTING = TreeSetting(learning_rate=0.2, n_trees=30, max_depth=4)
