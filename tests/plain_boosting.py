"""Reference gradient boosting implementation that fits trees sequentially on the current residuals."""

import numpy as np


def reference_boosting_rmse(bins, labels, train_mask, setting):
    """Return training and held-out RMSE after each tree. ``bins`` has one column of bin indices per feature."""
    residuals = labels - labels[train_mask].mean()
    rmse_curve = {}
    for n_trees in range(1, setting.n_trees + 1):
        for leaf_rows in list(
            _leaves(
                np.arange(len(labels)),
                bins,
                residuals,
                train_mask,
                setting.max_depth,
                setting,
            )
        ):
            residuals[leaf_rows] -= (
                setting.learning_rate
                * residuals[leaf_rows[train_mask[leaf_rows]]].mean()
            )
        rmse_curve[n_trees] = [
            np.sqrt(np.mean(residuals[mask] ** 2)) for mask in (train_mask, ~train_mask)
        ]
    return rmse_curve


def _leaves(rows, bins, residuals, train_mask, depth, setting):
    train_rows = rows[train_mask[rows]]
    best_split = None
    for feature, column in enumerate(
        bins[train_rows].T
        if depth and len(train_rows) >= 2 * setting.min_leaf_rows
        else ()
    ):
        counts = np.bincount(column).cumsum()
        sums = np.bincount(column, residuals[train_rows]).cumsum()
        split_bins = np.flatnonzero(
            np.minimum(counts, len(train_rows) - counts) >= setting.min_leaf_rows
        )
        gains = sums[split_bins] ** 2 / counts[split_bins] + (
            sums[-1] - sums[split_bins]
        ) ** 2 / (len(train_rows) - counts[split_bins])
        if len(split_bins) and (best_split is None or gains.max() > best_split[0]):
            best_split = gains.max(), feature, split_bins[gains.argmax()]
    if best_split is None:
        yield rows
        return
    left_mask = bins[rows, best_split[1]] <= best_split[2]
    for mask in (left_mask, ~left_mask):
        yield from _leaves(rows[mask], bins, residuals, train_mask, depth - 1, setting)
