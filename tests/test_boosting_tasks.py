import numpy as np
import pyarrow as pa
import pytest

from starcast.models.boosting_tasks import (
    Binning,
    PassPlan,
    advance_blocks,
    pack_blocks,
    quantize,
    totals_by_fit,
)

N_ROWS = 2_000


@pytest.mark.parametrize(
    "depth, open_share", [(1, 1.0), (4, 0.0), (7, 1.0), (7, 0.4), (10, 0.9)]
)
def test_joint_histograms_match_naive_aggregation_by_node_and_feature(
    depth, open_share
):
    rng = np.random.default_rng(depth)
    bin_counts = {
        "constant": 1,
        "flag": 2,
        "other_flag": 2,
        "few": 7,
        "usual": 33,
        "many": 300,
    }
    binning = Binning(
        {name: list(range(n_bins - 1)) for name, n_bins in bin_counts.items()}
    )
    values = {
        name: rng.integers(n_bins, size=N_ROWS) for name, n_bins in bin_counts.items()
    }
    bins = np.array(list(values.values())) + binning.firsts[:, None]
    train_mask = rng.random(N_ROWS) < 0.8
    residuals = quantize(rng.normal(size=N_ROWS))
    depths = {0: {0: depth}}
    table = pa.table(
        {
            "held_out": np.zeros(N_ROWS, int),
            "trains": train_mask,
            "residual": residuals,
            **values,
        }
    )
    blocks = list(pack_blocks(table.to_batches(300), binning, depths))

    splits = rng.integers(len(binning.features), size=2**depth)
    active_nodes = 1 + np.flatnonzero(rng.random(2**depth - 1) < open_share)
    paths = [np.ones(N_ROWS, int)]
    for level in range(depth):
        plan = PassPlan(
            range(level + 1),
            splits,
            np.zeros(2 << depth, np.float32),
            active_nodes[active_nodes < 2 << level],
            None,
        )
        *blocks, partial_stats = advance_blocks(blocks, binning, depths, {0: plan})
        split = splits[paths[-1]]
        paths.append(
            2 * paths[-1] + (bins[binning.features[split], np.arange(N_ROWS)] > split)
        )

    histograms = totals_by_fit([partial_stats])[0][2 + 2**depth :].reshape(
        -1, len(binning.features)
    )
    for node, histogram in zip(active_nodes.tolist(), histograms, strict=True):
        expected = np.zeros(len(binning.features), complex)
        for row in np.flatnonzero(train_mask & (paths[node.bit_length() - 1] == node)):
            expected[bins[:, row]] += residuals[row] + 1j
        assert np.array_equal(histogram, expected)
