"""Tests for the correctness and shuffle cost of the row permutation used for feature importance."""

import pytest

from starcast.models.importance import with_donors
from tests.support import collect_rows
from tests.traffic import shuffled


@pytest.mark.parametrize("n_rows", [0, 1, 7, 5_000])
def test_permutation_shifts_values_cyclically_in_one_shuffle(spark, n_rows):
    df = spark.range(0, n_rows, numPartitions=2).selectExpr(
        "xxhash64(id) AS row_key", "nullif(id, 3) AS value"
    )
    with shuffled(spark) as metrics:
        actual = collect_rows(
            with_donors(df, ["value"]).select("row_key", "donor.value")
        )
    ordered = sorted(collect_rows(df))
    assert sorted(actual) == [
        (key, value) for (key, _), (_, value) in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert metrics.n_rows < n_rows + 500
