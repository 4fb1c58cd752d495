"""Tests for prefiltering rows before the shuffle of a selective join."""

import pytest

from starcast.operators import skew
from tests.traffic import broadcasts_up_to, shuffled


@pytest.mark.parametrize("n_words, most_rows", [(1 << 19, 1_000), (1, 20_000)])
def test_prefilter_keeps_all_matches_without_shuffling_input_even_if_saturated(
    spark, monkeypatch, n_words, most_rows
):
    monkeypatch.setattr(skew, "_MAX_FILTER_WORDS", n_words)
    df = spark.range(20_000).selectExpr(
        "id", "string(nullif(id % 5000, 1)) AS a", "nullif(id div 4, 0) AS b"
    )
    lookup_a = spark.range(0, 5_000, 100).selectExpr("string(id) AS a"), "a"
    lookup_b = spark.range(1_250, 1_300).toDF("b"), "b"
    with broadcasts_up_to(spark, -1), shuffled(spark) as metrics:
        candidate_ids = [
            row.id
            for row in skew.prefilter_join_candidates(df, lookup_a, lookup_b).collect()
        ]
    assert set(candidate_ids) >= {*range(0, 20_000, 100), *range(5_000, 5_200)}
    assert (
        len(set(candidate_ids)) == len(candidate_ids) <= most_rows
        and metrics.n_rows < 1_000
    )
