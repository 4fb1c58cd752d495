from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.functions.scores import ScoreRule
from starcast.models.neighborhood import Neighborhood, predict_ratings
from starcast.operators.ratings import rating_matrix
from starcast.operators.similarity import (
    TilingConfig,
    compute_history_stats,
    self_join_on_user,
    pearson_similarity,
)
from tests.brute_force import BruteForce, random_ratings
from tests.support import assert_same_rows, ratings_frame, requests_frame, collect_rows

WORKED_EXAMPLE = [
    (user, business, float(stars))
    for business, stars_by_user in {
        "T": {"u1": 5, "u2": 3, "u3": 1},
        "A": {"u1": 4, "u2": 3, "u3": 2, "u4": 5},
        "B": {"u1": 5, "u2": 2, "u3": 2, "u4": 2},
        "C": {"u1": 1, "u2": 3, "u3": 5, "u4": 4},
        "D": {"u1": 4, "u2": 4, "u5": 2},
        "E": {"u5": 5},
    }.items()
    for user, stars in stars_by_user.items()
]


def collect_scores(df):
    return collect_rows(df.select("user_id", "business_id", "item_based_prediction"))


def all_pairs(ratings):
    return list(
        product(
            {r[0] for r in ratings} | {"new user"},
            {r[1] for r in ratings} | {"new place"},
        )
    )


def test_each_prediction_branch_returns_expected_score(spark):
    expected = {
        ("u4", "T"): ("neighbors", 3.388206),
        ("u1", "T"): ("neighbors", 3.612820),
        ("u5", "T"): ("no_neighbor", 3.7),
        ("u5", "Z"): ("cold_item", 3.5),
        ("u9", "T"): ("cold_user", 3.7),
        ("u9", "Z"): ("cold_user", 3.7),
    }
    scored = predict_ratings(
        ratings_frame(spark, WORKED_EXAMPLE), requests_frame(spark, expected)
    ).collect()
    assert {
        (r.user_id, r.business_id): (r.branch, round(r.item_based_prediction, 6))
        for r in scored
    } == expected


def test_top_k_neighbors_break_ties_by_smaller_id(spark):
    neighbors = [f"N{i:02d}" for i in range(1, 16)]
    ratings = [
        (user, business, stars)
        for user, stars in (("v1", 1.0), ("v2", 5.0))
        for business in ["T", *neighbors]
    ]
    ratings += [
        ("w", business, 1.0 if business == "N15" else 5.0)
        for business in reversed(neighbors)
    ]
    scored = predict_ratings(
        ratings_frame(spark, ratings), requests_frame(spark, [("w", "T")])
    )
    assert collect_scores(scored) == [("w", "T", pytest.approx(4.093333))]


def test_similarity_is_exactly_zero_for_zero_covariance_or_variance(spark):
    vectors = {"a": (2, 5, 2, 2, 4), "b": (4, 1, 1, 2, 5), "c": (4.1,) * 5}
    ratings = [
        (f"u{i}", business, float(s))
        for business, stars in vectors.items()
        for i, s in enumerate(stars)
    ]
    similarities = pearson_similarity(rating_matrix(ratings_frame(spark, ratings)))
    assert sorted(collect_rows(similarities)) == [
        ("a", "b", 5, 0.0),
        ("a", "c", 5, 0.0),
        ("b", "c", 5, 0.0),
    ]


def test_similarity_is_not_nan_when_sums_overflow(spark):
    ratings = [
        (user, business, stars)
        for user, stars in (("u", 1e300), ("v", 3.0))
        for business in "ab"
    ]
    ((*_, similarity),) = collect_rows(
        pearson_similarity(rating_matrix(ratings_frame(spark, ratings)))
    )
    assert -1 <= similarity <= 1


@pytest.mark.parametrize(
    "stars", [(1.0, 2.0, 3.0, 4.0, 5.0), (1.1, 2.3, 3.7, 4.1, 4.2, 4.3)]
)
def test_scores_match_brute_force_with_custom_rule(spark, stars):
    ratings = random_ratings(1, stars=stars)
    rule = ScoreRule(3, (0.5, 0.2, 0.3), 2.5)
    pairs = all_pairs(ratings) * 2
    reference = BruteForce(ratings)
    scored = predict_ratings(
        ratings_frame(spark, ratings).repartition(5), requests_frame(spark, pairs), rule
    )
    assert_same_rows(
        collect_scores(scored),
        [(*pair, reference.score(*pair, 3, rule.weights, 2.5)) for pair in pairs],
    )


@pytest.mark.parametrize("some_targets", [False, True])
def test_scores_match_brute_force_with_user_skew(spark, as_if_large, some_targets):
    ratings = random_ratings(2, users=25, businesses=40, rows=70)
    for i, step in enumerate((1, 2, 3, 3)):
        ratings += [
            (f"busy{i}", f"b{b}", float((b * b + i * b) % 5 + 1))
            for b in range(0, 60, step)
        ]
    pairs = [pair for pair in all_pairs(ratings) if not some_targets or pair[1] < "b3"]
    requests = requests_frame(spark, pairs)
    reference = BruteForce(ratings)
    model = Neighborhood.fit(
        ratings_frame(spark, ratings),
        requests if some_targets else None,
        TilingConfig(size=4),
    )
    assert_same_rows(
        collect_scores(model.predict(requests)),
        [(*pair, reference.score(*pair)) for pair in pairs],
    )


def test_scoring_avoids_join_explosion_for_user_who_rated_every_business(spark):
    """Self-joining this user's ratings, or joining them to each request, would produce billions of rows."""
    business_ids = [f"b{i}" for i in range(60_000)]
    ratings = random_ratings(3) + [
        ("busy", b, float(len(b) + i % 2)) for i, b in enumerate(business_ids)
    ]
    scored = predict_ratings(
        ratings_frame(spark, ratings),
        requests_frame(spark, [("busy", b) for b in business_ids]),
    )
    actual = {business: score for _, business, score in collect_scores(scored)}
    reference = BruteForce(ratings)
    assert len(actual) == len(business_ids)
    for business in ("b0", "b59999"):
        assert actual[business] == pytest.approx(reference.score("busy", business))


def test_tiled_similarity_matches_brute_force(spark):
    ratings = random_ratings(4)
    similarities = pearson_similarity(
        rating_matrix(ratings_frame(spark, ratings)), TilingConfig(size=3)
    )
    assert_same_rows(collect_rows(similarities), BruteForce(ratings).similarity_table())


def test_similarity_matches_brute_force_with_many_popular_businesses(
    spark, as_if_large
):
    ratings = random_ratings(4)
    similarities = pearson_similarity(rating_matrix(ratings_frame(spark, ratings)))
    assert_same_rows(collect_rows(similarities), BruteForce(ratings).similarity_table())


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("uvwx"), st.sampled_from("abc"), st.integers(2, 10)),
        min_size=6,
    )
)
def test_similarity_matches_brute_force_for_half_star_ratings(spark, samples):
    ratings = [
        (user, business, half_stars / 2) for user, business, half_stars in samples
    ]
    similarities = collect_rows(
        pearson_similarity(rating_matrix(ratings_frame(spark, ratings)))
    )
    assert_same_rows(similarities, BruteForce(ratings).similarity_table())
    assert all(-1 <= row[-1] <= 1 for row in similarities)


def test_approximate_self_join_is_linear_in_history_size(spark):
    matrix_df = rating_matrix(
        ratings_frame(spark, [("busy", f"b{i}", 3.0) for i in range(2_000)])
    )
    assert (
        self_join_on_user(
            matrix_df,
            compute_history_stats(matrix_df, TilingConfig(20, across_tiles=False)),
        ).count()
        < 2_000 * 20
    )


def test_score_rule_rejects_zero_neighbors():
    with pytest.raises(ValueError):
        ScoreRule(neighbors=0)
