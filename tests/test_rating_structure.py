import random

import pytest
from pyspark.sql.functions import stddev_pop

from starcast.models.factors import FactorModel, FactorSetting
from starcast.operators.components import rating_components
from starcast.operators.evaluation import rmse
from starcast.plans import rating_structure
from tests.brute_force import random_ratings
from tests.support import assert_same_rows, ratings_frame, requests_frame, collect_rows


def test_long_path_graph_is_one_connected_component(spark, as_if_large):
    business_ids = [f"b{i:03d}" for i in range(120)]
    random.Random(0).shuffle(business_ids)
    ratings = [
        (f"u{index}", business, 1.0)
        for index in range(119)
        for business in business_ids[index : index + 2]
    ]
    components = rating_components(
        ratings_frame(spark, [*ratings, ("b001", "u1", 1.0)])
    )
    sizes = components.groupBy("component", "n_users", "n_businesses").count()
    assert sorted(collect_rows(sizes)) == [("b000", 119, 120, 239), ("u1", 1, 1, 2)]


def test_factor_model_beats_mean_baseline_on_held_out_ratings(spark, data_dir):
    scored = rating_structure.factor_model_predict(spark, data_dir).filter(
        "branch = 'factors'"
    )
    model_rmse, baseline_rmse = scored.agg(
        rmse("prediction"), stddev_pop("stars")
    ).first()
    assert model_rmse <= 0.92 * baseline_rmse


def test_factor_model_learns_user_item_interactions_with_salted_keys(
    spark, as_if_large
):
    ratings = [
        (f"u{u}", f"b{b}", 5.0 if u % 2 == b % 2 else 1.0)
        for u in range(60)
        for b in range(12)
        if u or b > 1
    ]
    ratings += [("fickle", "b0", 1.0), ("fickle", "b0", 4.0)]
    model = FactorModel.fit(
        ratings_frame(spark, ratings), FactorSetting(rank=2, regularization=0.05)
    )
    requests = requests_frame(
        spark, [("u0", "b0"), ("u0", "b1"), ("fickle", "new"), ("new", "b0")]
    )
    assert collect_rows(
        model.predict(requests).orderBy("line_no").select("branch", "prediction")
    ) == [
        ("factors", pytest.approx(5, abs=0.4)),
        ("factors", pytest.approx(1, abs=0.4)),
        ("cold_item", 2.5),
        ("cold_user", 3.7),
    ]


def test_salting_hot_keys_does_not_change_factor_predictions(spark, request):
    ratings = ratings_frame(spark, random_ratings(3))

    def fit_and_predict():
        model = FactorModel.fit(ratings, FactorSetting(iterations=2))
        return collect_rows(model.predict(ratings).select("line_no", "prediction"))

    unsalted_predictions = fit_and_predict()
    request.getfixturevalue("as_if_large")
    assert_same_rows(fit_and_predict(), unsalted_predictions)


def test_factor_model_falls_back_to_cold_start_without_valid_ratings(spark):
    model = FactorModel.fit(ratings_frame(spark, [("u", "b", None)]))
    assert collect_rows(model.predict(requests_frame(spark, [("u", "b")]))) == [
        (1, "u", "b", "cold_user", 3.7)
    ]
