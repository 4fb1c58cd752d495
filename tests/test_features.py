import numpy as np
import pytest

from starcast.operators import evaluation, features, vectors
from starcast.plans import feature_reports, feature_tables
from starcast.plans.feature_tables_sql import FEATURE_TABLES, TRAINING_FEATURES
from starcast.sources.storage import StoragePath
from starcast.sources.tables import SCHEMAS
from tests.support import collect_rows, run_sql


def test_business_features_match_expected_values(spark):
    profiles = [
        ("b1", '{"BusinessAcceptsCreditCards":"True"}', "Food, Bars, Cafes"),
        ("b2", '{"BusinessAcceptsCreditCards":"False"}', "Bars, Food"),
        ("b3", '{"WiFi":"free"}', "Food, Food"),
        ("b4", None, None),
        ("b5", '{"BusinessAcceptsCreditCards":true}', "Pets"),
    ]
    labels = [
        ("b1", "food"),
        ("b1", "inside"),
        ("b1", "menu"),
        ("b3", "drink"),
        ("b3", "outside"),
        ("b5", "Food"),
    ]
    businesses = spark.createDataFrame(
        [(b, *[None] * 5, *text) for b, *text in profiles], SCHEMAS["business_profiles"]
    )
    photos = spark.createDataFrame(
        [("p", *photo) for photo in labels], SCHEMAS["photos"]
    )

    assert features.fit_vocabulary(businesses, 3) == ["Bars", "Cafes", "Food"]
    features_df = features.business_features(
        businesses, photos, features.fit_vocabulary(businesses, 2)
    )
    columns = (
        "business_id",
        "category",
        "cat_0",
        "cat_1",
        "cat_2",
        "if_credit_card",
        "photo_ct",
    )
    assert sorted(collect_rows(features_df.select(*columns))) == [
        ("b1", "Food,Bars", 1, 1, 0, 1, 2),
        ("b2", "Bars,Food", 1, 1, 0, 0, 0),
        ("b3", "Food,Food", 0, 1, 0, 0, 2),
        ("b4", "noCategory", 0, 0, 0, 0, 0),
        ("b5", "", 0, 0, 0, 0, 0),
    ]


def test_imputes_missing_values_with_finite_mean_or_zero(spark):
    df = spark.createDataFrame(
        [(1.0, None), (4.0, None), (float("inf"), None), (None, None)],
        "a double, b bigint",
    )
    fill_values = vectors.fit_fill_values(df, ["b", "a"])
    assert list(fill_values.items()) == [("b", 0.0), ("a", 2.5)]
    assembled = [
        row.features
        for row in df.select(vectors.assemble_features(fill_values)).collect()
    ]
    assert assembled == [[0.0, 1.0], [0.0, 4.0], [0.0, 2.5], [0.0, 2.5]]


def test_scoring_uses_provided_vocabulary_and_reports_coverage(
    spark, odd_dir, tmp_path
):
    features_df = feature_tables.scoring_features(
        spark, odd_dir, str(tmp_path), vocabulary=["😀"]
    )
    assert {row.business_id for row in features_df.where("cat_0 = 1").collect()} == {
        "Ａ",
        "😀",
    }
    latest_version = StoragePath(spark, str(tmp_path)).latest()
    coverage = (latest_version / "coverage.json").read_json()
    assert (latest_version / "vocabulary.json").read_json() == ["😀"]
    assert coverage["n_rows"] - features_df.count() == coverage["n_without_profile"] > 0


def test_approx_deciles_are_observed_values_within_rank_tolerance(spark, data_dir):
    features_pdf = run_sql(TRAINING_FEATURES, data_dir).to_pandas()
    deciles = feature_reports.approx_feature_quantiles(spark, data_dir).collect()
    assert len(deciles) == 9 * sum(
        np.isfinite(features_pdf[name]).any()
        for name in feature_reports.MEASURED_FEATURES
    )
    for feature, decile, n, value in deciles:
        values = features_pdf[feature].to_numpy()[np.isfinite(features_pdf[feature])]
        assert n == len(values) and value in values
        assert (values < value).sum() <= (decile / 10 + 0.001) * n + 1
        assert (values <= value).sum() >= (decile / 10 - 0.001) * n - 1


def test_approx_category_reach_is_close_to_exact_count(spark, data_dir):
    exact_sql = f"""WITH {FEATURE_TABLES}
        SELECT category, count(*) AS n_ratings, count(DISTINCT user_id) AS users
        FROM (SELECT DISTINCT business_id, unnest(tokens) AS category FROM tokenized)
        JOIN ratings USING (business_id) GROUP BY ALL"""
    exact = run_sql(exact_sql, data_dir).to_pandas().set_index("category").sort_index()
    approx = (
        feature_reports.approx_category_reach(spark, data_dir)
        .toPandas()
        .set_index("category")
        .sort_index()
    )
    assert approx.n_ratings.equals(exact.n_ratings)
    abs_errors = np.abs(approx.approx_users - exact.users)
    assert (abs_errors <= np.maximum(0.05 * exact.users, 2)).mean() >= 0.95
    assert (abs_errors <= np.maximum(0.15 * exact.users, 3)).all()


def test_error_metrics_match_expected_values(spark):
    predictions = [1.0, 0.5, 2.0 - 1e-12, 3.0, 4.5]
    scored = spark.createDataFrame(
        [(value, 1.0) for value in predictions], "prediction double, stars double"
    )
    assert scored.agg(evaluation.rmse("prediction")).first()[0] == pytest.approx(
        1.870829
    )
    assert sorted(
        collect_rows(evaluation.error_distribution(scored, "prediction"))
    ) == list(enumerate([2, 1, 1, 1, 0]))
