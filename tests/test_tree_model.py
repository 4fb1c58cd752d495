import math
import random
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from starcast.models import boosting
from starcast.models.boosted_trees import MODEL_SCORE, RatingModel, fit_model
from starcast.models.boosting import FitSpec, bin_edges, grow
from starcast.models.importance import with_donors
from starcast.models.settings import TreeSetting
from starcast.models.training_set import TrainingSet
from starcast.operators.evaluation import rmse
from starcast.operators.features import FEATURES, FeatureConfig, FeatureTables
from starcast.plans.inputs import Inputs
from starcast.sources.storage import StoragePath
from tests.plain_boosting import reference_boosting_rmse
from tests.support import add_rows, assert_same_rows, with_line_numbers, collect_rows

SHORT = TreeSetting(0.5, 4, 3, min_leaf_rows=20)


@pytest.fixture(scope="module")
def training(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    return TrainingSet.of(
        FeatureTables.build(inputs.profiles()).attach(inputs.ratings())
    )


@pytest.fixture(scope="module")
def steps(spark):
    """Return a training set whose label is fully determined by two splits, with an extra noise feature."""
    df = spark.range(2_000).selectExpr(
        "id AS position", "id % 10 AS a", "id div 10 % 2 AS b", "id % 7 AS noise"
    )
    return TrainingSet.of(
        df.withColumn("stars", expr("1d + if(a > 4, 3, 0) + b")), ["a", "b", "noise"]
    )


def with_part_column(training_set):
    return training_set.rows.withColumn("part", pmod("row_key", lit(5)))


def fit_learning_curves(training_set, fit_specs, df):
    return [result.curve for result in grow(training_set, fit_specs, df)]


def test_shared_passes_fit_step_function_using_only_allowed_features(steps):
    setting = TreeSetting(1.0, 2, 2)
    full_curve, ablated_curve = fit_learning_curves(
        steps,
        [FitSpec(setting, 0), FitSpec(setting, 0, ("a", "noise"))],
        with_part_column(steps),
    )
    assert full_curve[2].train_mse < 1e-10 and full_curve[2].held_out_mse < 1e-10
    assert ablated_curve[2].held_out_mse == pytest.approx(0.25, abs=0.01)


def test_held_out_labels_do_not_leak_into_training(steps, monkeypatch):
    df = with_part_column(steps)
    fit_specs = [FitSpec(TreeSetting(0.3, 4, 1), 0)]
    (baseline,) = fit_learning_curves(steps, fit_specs, df)
    # Different partitioning and multi-stage aggregation must not affect the result either.
    monkeypatch.setattr(boosting, "_BYTES_PER_TASK", 1_500)
    monkeypatch.setattr(boosting, "_TALLIES_PER_SUM", 3)
    (corrupted,) = fit_learning_curves(
        steps, fit_specs, df.withColumn("stars", expr("if(part = 0, 99, stars)"))
    )
    assert [e.train_mse for e in corrupted.values()] == pytest.approx(
        [e.train_mse for e in baseline.values()], rel=1e-4
    )
    assert corrupted[4].held_out_mse > 1_000


def test_shared_passes_give_same_curves_without_caching(steps, monkeypatch):
    fit_specs = [FitSpec(TreeSetting(0.3, 3, 1), 0)]
    curves_with_cache = fit_learning_curves(steps, fit_specs, with_part_column(steps))
    monkeypatch.setattr(boosting, "_PASSES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(type(steps.rows), "persist", lambda df: df)
    assert (
        fit_learning_curves(steps, fit_specs, with_part_column(steps))
        == curves_with_cache
    )


def test_training_passes_do_not_coalesce_partitions(steps, monkeypatch):
    n_tasks = 3 * steps.rows.sparkSession.sparkContext.defaultParallelism
    partial_counts = []
    original_totals = boosting._totals

    def totals_spy(pass_output_df, n_map_tasks):
        partial_counts.append(pass_output_df.where("fit IS NOT NULL").count())
        return original_totals(pass_output_df, n_map_tasks)

    monkeypatch.setattr(boosting, "task_count", lambda *_, **__: n_tasks)
    monkeypatch.setattr(boosting, "_PASSES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(boosting, "_totals", totals_spy)
    grow(steps, [FitSpec(TreeSetting(0.3, 1, 1))])
    assert partial_counts == [n_tasks] * 3


def test_large_ensemble_matches_reference_and_inference_reproduces_held_out_mse(
    training,
):
    setting = TreeSetting(0.06, 100, 7)
    df = with_part_column(training)
    (result,) = grow(training, [FitSpec(setting, 0)], df)

    pdf = df.toPandas().fillna(training.fill_values)
    bins = np.column_stack(
        [
            np.searchsorted(edges, pdf[name])
            for name, edges in bin_edges(training, 32).items()
        ]
    )
    expected = reference_boosting_rmse(
        bins, pdf.stars.to_numpy(), (pdf.part != 0).to_numpy(), setting
    )
    for n_trees in (20, 60, 100):
        assert np.sqrt(astuple(result.curve[n_trees])) == pytest.approx(
            expected[n_trees], rel=0.003
        )

    model = RatingModel(
        result.trees, setting, [], FeatureConfig(), training.fill_values
    )
    scored = model.predict(df.where("part = 0"))
    assert scored.agg(rmse(MODEL_SCORE)).first()[0] ** 2 == pytest.approx(
        result.curve[100].held_out_mse
    )


def test_min_leaf_rows_and_max_bins_are_applied_and_saved(spark, steps, tmp_path):
    setting = TreeSetting(1.0, 1, 3, min_leaf_rows=600, max_bins=2)
    model_dir = StoragePath(spark, str(tmp_path))
    RatingModel.fit(steps, [], setting).save(model_dir)
    model = RatingModel.load(model_dir)
    assert model.setting == setting and len(model.trees.cut_points(0)) == 2
    assert sorted(
        collect_rows(model.predict(steps.rows).groupBy(MODEL_SCORE).count())
    ) == [(1.5, 1_000), (4.5, 1_000)]


def test_save_load_round_trip_preserves_predictions(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    training = TrainingSet.of(
        FeatureTables.build(inputs.profiles()).attach(inputs.ratings())
    )
    fitted = RatingModel.fit(training, ["Çay"], SHORT)
    model_dir = StoragePath(spark, str(tmp_path))
    fitted.save(model_dir)
    loaded = RatingModel.load(model_dir)
    expected, actual = (
        dict(collect_rows(m.predict(training.rows).select("row_key", MODEL_SCORE)))
        for m in (fitted, loaded)
    )
    assert expected == actual and all(map(math.isfinite, actual.values()))
    assert (loaded.vocabulary, loaded.setting, tuple(loaded.fill_values)) == (
        ["Çay"],
        SHORT,
        FEATURES,
    )


def test_model_is_independent_of_input_partitioning(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    tables = FeatureTables.build(inputs.profiles())
    first, second = (
        fit_model(inputs.ratings().repartition(n_partitions), tables, SHORT).predict(
            tables.attach(inputs.requests())
        )
        for n_partitions in (2, 7)
    )
    assert_same_rows(
        *(
            collect_rows(scored.select("line_no", MODEL_SCORE))
            for scored in (first, second)
        )
    )


def test_donors_are_a_permutation_without_fixed_points(spark):
    df = spark.range(500).withColumn("row_key", xxhash64("id"))
    pairs = collect_rows(with_donors(df, ["id"]).select("id", "donor.id"))
    assert sorted(donor_id for _, donor_id in pairs) == list(range(500)) and all(
        row_id != donor_id for row_id, donor_id in pairs
    )


@pytest.fixture(scope="module")
def funny_photos_dir(tmp_path_factory):
    """Return a directory of synthetic ratings whose only predictors are user ``funny`` votes and business photos."""
    data_dir = tmp_path_factory.mktemp("funny")
    rng = random.Random(0)
    for table in ("ratings_train", "ratings_val"):
        pairs = [(rng.randrange(40), rng.randrange(20)) for _ in range(1_500)]
        add_rows(
            data_dir,
            table,
            with_line_numbers(
                (f"u{u}", f"b{b}", 2 + u % 2 + b % 2 + rng.gauss(0, 0.2))
                for u, b in pairs
            ),
        )
    add_rows(
        data_dir,
        "user_profiles",
        [{"user_id": f"u{u}", "funny": u % 2, "cool": u // 2 % 2} for u in range(40)],
    )
    add_rows(
        data_dir, "business_profiles", [{"business_id": f"b{b}"} for b in range(20)]
    )
    add_rows(data_dir, "photos", [(f"p{b}", f"b{b}", "food") for b in range(1, 20, 2)])
    return str(data_dir)


def test_contributions_match_true_feature_effects(steps):
    contributions_df = RatingModel.fit(steps, [], TreeSetting(1.0, 2, 2)).explain(
        steps.rows.where("a = 7 AND b = 0")
    )
    actual = collect_rows(
        contributions_df.select(
            "feature", "contribution", "base_value", MODEL_SCORE
        ).distinct()
    )
    assert_same_rows(
        actual, [("a", 1.5, 3.0, 4.0), ("b", -0.5, 3.0, 4.0), ("noise", 0.0, 3.0, 4.0)]
    )
