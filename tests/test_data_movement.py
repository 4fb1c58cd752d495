"""Tests that bound the shuffle volume of the rating jobs, since shuffle files fill the disks on large inputs."""

from datetime import datetime, timezone

import pytest

from starcast.models.factors import FactorModel, FactorSetting
from starcast.models.neighborhood import predict_ratings
from starcast.models.settings import TreeSetting
from starcast.operators import components
from starcast.operators.features import FeatureTables, Profiles
from starcast.operators.integrity import integrity_report
from starcast.operators.neighbors import recommend_from_neighbors
from starcast.operators.ratings import union_ratings
from starcast.operators.similarity import pearson_similarity
from starcast.operators.skew import skew_join
from starcast.plans.feature_tables import assemble_features
from starcast.plans.inputs import Inputs
from starcast.plans.rating_structure import bias_baseline
from starcast.streaming.retraining import stream_model_refresh
from tests.planted import make_synthetic_tables
from tests.support import add_rows
from tests.traffic import shuffled


def clustered_ratings(spark, towns, users, businesses, id_hashes=1):
    """Build ``towns`` clusters in which every user rates every business. IDs concatenate ``id_hashes`` MD5 hashes."""

    def build_id_expr(index_expr):
        return f"concat({', '.join(f'md5(string(({index_expr}) * 100 + {part}))' for part in range(id_hashes))})"

    df = spark.range(0, towns * users * businesses, numPartitions=2).selectExpr(
        "id AS line_no",
        f"{build_id_expr(f'id div {businesses}')} AS user_id",
        f"{build_id_expr(f'(id div {users * businesses}) * {businesses} + id % {businesses}')} AS business_id",
        "double(pmod(hash(id), 5) + 1) AS stars",
    )
    return union_ratings({"train": df})


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def attached(monkeypatch):
    """Record the input row count of each ``FeatureTables.attach`` call."""
    row_counts = []
    original_attach = FeatureTables.attach

    def spy_attach(tables, df):
        row_counts.append(df.count())
        return original_attach(tables, df)

    monkeypatch.setattr(FeatureTables, "attach", spy_attach)
    return row_counts


def force_evaluation(df):
    df.write.format("noop").mode("append").save()


def test_scoring_does_not_shuffle_rating_pairs_or_expanded_histories(
    spark, without_broadcasts
):
    ratings_df = clustered_ratings(spark, 1, 150, 150)
    n_pairs = 150 * 150 * 149 // 2
    with shuffled(spark) as shuffle_metrics:
        force_evaluation(predict_ratings(ratings_df, ratings_df))
    assert shuffle_metrics.n_rows < n_pairs / 2


def test_similarity_shuffles_under_16_bytes_per_rating_pair(spark):
    ratings_df = clustered_ratings(spark, 20, 4, 80)
    n_pairs = 20 * 4 * 80 * 79 // 2
    with shuffled(spark) as shuffle_metrics:
        force_evaluation(pearson_similarity(ratings_df))
    assert shuffle_metrics.n_bytes < 16 * n_pairs


def test_recommendation_shuffles_ratings_instead_of_rating_neighbor_pairs(spark):
    ratings_df = spark.range(2_000).selectExpr(
        "id div 20 AS user_id", "id % 100 AS business_id", "4d AS stars"
    )
    neighbors_df = spark.range(1_400).selectExpr(
        "id % 100 AS business_id", "id + 100 AS neighbor_id", "1d AS similarity"
    )
    with shuffled(spark) as shuffle_metrics:
        assert (
            len(recommend_from_neighbors(ratings_df, neighbors_df).collect()) == 1_000
        )
    assert shuffle_metrics.n_rows < 3 * 2_000


def test_extra_factor_model_iteration_does_not_shuffle_string_ids(spark):
    ratings_df = clustered_ratings(spark, 100, 3, 3, id_hashes=10)
    shuffle_bytes = []
    for iterations in (1, 2):
        with shuffled(spark) as shuffle_metrics:
            FactorModel.fit(
                ratings_df, FactorSetting(iterations=iterations, bias_sweeps=1)
            )
        shuffle_bytes.append(shuffle_metrics.n_bytes)
    assert shuffle_bytes[1] - shuffle_bytes[0] < 600 * 320


def test_retraining_joins_features_to_stored_ratings_only_once(
    spark, tmp_path, attached
):
    data_dir = str(tmp_path)
    timestamp = datetime(2024, 3, 1, tzinfo=timezone.utc)
    for table, rows in {
        **make_synthetic_tables(),
        "rating_feed": [(1, "new", "new", 4.0, timestamp, timestamp)],
    }.items():
        add_rows(data_dir, table, rows)
    fits = stream_model_refresh(
        spark, data_dir, setting=TreeSetting(0.5, 1, 1), min_growth=0
    ).collect()
    assert len(fits) == 2
    assert (
        sum(attached)
        == max(fit.n_ratings for fit in fits)
        + Inputs(spark, data_dir).held_out().count()
    )


def test_assemble_features_joins_each_row_only_once(spark, planted_dir, attached):
    inputs = Inputs(spark, planted_dir)
    vectors_df = assemble_features(spark, planted_dir)
    with shuffled(spark) as shuffle_metrics:
        force_evaluation(vectors_df)
    assert (sum(attached), shuffle_metrics.n_rows) == (
        inputs.ratings().count() + inputs.requests().count(),
        0,
    )


def test_chained_skew_joins_prune_unused_columns(spark, without_broadcasts):
    df = spark.range(5_000).selectExpr(
        "id % 10 AS a", "id % 7 AS b", "sha2(string(id), 512) AS unread"
    )
    lookups = [
        (spark.range(10).selectExpr(f"id AS {key}", f"id AS {key}_value"), key)
        for key in "ab"
    ]
    with shuffled(spark) as shuffle_metrics:
        force_evaluation(skew_join(df, *lookups).select("a_value", "b_value"))
    assert shuffle_metrics.n_bytes < 5_000 * 64


def test_integrity_report_shuffles_each_pair_once(spark):
    ratings_df = clustered_ratings(spark, 1, 100, 100)
    # The cross join inflates Spark's size estimate, so these profiles are not broadcast.
    large_estimate_df = spark.range(10**7).filter("id = 0")
    users_df, businesses_df = (
        ratings_df.select(key).distinct().crossJoin(large_estimate_df)
        for key in ("user_id", "business_id")
    )
    with shuffled(spark) as shuffle_metrics:
        (report,) = integrity_report(
            {"train": ratings_df}, Profiles(users_df, businesses_df, None)
        ).collect()
    assert tuple(report) == ("train", 10_000, 0, 100, 100, 10_000, 0, 0, 10_000)
    assert shuffle_metrics.n_rows < 2 * 10_000


def test_extra_bias_iteration_does_not_shuffle_string_ids(spark, tmp_path):
    ratings_df = clustered_ratings(spark, 100, 3, 3, id_hashes=10)
    shuffle_bytes = []
    for table in ("ratings_train", "ratings_val"):
        ratings_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    for iterations in (1, 2):
        with shuffled(spark) as shuffle_metrics:
            bias_baseline(spark, str(tmp_path), iterations)
        shuffle_bytes.append(shuffle_metrics.n_bytes)
    assert shuffle_bytes[1] - shuffle_bytes[0] < 600 * 320


def test_components_are_computed_on_integer_keys_and_labeled_with_original_ids(
    spark, monkeypatch
):
    ratings_df = clustered_ratings(spark, 1, 2, 3)
    edge_dtypes = set()
    original_component_roots = components.component_roots

    def spy_component_roots(edges_df):
        edge_dtypes.update(dtype for _, dtype in edges_df.dtypes)
        return original_component_roots(edges_df)

    monkeypatch.setattr(components, "component_roots", spy_component_roots)
    labels = [
        row.component for row in components.rating_components(ratings_df).collect()
    ]
    assert (edge_dtypes, labels) == (
        {"int"},
        [min(row.business_id for row in ratings_df.collect())] * 5,
    )
