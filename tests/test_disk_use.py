"""Tests for shuffle file cleanup and shuffle volume in the neighborhood jobs."""

import time
from pathlib import Path

from starcast.models.neighborhood import Neighborhood
from starcast.operators import neighbors
from starcast.sources.sinks import write_predictions_csv
from starcast.sources.storage import StoragePath, materialize
from tests.test_data_movement import force_evaluation, clustered_ratings
from tests.traffic import broadcasts_up_to, shuffled


def leftover_shuffle_files(spark, write_fn):
    """Run ``write_fn`` and return any new shuffle files that are not cleaned up within 10 seconds."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    write_fn()
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    return list_shuffle_files() - existing_files


def write_clustered_dataset(spark, data_dir, **cluster_kwargs):
    ratings_df = clustered_ratings(spark, **cluster_kwargs)
    ratings_df.write.parquet(str(data_dir / "ratings_train.parquet"))
    ratings_df.limit(0).write.parquet(str(data_dir / "ratings_val.parquet"))
    return str(data_dir)


def test_materialize_cleans_up_shuffle_files_and_restores_config(spark):
    original_conf = spark.conf.getAll
    assert not leftover_shuffle_files(
        spark, lambda: materialize(spark.range(100).repartition(3))
    )
    assert spark.conf.getAll == original_conf


def test_skewed_target_does_not_force_shuffle_of_other_targets_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "_SEARCHED_LENGTH", 40)
    ratings_df = spark.range(4_000).selectExpr(
        "id div 40 AS user_id", "id % 40 AS business_id", "4d AS stars"
    )
    ratings_df = ratings_df.selectExpr("*", "1L AS n_ratings", "stars AS total_stars")
    similarities_df = spark.range(1_601).selectExpr(
        "id % 40 AS business_id", "id div 40 AS neighbor_id", "1d AS similarity"
    )
    with broadcasts_up_to(spark, -1), shuffled(spark) as shuffle_metrics:
        neighbor_rows = (
            Neighborhood.from_similarities(ratings_df, similarities_df)
            .neighbors(ratings_df)
            .toArrow()
        )
    assert shuffle_metrics.n_rows < len(neighbor_rows) == 14 * 4_000


def test_candidates_are_joined_to_targets_before_neighbor_id_lookup(spark):
    ratings_df = materialize(
        clustered_ratings(spark, towns=1, users=3, businesses=150, id_hashes=10)
    )
    model = Neighborhood.fit(ratings_df)
    with broadcasts_up_to(spark, -1):
        candidates_df = model.candidates(ratings_df)
        with shuffled(spark) as shuffle_metrics:
            n_candidates = len(candidates_df.toArrow())
    assert shuffle_metrics.n_rows < 1.2 * n_candidates


def test_write_predictions_csv_cleans_up_shuffle_files(spark, tmp_path):
    predictions_df = spark.range(100).selectExpr(
        "-id AS line_no", "'u' AS user_id", "'b' AS business_id", "3d AS prediction"
    )
    out_dir = StoragePath(spark, str(tmp_path / "predictions"))
    assert not leftover_shuffle_files(
        spark, lambda: write_predictions_csv(predictions_df, out_dir, ["line_no"])
    )
