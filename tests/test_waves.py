"""Check that jobs run in batches (waves) return the same rows and keep only the scratch tables their results read."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from starcast.catalog import JOBS
from starcast.models.neighborhood import Neighborhood
from starcast.operators import waves
from starcast.operators.ratings import rating_matrix
from starcast.operators.similarity import (
    TilingConfig,
    nonzero_similarities_by_wave,
    compute_history_stats,
)
from starcast.sources.storage import StoragePath, materialize, new_scratch_path
from tests.brute_force import BruteForce, random_ratings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    ratings_frame,
    requests_frame,
    collect_rows,
)
from tests.test_data_movement import clustered_ratings
from tests.test_neighborhood import all_pairs, collect_scores
from tests.traffic import broadcasts_up_to, shuffled


@contextmanager
def in_waves(spark):
    with pytest.MonkeyPatch.context() as patch, broadcasts_up_to(spark, -1):
        patch.setattr(waves, "ROWS_PER_WAVE", 10)
        patch.setattr(waves, "MAX_WAVES", 2)
        yield


def run_in_waves(spark, job_name, *args):
    """Run a job in batches and return its result and the schema of each scratch table it leaves on disk."""
    scratch_dir = StoragePath(spark, str(Path(new_scratch_path(spark).path).parent))
    existing_tables = set(scratch_dir.names())
    with in_waves(spark):
        result = JOBS[job_name](spark, *args)
    new_tables = [
        scratch_dir / name for name in set(scratch_dir.names()) - existing_tables
    ]
    return result, [
        dict(table.read_table().dtypes)
        for table in new_tables
        if (table / "*.parquet").matches()
    ]


def assert_scores_use_encoded_ids(spark, data_dir, job_name, sql):
    result, scratch_schemas = run_in_waves(spark, job_name, data_dir)
    assert_matches_sql(result, sql, data_dir)
    assert not any(
        "similarity" in schema or "rated" in schema for schema in scratch_schemas
    )
    assert [
        schema["business_id"] for schema in scratch_schemas if "total_stars" in schema
    ] == ["int"]


def test_batching_similarities_reduces_peak_shuffle_proportionally(spark):
    matrix_df = materialize(
        rating_matrix(clustered_ratings(spark, towns=10, users=10, businesses=40))
    )
    history_stats = compute_history_stats(matrix_df)
    results = {1: [], 4: []}
    peak_shuffle_rows = {1: 0, 4: 0}
    for n_batches, rows in results.items():
        for batch_df in nonzero_similarities_by_wave(
            matrix_df, history_stats, None, waves.Waves(n_batches)
        ):
            with shuffled(spark) as metrics:
                rows += collect_rows(batch_df)
            peak_shuffle_rows[n_batches] = max(
                peak_shuffle_rows[n_batches], metrics.n_rows
            )
    assert (
        sorted(results[4]) == sorted(results[1])
        and 0 < peak_shuffle_rows[4] < peak_shuffle_rows[1] / 4
    )


def test_batched_scores_match_brute_force_with_user_and_business_skew(
    spark, as_if_large
):
    ratings = random_ratings(2, users=25, businesses=12, rows=70)
    for i, step in enumerate((1, 2, 3)):
        ratings += [
            (f"busy{i}", f"b{b}", float((b * b + i * b) % 5 + 1))
            for b in range(0, 30, step)
        ]
    pairs = all_pairs(ratings)
    reference = BruteForce(ratings)
    with in_waves(spark):
        model = Neighborhood.from_cells(
            materialize(rating_matrix(ratings_frame(spark, ratings))),
            tiling=TilingConfig(4),
        )
        actual = collect_scores(model.predict(requests_frame(spark, pairs)))
    assert_same_rows(actual, [(*pair, reference.score(*pair)) for pair in pairs])


def blend_in_waves(spark, job_name, data_dir):
    """Return a batched job's rows, asserting that only both predictors' scores and business features remain on disk."""
    result, scratch_schemas = run_in_waves(spark, job_name, data_dir)
    assert sorted([*schema][-1] for schema in scratch_schemas) == [
        "cat_4",
        "item_based_prediction",
        "model_prediction",
    ]
    return collect_rows(result)


def approx_blend_rmse(rows):
    return pytest.approx(
        (sum((row.prediction - row.stars) ** 2 for row in rows) / len(rows)) ** 0.5
    )
