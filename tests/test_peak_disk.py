"""Peak disk usage: batched jobs never shuffle all rows at once and delete unneeded tables before the next step."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starcast.models import boosted_trees
from starcast.models.settings import SHORT_SETTING
from starcast.operators.features import FeatureTables
from starcast.operators.waves import Waves
from starcast.plans.inputs import Inputs
from starcast.sources.storage import StoragePath, new_scratch_path
from tests.test_data_movement import clustered_ratings
from tests.test_waves import run_in_waves
from tests.traffic import shuffled


@pytest.fixture(scope="module")
def towns_dir(spark, tmp_path_factory):
    """Return a directory of synthetic ratings, with about a third held out for validation."""
    data_dir = tmp_path_factory.mktemp("towns")
    ratings = clustered_ratings(spark, towns=10, users=10, businesses=30)
    ratings.filter("pmod(hash(line_no), 3) > 0").write.parquet(
        str(data_dir / "ratings_train.parquet")
    )
    ratings.filter("pmod(hash(line_no), 3) = 0").write.parquet(
        str(data_dir / "ratings_val.parquet")
    )
    return str(data_dir)


def shuffles_by_write(spark, job_name, data_dir):
    """Run a job in batches and return the columns and shuffled row count of each Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        with shuffled(spark) as metrics:
            original_write(writer, *args, **kwargs)
        writes.append((writer._df.columns, metrics.n_rows))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        run_in_waves(spark, job_name, data_dir)
    return writes


def peak_shuffle_fraction(writes, *last_columns):
    """Return the largest single write's share of shuffled rows, among tables whose columns end in ``last_columns``."""
    counts = [
        n_rows
        for columns, n_rows in writes
        if tuple(columns[-len(last_columns) :]) == last_columns
    ]
    return max(counts) / sum(counts)


def test_tree_training_keeps_one_copy_of_training_data_on_disk(
    spark, planted_dir, monkeypatch
):
    inputs = Inputs(spark, planted_dir)
    scratch_dir = StoragePath(spark, str(Path(new_scratch_path(spark).path).parent))
    tables = FeatureTables.build(inputs.profiles())
    original_grow = boosted_trees.grow
    new_tables = []
    existing_tables = set(scratch_dir.names())

    def grow_spy(*args):
        new_tables.extend(set(scratch_dir.names()) - existing_tables)
        return original_grow(*args)

    monkeypatch.setattr(boosted_trees, "grow", grow_spy)
    boosted_trees.fit_model(
        inputs.ratings("train"), tables, replace(SHORT_SETTING, n_trees=1), Waves(2)
    )
    assert len(new_tables) == 1
