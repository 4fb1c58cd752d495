"""Check physical plans for performance problems that small inputs would not reveal."""

import re

import pytest
from starcast.models.boosted_trees import fit_model
from starcast.operators.features import FeatureTables
from starcast.plans import feature_steps, feature_tables, rating_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [feature_tables.assemble_features, rating_tables.users_by_business],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_dir, as_if_large, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition",
        plan_of(job(spark, small_dir)),
    )


def test_user_feature_join_prunes_wide_friends_column(spark, small_dir, plan_of):
    assert "friends" not in plan_of(feature_steps.join_user_features(spark, small_dir))


def test_filters_are_pushed_down_to_scans(spark, small_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(label",
        plan_of(feature_tables.photo_counts(spark, small_dir)),
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(stars",
        plan_of(rating_tables.distinct_users(spark, small_dir)),
    )
