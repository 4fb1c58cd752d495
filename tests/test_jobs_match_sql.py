"""Check that every job with a reference SQL query matches it on tables containing edge-case rows."""

import importlib
import importlib.util

import pytest

from starcast.catalog import JOBS
from tests.support import assert_matches_sql


def get_reference_sql(job_name):
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", ["training_features", "bias_baseline"])
def test_job_matches_reference_sql_on_large_input_code_paths(
    spark, planted_dir, as_if_large, name
):
    assert_matches_sql(
        JOBS[name](spark, planted_dir), get_reference_sql(name), planted_dir
    )
