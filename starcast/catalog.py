"""Registry of jobs by name. A job is a public function in a job module that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starcast.plans import (
    blending,
    cf_quality,
    feature_reports,
    feature_steps,
    feature_tables,
    ingest,
    item_cf,
    rating_structure,
    rating_tables,
    refresh,
    tree_model,
)
from starcast.streaming import feed, retraining, scoring

_JOB_MODULES = (
    blending,
    item_cf,
    tree_model,
    ingest,
    rating_tables,
    feature_tables,
    feature_steps,
    feature_reports,
    cf_quality,
    rating_structure,
    refresh,
    feed,
    scoring,
    retraining,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
