"""Spark session settings tuned for jobs that process long texts."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from starcast.session import configured

TEXT_SETTINGS = {
    # Spark's default Arrow batches reach 64 MB, and several copies are held in on-heap and off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffle files are never read again once a step has materialized its output.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def with_text_settings(operator: Callable) -> Callable:
    """Apply ``TEXT_SETTINGS`` while an operator materializes intermediate results. Explicit session settings take precedence."""

    @wraps(operator)
    def wrapper(*args, **kwargs):
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with configured(df.sparkSession, TEXT_SETTINGS):
            return operator(*args, **kwargs)

    return wrapper
