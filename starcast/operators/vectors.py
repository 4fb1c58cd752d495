"""Impute missing feature values and assemble numeric feature vectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from starcast.functions.validity import finite_sql


def fill_value_aggregates(features: Sequence[str]) -> list[Column]:
    """Build an aggregate for each feature: the mean of its finite values, or 0 if there are none."""
    return [
        expr(f"coalesce(avg({finite_sql(name)}), 0d) AS `{name}`") for name in features
    ]


def fit_fill_values(
    training_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Compute the imputation value for each feature, in feature order."""
    return training_df.agg(*fill_value_aggregates(features)).first().asDict()


def impute_feature(name: str, fill_value: float) -> Column:
    """Return the feature as a double, replacing null and non-finite values with ``fill_value``."""
    return expr(f"coalesce({finite_sql(name)}, double('{fill_value!r}'))")


def assemble_features(fill_values: Mapping[str, float]) -> Column:
    """Build the ``features`` array in the order of ``fill_values``, imputing missing values."""
    return array(
        *[impute_feature(name, value) for name, value in fill_values.items()]
    ).alias("features")
