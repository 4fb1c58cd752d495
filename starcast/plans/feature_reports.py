"""Reports for feature selection and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import feature_stats
from starcast.operators.features import (
    EXTRA_USER_FEATURES,
    FEATURES,
    FeatureConfig,
    FeatureTables,
)
from starcast.plans.inputs import Inputs

# The model's numeric features, excluding binary flags.
MEASURED_FEATURES = (
    "review_count_user",
    "average_stars",
    "fans",
    "useful",
    "review_count_bus",
    "latitude",
    "longitude",
    "bus_stars",
    "photo_ct",
)
SCREENED_FEATURES = (*MEASURED_FEATURES, "is_open", *EXTRA_USER_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between the training rows and the requests to detect drift before scoring."""
    inputs = Inputs(spark, data_dir)
    tables = FeatureTables.build(inputs.profiles())
    return feature_stats.feature_drift(
        tables.attach(inputs.ratings()), tables.attach(inputs.requests()), FEATURES
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate current and optional features with the training ratings, without fitting a model."""
    inputs = Inputs(spark, data_dir)
    config = FeatureConfig(user_extras=EXTRA_USER_FEATURES)
    tables = FeatureTables.build(inputs.profiles(), vocabulary=[], choice=config)
    return feature_stats.feature_correlations(
        tables.attach(inputs.ratings("train")), SCREENED_FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of the numeric features over all training rows."""
    inputs = Inputs(spark, data_dir)
    tables = FeatureTables.build(inputs.profiles(), vocabulary=[])
    return feature_stats.feature_deciles(
        tables.attach(inputs.ratings()), MEASURED_FEATURES
    )


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate training ratings by category to identify candidates for indicator features."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.category_rating_stats(
        inputs.ratings("train"), inputs.table("business_profiles")
    )


def attribute_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training ratings with and without each attribute to find candidates like the credit card flag."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.attribute_rating_stats(
        inputs.ratings("train"), inputs.table("business_profiles")
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with a rating in each category."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.category_reach(
        inputs.ratings(), inputs.table("business_profiles")
    )
