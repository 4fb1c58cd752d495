"""Tables and data quality checks derived from the training and validation ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import integrity, ratings
from starcast.plans.inputs import SUBSETS, Inputs
from starcast.sources.sinks import publish_table


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid training and validation ratings, keeping duplicates."""
    return (
        Inputs(spark, data_dir)
        .ratings()
        .select("subset", "line_no", *ratings.PAIR, "stars")
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users with at least one rating."""
    return ratings.distinct_users(Inputs(spark, data_dir).ratings())


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct businesses with at least one rating."""
    return ratings.distinct_businesses(Inputs(spark, data_dir).ratings())


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, including duplicates, for use as a scoring fallback."""
    return ratings.user_mean_rating(_load_rating_matrix(spark, data_dir))


def business_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean rating, including duplicates, and its distinct user count."""
    return ratings.business_mean_rating(_load_rating_matrix(spark, data_dir))


def users_by_business(
    spark: SparkSession, data_dir: str, block_size: int = ratings.RATER_BLOCK_SIZE
) -> DataFrame:
    """Collect the sorted user IDs per business, split into blocks to bound row size for popular businesses."""
    return ratings.users_by_business(Inputs(spark, data_dir).ratings(), block_size)


def businesses_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the businesses each user has rated into a sorted list."""
    return ratings.businesses_by_user(_load_rating_matrix(spark, data_dir))


def rating_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sparse business-by-user matrix, keeping the latest rating for each pair."""
    matrix_df = ratings.rating_matrix(
        Inputs(spark, data_dir).ratings(), carry=["subset"]
    )
    return publish_table(matrix_df, out_dir).select(
        "business_id", "user_id", "stars", "subset", "n_ratings"
    )


def train_val_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validation pairs that also appear in the training set. This leakage understates held-out error."""
    return integrity.subset_overlap(Inputs(spark, data_dir).ratings(), *SUBSETS)


def cold_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's IDs have ratings and profiles, which determines the predictors that can score it."""
    inputs = Inputs(spark, data_dir)
    return integrity.cold_start_flags(
        inputs.table("score_pairs"), inputs.ratings(), inputs.profiles()
    )


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ratings and requests for invalid rows, duplicates and missing profiles before a run."""
    inputs = Inputs(spark, data_dir)
    tables = {
        name: inputs.table(name)
        for name in ("ratings_train", "ratings_val", "score_pairs")
    }
    return integrity.integrity_report(tables, inputs.profiles())


def _load_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_matrix(Inputs(spark, data_dir).ratings())
