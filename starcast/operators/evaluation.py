"""Error and ranking metrics that compare predictions with the ground-truth ``stars``."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    log2,
    posexplode_outer,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starcast.functions.scores import round_score
from starcast.operators.neighbors import LIST_LENGTH, top_n_per_user
from starcast.operators.ratings import PAIR
from starcast.operators.reports import fill_missing_groups
from starcast.operators.skew import skew_join

ERROR_BUCKETS = range(5)


def join_ground_truth(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Inner-join ground-truth ratings with the mean non-null ``prediction`` for each user-business pair."""
    per_pair = (
        predictions.dropna(subset="prediction")
        .groupBy(PAIR)
        .agg(avg("prediction").alias("prediction"))
    )
    return skew_join(ground_truth, (per_pair, PAIR))


def error(prediction: Column | str) -> Column:
    return (col(prediction) if isinstance(prediction, str) else prediction) - col(
        "stars"
    )


def rmse(prediction: Column | str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(error(prediction), 2)))


def mae(prediction: Column | str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error(prediction)))


def error_bucket(prediction: Column | str) -> Column:
    """Bucket the absolute error by whole stars. The last of ``ERROR_BUCKETS`` is open-ended."""
    abs_error = round_score(F.abs(error(prediction)))
    return (
        when(abs_error >= ERROR_BUCKETS[-1], ERROR_BUCKETS[-1])
        .otherwise(abs_error)
        .cast("int")
    )


def error_distribution(scored: DataFrame, prediction_col: str) -> DataFrame:
    """Count rows per error bucket, including empty buckets. Returns ``error_bucket, n``."""
    counts = scored.groupBy(error_bucket(prediction_col).alias("error_bucket")).agg(
        count("*").alias("n")
    )
    return fill_missing_groups(counts, "error_bucket", ERROR_BUCKETS, ["n"])


def mixture_errors(
    scored: DataFrame,
    predictions: Sequence[Column],
    weight_grid: Sequence[Sequence[int]],
) -> DataFrame:
    """Compute the RMSE of the weighted mean of ``predictions`` for each set of weights.

    Returns one row with ``n`` and ``mixes``, an array of ``rmse, shares`` structs.
    A blend's squared error is a quadratic form in its weights, so a single pass that averages the
    pairwise products of the predictors' errors is enough for any number of blends.
    """
    errors = [error(prediction) for prediction in predictions]
    index_pairs = list(combinations_with_replacement(range(len(errors)), 2))
    moments = scored.agg(
        count("*").alias("n"),
        *[avg(errors[i] * errors[j]).alias(f"moment_{i}_{j}") for i, j in index_pairs],
    )

    def evaluate_blend(weights: Column) -> Column:
        total_weight = sum(weights[i] for i in range(len(errors)))
        mse = sum(
            (1 if i == j else 2)
            * (weights[i] / total_weight)
            * (weights[j] / total_weight)
            * col(f"moment_{i}_{j}")
            for i, j in index_pairs
        )
        return struct(sqrt(F.abs(mse)).alias("rmse"), weights.alias("shares"))

    return moments.select(
        "n",
        transform(
            lit([list(weights) for weights in weight_grid]), evaluate_blend
        ).alias("mixes"),
    )


def ranking_quality(
    scored: DataFrame, prediction_col: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute DCG and NDCG at ``k`` for users with at least two scored businesses.

    The scored pairs must be distinct. Returns ``user_id, n_businesses, dcg, ndcg``.
    """

    def compute_dcg(order_col: str, output_col: str) -> DataFrame:
        discounted_gain = col("stars") / log2(col("list_rank") + 1)
        return (
            top_n_per_user(scored, order_col, k)
            .groupBy("user_id")
            .agg(F.sum(discounted_gain).alias(output_col))
        )

    users = (
        scored.groupBy("user_id")
        .agg(count("*").alias("n_businesses"))
        .filter(col("n_businesses") > 1)
    )
    gains = users.join(compute_dcg(prediction_col, "dcg"), "user_id").join(
        compute_dcg("stars", "ideal"), "user_id"
    )
    return gains.select(
        "user_id", "n_businesses", "dcg", try_divide("dcg", "ideal").alias("ndcg")
    )


def hit_rates(recommendations: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute hit rate, mean recall and coverage counts for ``recommendations`` against ``targets``.

    Both inputs must contain distinct pairs, and every user with recommendations must have a target.
    """
    user_lists = recommendations.groupBy("user_id").agg(
        collect_list("business_id").alias("listed")
    )
    per_user = (
        skew_join(targets, (user_lists, "user_id"), how="left")
        .groupBy("user_id", "listed")
        .agg(
            count_if(array_contains("listed", col("business_id"))).alias("hits"),
            count("*").alias("targets"),
        )
    )
    exploded = per_user.select(
        "hits", "targets", posexplode_outer("listed").alias("place", "business_id")
    )
    hits = when(zeroifnull("place") == 0, col("hits"))
    return exploded.agg(
        count(hits).alias("n_users"),
        count_if(col("place") == 0).alias("n_served"),
        count_distinct("business_id").alias("n_businesses"),
        zeroifnull(F.sum(hits)).alias("n_hits"),
        avg(signum(hits)).alias("hit_rate"),
        avg(hits / col("targets")).alias("mean_recall"),
    )
