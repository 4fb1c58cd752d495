"""Statistics for feature selection and monitoring that do not require fitting a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    map_keys,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from starcast.functions.profile_fields import (
    TRUE_TEXT,
    parse_attributes,
    split_categories,
)
from starcast.functions.validity import finite_or_null
from starcast.operators.ratings import rating_totals
from starcast.operators.reports import fill_missing_groups
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize

QUANTILE_RANK_ERROR = 0.0002
DISTINCT_COUNT_ERROR = 0.018


def feature_drift(
    train_df: DataFrame, score_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's missing count, mean and standard deviation between training and scoring data.

    ``shift`` is the difference in means, measured in training standard deviations.
    """

    def summarize(df: DataFrame, prefix: str) -> DataFrame:
        stddev = when(_is_constant("value"), 0.0).otherwise(stddev_pop("value"))
        per_feature = (
            _unpivot_features(df, features)
            .groupBy("feature")
            .agg(
                count_if(col("value").isNull()).alias(f"{prefix}_missing"),
                avg("value").alias(f"{prefix}_mean"),
                stddev.alias(f"{prefix}_std"),
            )
        )
        return fill_missing_groups(
            per_feature, "feature", features, [f"{prefix}_missing"]
        )

    joined = summarize(train_df, "train").join(summarize(score_df, "score"), "feature")
    stat_cols = [
        f"{prefix}_{stat}"
        for stat in ("missing", "mean", "std")
        for prefix in ("train", "score")
    ]
    shift = try_divide(col("score_mean") - col("train_mean"), col("train_std"))
    return joined.select("feature", *stat_cols, shift.alias("shift"))


def feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation between each feature's finite values and ``stars``.

    Returns ``feature, n, correlation``. The correlation is null if either variable is constant.
    """
    values = _unpivot_features(df, features, keep=["stars"]).dropna(subset="value")
    correlation = try_divide(
        covar_pop("value", "stars"), stddev_pop("value") * stddev_pop("stars")
    )
    has_variance = ~_is_constant("value") & ~_is_constant("stars")
    report = values.groupBy("feature").agg(
        count("*").alias("n"), when(has_variance, correlation).alias("correlation")
    )
    return fill_missing_groups(report, "feature", features, ["n"])


def feature_deciles(
    df: DataFrame, features: Sequence[str], rank_error: float = QUANTILE_RANK_ERROR
) -> DataFrame:
    """Approximate deciles with one mergeable sketch per feature. Returns ``feature, decile, n, quantile_value``."""
    deciles = percentile_approx(
        "value", [decile / 10 for decile in range(1, 10)], int(1 / rank_error)
    )
    values = _unpivot_features(df, features)
    sketches = values.groupBy("feature").agg(
        count("value").alias("n"), deciles.alias("deciles")
    )
    exploded = sketches.select(
        "feature", "n", posexplode("deciles").alias("index", "quantile_value")
    )
    return exploded.select(
        "feature", (col("index") + 1).alias("decile"), "n", "quantile_value"
    )


def category_rating_stats(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``category, n_businesses, n_ratings, mean_stars``. Ratings are pre-aggregated per business."""
    totals = _with_rating_totals(
        businesses.select("business_id", "categories"), ratings
    )
    return (
        totals.withColumn("category", _explode_distinct_categories())
        .groupBy("category")
        .agg(
            count("*").alias("n_businesses"),
            F.sum("n_ratings").alias("n_ratings"),
            try_divide(F.sum("total_stars"), F.sum("n_ratings")).alias("mean_stars"),
        )
    )


def category_reach(
    ratings: DataFrame,
    businesses: DataFrame,
    relative_error: float = DISTINCT_COUNT_ERROR,
) -> DataFrame:
    """Count ratings and approximate distinct users per category.

    Returns ``category, n_ratings, approx_users``. The aggregation shuffles only one sketch per category and task.
    """
    joined = skew_join(
        ratings, (businesses.select("business_id", "categories"), "business_id")
    )
    approx_users = approx_count_distinct("user_id", relative_error)
    by_category = joined.select(
        "user_id", _explode_distinct_categories().alias("category")
    ).groupBy("category")
    return by_category.agg(
        count("*").alias("n_ratings"), approx_users.alias("approx_users")
    )


def attribute_rating_stats(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count the businesses that define each attribute and those that set it to 'True'.

    Also returns the mean stars for businesses where it is 'True' and for all other businesses.
    """
    parsed = businesses.select(
        "business_id", parse_attributes(col("attributes")).alias("attributes")
    )
    totals = materialize(_with_rating_totals(parsed, ratings))
    total_ratings, total_stars = totals.agg(
        F.sum("n_ratings"), F.sum("total_stars")
    ).first()

    exploded = totals.withColumn(
        "attribute", explode(array_distinct(map_keys("attributes")))
    )
    is_true = col("attributes")[col("attribute")] == TRUE_TEXT
    true_ratings = F.sum(when(is_true, col("n_ratings")).otherwise(0))
    true_stars = F.sum(when(is_true, col("total_stars")).otherwise(0))
    return exploded.groupBy("attribute").agg(
        count("*").alias("n_stated"),
        count_if(is_true).alias("n_true"),
        try_divide(true_stars, true_ratings).alias("mean_true"),
        try_divide(
            lit(total_stars) - true_stars, lit(total_ratings) - true_ratings
        ).alias("mean_other"),
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features into ``feature, value`` rows, replacing non-finite values with null."""
    cleaned = df.select(*keep, *[finite_or_null(name).alias(name) for name in features])
    return cleaned.unpivot(list(keep), list(features), "feature", "value")


def _is_constant(col_name: str) -> Column:
    # Compare min and max because a variance merged across partitions can be nonzero due to rounding error.
    return F.min(col_name) == F.max(col_name)


def _explode_distinct_categories() -> Column:
    return explode(array_distinct(split_categories(col("categories"))))


def _with_rating_totals(businesses: DataFrame, ratings: DataFrame) -> DataFrame:
    totals = businesses.join(
        rating_totals(ratings, "business_id"), "business_id", "left"
    )
    return totals.fillna(0, ["n_ratings", "total_stars"])
