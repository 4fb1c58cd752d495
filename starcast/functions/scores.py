"""The collaborative filtering (CF) score, its fallbacks, and its blend with the model prediction."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Scoring defaults: the fallback rating, the neighbourhood size, the weights of the neighbour,
# user and business means, and the weight of the CF score in the blend.
FALLBACK_RATING = 3.7
NEIGHBOR_COUNT = 14
MEAN_WEIGHTS = (0.2, 0.4, 0.4)
CF_WEIGHT = 0.05

MEAN_COLUMNS = ("neighbor_mean", "user_mean", "business_mean")
COLD_BRANCHES = ("cold_user", "cold_item")
BRANCHES = (*COLD_BRANCHES, "no_neighbor", "neighbors")


@dataclass(frozen=True)
class ScoreRule:
    """Parameters of the CF score. ``weights`` are in ``MEAN_COLUMNS`` order."""

    neighbors: int = NEIGHBOR_COUNT
    weights: tuple[float, float, float] = MEAN_WEIGHTS
    fallback: float = FALLBACK_RATING

    def __post_init__(self) -> None:
        if self.neighbors < 1 or len(self.weights) != len(MEAN_COLUMNS):
            raise ValueError(
                f"a score needs at least one neighbour and three weights: {self}"
            )


def cf_branch() -> Column:
    """Label each row with one of ``BRANCHES``, based on which ``MEAN_COLUMNS`` are null."""
    return (
        when(col("user_mean").isNull(), "cold_user")
        .when(col("business_mean").isNull(), "cold_item")
        .when(col("neighbor_mean").isNull(), "no_neighbor")
        .otherwise("neighbors")
    )


def cf_score(
    rule: ScoreRule = ScoreRule(), neighbor_mean_col: str = "neighbor_mean"
) -> Column:
    """Compute the weighted sum of the three means.

    If any is null, fall back to the user mean for a cold-start business, otherwise to ``rule.fallback``.
    """
    neighbor_mean = col(neighbor_mean_col)
    user_mean = col("user_mean")
    business_mean = col("business_mean")
    neighbor_weight, user_weight, business_weight = rule.weights
    weighted_sum = (
        neighbor_weight * neighbor_mean
        + user_weight * user_mean
        + business_weight * business_mean
    )
    return coalesce(
        weighted_sum, when(business_mean.isNull(), user_mean), lit(float(rule.fallback))
    )


def blend_predictions(
    cf: Column, model: Column, cf_weight: float = CF_WEIGHT
) -> Column:
    """Blend the CF and model predictions without clipping. Use the CF score alone if ``model`` is null."""
    return coalesce(cf_weight * cf + (1 - cf_weight) * model, cf)


def round_score(score: Column) -> Column:
    """Round a score to nine decimal places so that floating-point summation order cannot break ties."""
    return F.round(score, 9)
