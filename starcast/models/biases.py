"""Jointly estimated user and business rating biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcast.operators.ratings import PAIR
from starcast.operators.skew import repeated_lookup
from starcast.session import task_count
from starcast.sources.storage import materialize, replace_materialized

BIAS_ITERATIONS = 10
SHRINKAGE = 5.0


@dataclass(frozen=True)
class Biases:
    """Fitted biases. Each table has an id column, ``n_ratings`` and ``bias``, an offset from ``global_mean``."""

    global_mean: float | None
    users: DataFrame
    businesses: DataFrame


def fit_biases(
    matrix: DataFrame, iterations: int = BIAS_ITERATIONS, shrinkage: float = SHRINKAGE
) -> Biases:
    """Fit business and user biases on a materialized ``rating_matrix`` by alternating updates, starting from 0.

    Each bias is the sum of the id's residuals, after subtracting the other side's biases, divided by its
    rating count plus ``shrinkage``. This shrinks the biases of ids with few ratings towards 0.
    """
    if iterations < 1:
        raise ValueError(f"at least one sweep is needed, not {iterations}")
    n_pairs, mean = matrix.agg(
        count("*"), F.sum("total_stars") / F.sum("n_ratings")
    ).first()
    weight = col("n_ratings")
    centred = matrix.select(
        *PAIR, weight, (col("total_stars") - weight * lit(mean)).alias("excess")
    )

    def estimate_biases(df: DataFrame, key: str) -> DataFrame:
        bias = F.sum(col("excess") - weight * col("bias")) / (F.sum(weight) + shrinkage)
        return df.groupBy(key).agg(F.sum(weight).alias("n_ratings"), bias.alias("bias"))

    n_tasks = task_count(matrix.sparkSession, n_pairs, least=50_000, most=2_000_000)
    with (
        repeated_lookup(centred, "user_id", n_tasks) as join_users,
        repeated_lookup(centred, "business_id", n_tasks) as join_businesses,
    ):
        with_user_bias = users = centred.withColumn("bias", lit(0.0))
        for iteration in range(1, iterations + 1):
            businesses = estimate_biases(with_user_bias, "business_id")
            if iteration == iterations:
                businesses = materialize(businesses)
            users = replace_materialized(
                users,
                estimate_biases(
                    join_businesses(businesses.drop("n_ratings")), "user_id"
                ),
            )
            with_user_bias = join_users(users.drop("n_ratings"))
    return Biases(mean, users, businesses)
