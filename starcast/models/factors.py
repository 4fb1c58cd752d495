"""A latent factor model: user and business biases, plus alternating least squares (ALS) on the residuals.

An id's normal equations are sums over its ratings. Hot keys use partial aggregation, so their ratings never
all land in one task. For other keys the raw ratings are smaller than the partial sums and are shuffled instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
    zip_with,
)

from starcast.functions.scores import FALLBACK_RATING
from starcast.models.biases import fit_biases
from starcast.operators.numbering import IdMapping
from starcast.operators.ratings import PAIR, rating_matrix, user_mean_rating
from starcast.operators.skew import (
    find_hot_keys,
    skew_join,
    apply_by_key,
    repeated_lookup,
)
from starcast.session import task_count
from starcast.sources.storage import materialize, replace_materialized


@dataclass(frozen=True)
class FactorSetting:
    rank: int = 4
    regularization: float = 0.3
    iterations: int = 6
    bias_sweeps: int = 2
    bias_shrinkage: float = 3.0


@dataclass(frozen=True)
class FactorModel:
    """Stores ``*_bias`` and ``*_factors`` for each id. Users also have ``user_mean`` as a fallback prediction."""

    global_mean: float
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, setting: FactorSetting = FactorSetting()
    ) -> FactorModel:
        """Fit the model on the latest rating of each user-business pair."""
        user_mapping, business_mapping = (IdMapping.of(ratings, key) for key in PAIR)
        encoded = user_mapping.encode(
            business_mapping.encode(ratings.select(*PAIR, "stars", "position"))
        )
        matrix = materialize(rating_matrix(encoded))
        latest = matrix.select(*PAIR, "stars")
        unit_weighted = latest.withColumns(
            {"n_ratings": lit(1), "total_stars": col("stars")}
        )
        biases = fit_biases(unit_weighted, setting.bias_sweeps, setting.bias_shrinkage)
        if biases.global_mean is None:
            # With no ratings, both tables are empty and every request is a cold start.
            users = user_mapping.table.selectExpr(
                "user_id", "0d user_bias", "array(0d) user_factors", "0d user_mean"
            )
            business_ids = business_mapping.table
            businesses = business_ids.selectExpr(
                "business_id", "0d business_bias", "array(0d) business_factors"
            )
            return cls(0.0, users, businesses)

        users, businesses = (
            table.select(f"{entity}_id", col("bias").alias(f"{entity}_bias"))
            for entity, table in (
                ("user", biases.users),
                ("business", biases.businesses),
            )
        )
        residual = (
            col("stars") - biases.global_mean - col("user_bias") - col("business_bias")
        )
        examples = skew_join(
            latest, (users, "user_id"), (businesses, "business_id")
        ).select(*PAIR, residual.alias("rest"))
        user_factors, business_factors = _run_als(
            materialize(examples), business_mapping, setting
        )

        user_means = user_mean_rating(matrix).select("user_id", "user_mean")
        per_user = users.join(
            user_factors.toDF("user_id", "user_factors"), "user_id"
        ).join(user_means, "user_id")
        per_business = businesses.join(
            business_factors.toDF("business_id", "business_factors"), "business_id"
        )
        per_user = user_mapping.decode(per_user)
        per_business = business_mapping.decode(per_business)
        return cls(biases.global_mean, materialize(per_user), materialize(per_business))

    def predict(
        self, requests: DataFrame, fallback: float = FALLBACK_RATING
    ) -> DataFrame:
        """Add ``branch`` and the unclipped ``prediction`` to every request row."""
        joined = skew_join(
            requests,
            (self.users, "user_id"),
            (self.businesses, "business_id"),
            how="left",
        )
        products = zip_with("user_factors", "business_factors", lambda a, b: a * b)
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        score = self.global_mean + col("user_bias") + col("business_bias") + dot_product
        branch = (
            when(col("user_bias").isNull(), "cold_user")
            .when(col("business_bias").isNull(), "cold_item")
            .otherwise("factors")
        )
        prediction = coalesce(score, "user_mean", lit(fallback))
        return joined.select(
            *requests.columns, branch.alias("branch"), prediction.alias("prediction")
        )


def _run_als(
    examples: DataFrame, business_mapping: IdMapping, setting: FactorSetting
) -> tuple[DataFrame, DataFrame]:
    """Fit user and business ``factors`` to the residuals in ``rest``, initialized from hashes of the business ids."""
    initial = [
        xxhash64("business_id", lit(index)) / float(1 << 63)
        for index in range(setting.rank)
    ]
    users = businesses = business_mapping.table.select("number", array(*initial)).toDF(
        "business_id", "factors"
    )
    n_tasks = task_count(
        examples.sparkSession, examples.count(), least=50_000, most=2_000_000
    )
    hot_keys = {key: find_hot_keys(examples, key) for key in PAIR}

    def solve_factors(df: DataFrame, key: str) -> DataFrame:
        return apply_by_key(
            df,
            key,
            hot_keys[key],
            n_tasks,
            lambda subset: _solve_least_squares(subset, key, setting),
        )

    with (
        repeated_lookup(examples, "user_id", n_tasks) as join_users,
        repeated_lookup(examples, "business_id", n_tasks) as join_businesses,
    ):
        for _ in range(setting.iterations):
            users = replace_materialized(
                users, solve_factors(join_businesses(businesses), "user_id")
            )
            businesses = replace_materialized(
                businesses, solve_factors(join_users(users), "business_id")
            )
    return users, businesses


def _solve_least_squares(
    examples: DataFrame, key: str, setting: FactorSetting
) -> DataFrame:
    """Solve for each id's ``factors`` with the other side's fixed, scaling the L2 penalty by its rating count."""
    rank = setting.rank
    fixed = [col("factors")[index] for index in range(setting.rank)]
    upper = np.triu_indices(rank)
    gram = [
        F.sum(fixed[i] * fixed[j] + setting.regularization * int(i == j))
        for i, j in zip(*upper)
    ]
    moments = [F.sum(factor * col("rest")) for factor in fixed]

    def solve(sums: pa.Array) -> pa.Array:
        sums = sums.flatten().to_numpy().reshape(len(sums), -1)
        matrices = np.empty((len(sums), rank, rank))
        matrices[:, *upper] = matrices[:, *upper[::-1]] = sums[:, :-rank]
        solutions = np.linalg.solve(matrices, sums[:, -rank:, None]).ravel()
        return pa.ListArray.from_arrays(np.arange(len(sums) + 1) * rank, solutions)

    aggregated = examples.groupBy(key).agg(array(*gram, *moments).alias("sums"))
    return aggregated.select(
        key, arrow_udf(solve, "array<double>")("sums").alias("factors")
    )
