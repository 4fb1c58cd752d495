"""Labelled training data, materialized once for reuse across passes and model fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bit_xor, count, stddev_pop, struct, xxhash64

from starcast.operators.features import FEATURES
from starcast.operators.vectors import fill_value_aggregates
from starcast.sources.storage import StoragePath, new_scratch_path


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows and their summary statistics.

    ``rows`` contains ``row_key, stars`` and the features. ``fingerprint`` changes when any row does.
    """

    rows: DataFrame
    n_rows: int
    label_mean: float
    label_std: float
    fingerprint: int
    fill_values: dict[str, float]

    @classmethod
    def of(
        cls,
        ratings_with_features: DataFrame,
        features: Sequence[str] = FEATURES,
        path: StoragePath | None = None,
    ) -> TrainingSet:
        """Build a training set from ratings with ``position`` and feature columns, stored at ``path`` or a scratch path."""
        path = path or new_scratch_path(ratings_with_features.sparkSession)
        keyed = ratings_with_features.select(row_key(), "stars", *features)
        # Balanced, sorted partitions make the bin edges, and therefore the models, reproducible across runs.
        train_df = path.write_table(
            keyed.repartition("row_key").sortWithinPartitions("row_key")
        )
        *summary, fill_values = train_df.agg(
            count("*"),
            avg("stars"),
            stddev_pop("stars"),
            bit_xor(xxhash64(*train_df.columns)),
            struct(*fill_value_aggregates(features)),
        ).first()
        if summary[0] == 0:
            raise ValueError(
                "no rating has both a user and a business profile to train on"
            )
        return cls(train_df, *summary, fill_values.asDict())


def row_key() -> Column:
    """Hash a rating's ``position`` to assign rows to folds and partitions evenly and deterministically."""
    return xxhash64("position").alias("row_key")
