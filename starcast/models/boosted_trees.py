"""The rating model: gradient-boosted trees and the feature metadata needed for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit

from starcast.functions.records import to_struct_array
from starcast.models.boosting import FitSpec, grow
from starcast.models.settings import DEFAULT_SETTING, TreeSetting
from starcast.models.training_set import TrainingSet
from starcast.models.trees import Trees
from starcast.operators.features import FeatureConfig, FeatureTables
from starcast.operators.vectors import impute_feature
from starcast.operators.waves import Waves
from starcast.sources.storage import StoragePath, release, temporary_folder

MODEL_SCORE = "model_prediction"


@dataclass(frozen=True)
class RatingModel:
    """A fitted rating model. ``fill_values`` defines the feature order and each feature's imputation value."""

    trees: Trees
    setting: TreeSetting
    vocabulary: list[str]
    choice: FeatureConfig
    fill_values: dict[str, float]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        vocabulary: Sequence[str],
        setting: TreeSetting = DEFAULT_SETTING,
        choice: FeatureConfig = FeatureConfig(),
    ) -> RatingModel:
        """Train a model. ``vocabulary`` and ``choice`` must match those used to build the training set."""
        (result,) = grow(training, [FitSpec(setting)])
        return cls(
            result.trees, setting, list(vocabulary), choice, training.fill_values
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the unclipped ``model_prediction`` column to a DataFrame containing the model's features."""
        trees = self.trees

        def predict_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(trees.predict(np.array(columns)))

        return features_df.withColumn(
            MODEL_SCORE, arrow_udf(predict_batch, "double")(*self._inputs())
        )

    def explain(self, features_df: DataFrame) -> DataFrame:
        """Return one row per input row and ``feature``, with ``feature_value``, ``contribution`` and the prediction.

        A row's prediction equals the sum of its contributions plus ``base_value``, the mean training prediction.
        """
        trees = self.trees

        def explain_batch(*columns: pa.Array) -> pa.Array:
            values = trees.contributions(np.array(columns)).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, len(columns)), values
            )

        contributions = arrow_udf(explain_batch, "array<double>")(*self._inputs())
        records = [
            {
                "feature": lit(name),
                "feature_value": col(name).cast("double"),
                "contribution": col("credits")[i],
            }
            for i, name in enumerate(self.fill_values)
        ]
        base_value = lit(trees.base + float(trees.node_values()[:, 1].sum())).alias(
            "base_value"
        )
        scored = self.predict(features_df).withColumn("credits", contributions)
        return scored.select("*", inline(to_struct_array(records)), base_value).drop(
            "credits"
        )

    def _inputs(self) -> list[Column]:
        return [impute_feature(name, value) for name, value in self.fill_values.items()]

    def save(self, folder: StoragePath) -> None:
        (folder / "trees.json").write_json(self.trees.to_json())
        metadata = {
            "setting": asdict(self.setting),
            "vocabulary": self.vocabulary,
            "choice": asdict(self.choice),
            "fill_values": self.fill_values,
        }
        (folder / "inputs.json").write_json(metadata)

    @classmethod
    def load(cls, folder: StoragePath) -> RatingModel:
        metadata = (folder / "inputs.json").read_json()
        trees = Trees.from_json((folder / "trees.json").read_json())
        setting = TreeSetting(**metadata["setting"])
        feature_config = FeatureConfig(**metadata["choice"])
        return cls(
            trees,
            setting,
            metadata["vocabulary"],
            feature_config,
            metadata["fill_values"],
        )


def fit_model(
    ratings: DataFrame,
    tables: FeatureTables,
    setting: TreeSetting = DEFAULT_SETTING,
    waves: Waves = Waves(),
) -> RatingModel:
    """Fit a model on the valid ``ratings`` that have both a user and a business profile in ``tables``.

    Joining the features in batches (``waves``) lowers peak disk usage, but writes the joined rows an extra time.
    """
    batches = (
        tables.attach(ratings.filter(predicate))
        for predicate in waves.shares("user_id")
    )
    features_df = waves.gather(
        batch.select("position", "stars", *tables.features) for batch in batches
    )
    try:
        return fit_from_features(features_df, tables, setting, last_use=True)
    finally:
        release(features_df)


def fit_from_features(
    features_df: DataFrame,
    tables: FeatureTables,
    setting: TreeSetting = DEFAULT_SETTING,
    last_use: bool = False,
) -> RatingModel:
    """Like ``fit_model``, but for ratings already joined with the features in ``tables``.

    If ``last_use`` is set, any temporary table backing ``features_df`` is released before training the trees.
    """
    with temporary_folder(features_df.sparkSession) as folder:
        training = TrainingSet.of(features_df, tables.features, folder)
        if last_use:
            release(features_df)
        return RatingModel.fit(training, tables.vocabulary, setting, tables.choice)
