"""Retrain the model as the rating feed grows, publishing it only when validation RMSE improves."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starcast.models.boosted_trees import MODEL_SCORE, fit_from_features
from starcast.models.settings import SHORT_SETTING, TreeSetting
from starcast.operators.evaluation import rmse
from starcast.operators.features import FeatureTables
from starcast.operators.ratings import (
    PAIR,
    distinct_pairs,
    union_ratings,
    filter_valid_rows,
)
from starcast.operators.reports import create_small_dataframe
from starcast.operators.skew import skew_join
from starcast.plans.inputs import Inputs
from starcast.sources.storage import StoragePath, materialize, resolve_output_folder
from starcast.sources.tables import SCHEMAS
from starcast.streaming.batch_tables import BatchLog
from starcast.streaming.feed import distinct_feed
from starcast.streaming.runner import TriggerConfig, run_batches

MIN_GROWTH = 0.05
FIRST_FIT = -1
_DECISION = "batch_id bigint, n_ratings bigint, rmse double, best_rmse_before double, published boolean"


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    setting: TreeSetting = SHORT_SETTING,
    min_growth: float = MIN_GROWTH,
) -> DataFrame:
    """Retrain on the training and feed ratings whenever their count grows by more than the fraction ``min_growth``.

    Each model is evaluated on the validation set, whose pairs are excluded from the feed to prevent
    leakage. A model with a new lowest RMSE is published as the next version in ``models`` for use by
    ``model_predict``. Returns one row per training run; batch -1 is the initial fit before streaming.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    trainer = _Trainer(inputs, output_path, setting, min_growth)
    trainer.refit_if_due(FIRST_FIT)
    run_batches(distinct_feed(inputs, pace), trainer.take, output_path, pace)
    return trainer.decisions.read()


class _Trainer:
    """Retrains based only on the inputs and persisted state, so decisions are deterministic across restarts."""

    def __init__(
        self,
        inputs: Inputs,
        output_path: StoragePath,
        setting: TreeSetting,
        min_growth: float,
    ) -> None:
        self.inputs = inputs
        self.setting = setting
        self.min_growth = min_growth
        self.tables = FeatureTables.build(inputs.profiles())
        self.arrived = BatchLog(output_path / "ratings", SCHEMAS["ratings_train"])
        self.decisions = BatchLog(output_path / "decisions", _DECISION)
        self.models = output_path / "models"

    @cached_property
    def train(self) -> DataFrame:
        """Training ratings joined with their features, materialized once and reused across training runs."""
        features_df = self.tables.attach(self.inputs.ratings("train"))
        return materialize(
            features_df.select("position", "stars", *self.tables.features)
        )

    @cached_property
    def held_out(self) -> DataFrame:
        return materialize(
            self.tables.attach(self.inputs.held_out()).select(
                "stars", *self.tables.features
            )
        )

    def take(self, rows: DataFrame, batch_id: int) -> None:
        new_ratings_df = skew_join(
            filter_valid_rows(rows),
            (distinct_pairs(self.inputs.held_out()), PAIR),
            how="left_anti",
        )
        self.arrived.append(
            batch_id, new_ratings_df.selectExpr("rating_id AS line_no", *PAIR, "stars")
        )
        self.refit_if_due(batch_id)

    def refit_if_due(self, batch_id: int) -> None:
        logged_batch_ids = self.decisions.batch_ids()
        if batch_id in logged_batch_ids:
            return
        last_run = self.decisions.read(logged_batch_ids[-1:]).first()
        ratings_df = filter_valid_rows(
            union_ratings(
                {
                    "train": self.inputs.table("ratings_train"),
                    "feed": self.arrived.read(),
                }
            )
        )
        n_ratings = ratings_df.count()
        if last_run and n_ratings <= last_run.n_ratings * (1 + self.min_growth):
            return

        feed_features_df = self.tables.attach(
            ratings_df.filter("subset = 'feed'")
        ).select(self.train.columns)
        model = fit_from_features(
            self.train.union(feed_features_df), self.tables, self.setting
        )
        (val_rmse,) = model.predict(self.held_out).agg(rmse(MODEL_SCORE)).first()
        if val_rmse is None:
            raise ValueError(
                "no validation rating has both a user and a business profile"
            )
        best_rmse = last_run and (
            last_run.rmse if last_run.published else last_run.best_rmse_before
        )
        is_better = best_rmse is None or val_rmse < best_rmse
        if is_better and not self._is_published(batch_id):
            with self.models.new_version() as staging_path:
                model.save(staging_path / "model")
                (staging_path / "origin.json").write_json(
                    {"batch_id": batch_id, "rmse": val_rmse}
                )
        decision = (batch_id, n_ratings, val_rmse, best_rmse, is_better)
        self.decisions.append(
            batch_id, create_small_dataframe(self.inputs.spark, [decision], _DECISION)
        )

    def _is_published(self, batch_id: int) -> bool:
        """Check whether a previous run published this batch's model but stopped before logging the decision."""
        has_versions = bool(self.models.versions())
        return (
            has_versions
            and (self.models.latest() / "origin.json").read_json()["batch_id"]
            == batch_id
        )
