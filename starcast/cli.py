"""Command-line interface: ``python -m starcast {list, run, blend, item-cf}``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.catalog import JOBS
from starcast.functions.scores import (
    CF_WEIGHT,
    FALLBACK_RATING,
    MEAN_WEIGHTS,
    NEIGHBOR_COUNT,
    ScoreRule,
)
from starcast.models.settings import FOLDS, FULL_GRID, QUICK_GRID
from starcast.operators.features import EXTRA_USER_FEATURES, FeatureConfig
from starcast.plans.blending import BlendOptions, blend_files
from starcast.plans.item_cf import predict_files
from starcast.plans.tree_model import tuned_setting
from starcast.session import build_session
from starcast.sources.sinks import RejectedInputError, publish_table
from starcast.sources.storage import clear_scratch

_GRIDS = {"quick": QUICK_GRID, "full": FULL_GRID}
_JOB_OPTIONS = {
    "strict": "--strict",
    "setting": "--tuning",
    "model_dir": "--model",
    "choice": "feature options",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session(arguments.master)
    try:
        arguments.run(spark, arguments).show(truncate=30)
    except (RejectedInputError, FileNotFoundError) as error:
        raise SystemExit(f"starcast: {error}") from error
    finally:
        clear_scratch(spark)
        spark.stop()


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict the stars a user would give a business."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--out", required=True, help="folder to publish the result in"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )

    feature_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    feature_parser.add_argument(
        "--categories",
        dest="n_categories",
        type=int,
        help="number of category indicators",
    )
    feature_parser.add_argument(
        "--photo-labels", nargs="+", help="labels of the photos that count"
    )
    feature_parser.add_argument(
        "--user-extras",
        nargs="+",
        choices=EXTRA_USER_FEATURES,
        help="further user features",
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, feature_parser],
        help="run one job on a data folder",
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables or files"
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on unusable input instead of setting it aside",
    )
    run_parser.add_argument(
        "--tuning",
        dest="setting",
        metavar="DIR",
        help="use the setting that tune_model published here",
    )
    run_parser.add_argument(
        "--model",
        dest="model_dir",
        metavar="DIR",
        help="use the model that train_model published here",
    )
    run_parser.set_defaults(run=_run_job_command)

    scoring_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    scoring_parser.add_argument(
        "--pairs", nargs="+", required=True, help="CSV files with the pairs to score"
    )
    scoring_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on a bad line instead of setting it aside",
    )
    scoring_parser.add_argument("--neighbors", type=int, default=NEIGHBOR_COUNT)
    scoring_parser.add_argument(
        "--weights",
        type=float,
        nargs=3,
        default=MEAN_WEIGHTS,
        help="neighbour, user, business",
    )
    scoring_parser.add_argument(
        "--fallback",
        type=float,
        default=FALLBACK_RATING,
        help="rating given without evidence",
    )

    blend_parser = subparsers.add_parser(
        "blend",
        parents=[scoring_parser, feature_parser],
        help="the whole job, from raw files",
    )
    blend_parser.add_argument(
        "--input", required=True, help="folder with the rating and profile files"
    )
    blend_parser.add_argument(
        "--cf-weight",
        type=float,
        default=CF_WEIGHT,
        help="share of the neighbourhood score",
    )
    blend_parser.add_argument("--grid", choices=_GRIDS, default="full")
    blend_parser.add_argument(
        "--tuning",
        metavar="DIR",
        help="skip the search and use the setting that tune_model published",
    )
    blend_parser.add_argument("--folds", type=int, default=FOLDS)
    blend_parser.set_defaults(run=_run_blend_command)

    item_cf_parser = subparsers.add_parser(
        "item-cf",
        parents=[scoring_parser],
        help="collaborative filtering alone, from CSV files",
    )
    item_cf_parser.add_argument(
        "--train", nargs="+", required=True, help="CSV files with ratings"
    )
    item_cf_parser.add_argument(
        "--val", nargs="+", default=[], help="CSV files with later ratings"
    )
    item_cf_parser.set_defaults(run=_run_item_cf_command)

    arguments = parser.parse_args(argv)
    feature_overrides = {
        name: value
        for name, value in vars(arguments).items()
        if name in vars(FeatureConfig())
    }
    arguments.choice = FeatureConfig(**feature_overrides) if feature_overrides else None
    if arguments.command == "run":
        for name, flag in _JOB_OPTIONS.items():
            if (
                getattr(arguments, name)
                and name not in inspect.signature(JOBS[arguments.job]).parameters
            ):
                run_parser.error(f"{arguments.job} does not take {flag}")
    return arguments


def _run_job_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    options = {
        name: getattr(arguments, name)
        for name in _JOB_OPTIONS
        if getattr(arguments, name)
    }
    if "setting" in options:
        options["setting"] = tuned_setting(spark, options["setting"])
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, arguments.data, out_dir=arguments.out, **options)
    return publish_table(job(spark, arguments.data, **options), arguments.out)


def _run_blend_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = BlendOptions(
        cf_weight=arguments.cf_weight,
        rule=_build_score_rule(arguments),
        grid=_GRIDS[arguments.grid],
        folds=arguments.folds,
        strict=arguments.strict,
        features=arguments.choice or FeatureConfig(),
        setting=arguments.tuning and tuned_setting(spark, arguments.tuning),
    )
    return blend_files(spark, arguments.input, arguments.pairs, arguments.out, options)


def _run_item_cf_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    input_paths = arguments.train, arguments.val, arguments.pairs
    return predict_files(
        spark,
        *input_paths,
        arguments.out,
        _build_score_rule(arguments),
        arguments.strict,
    )


def _build_score_rule(arguments: argparse.Namespace) -> ScoreRule:
    return ScoreRule(arguments.neighbors, tuple(arguments.weights), arguments.fallback)
