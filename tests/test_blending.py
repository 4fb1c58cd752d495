import csv
import io
import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcast import cli
from starcast.models.boosted_trees import RatingModel, fit_model
from starcast.models.settings import TreeSetting
from starcast.operators.features import FeatureTables
from starcast.plans import item_cf_sql
from starcast.plans.feature_tables_sql import SCORING_FEATURES
from starcast.sources.storage import StoragePath
from tests.support import assert_matches_sql

SMALL_TREE_SETTING = TreeSetting(0.5, 4, 3, min_leaf_rows=20)


@pytest.fixture(scope="module")
def delivery_dir(small_dir, tmp_path_factory):
    """Write the raw sample lines to CSV and JSON files and return their directory."""
    raw_dir = tmp_path_factory.mktemp("delivery")
    lines_by_file = defaultdict(list)
    for table in ("csv_lines", "json_lines"):
        for row in (
            pq.read_table(f"{small_dir}/{table}.parquet").sort_by("line_no").to_pylist()
        ):
            lines_by_file[row["file_name"]].append(row["line"] + "\n")
    for name, lines in lines_by_file.items():
        (raw_dir / name).write_text("".join(lines), encoding="utf-8")
    return raw_dir


def read_written_predictions(out_dir):
    parts = sorted(Path(out_dir).glob("v*/predictions/*.csv"))
    rows = [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_text(encoding="utf-8")))
    ]
    return [
        (row["user_id"], row["business_id"], float(row["prediction"])) for row in rows
    ]


def test_cli_blend_uses_tuned_hyperparameters(spark, delivery_dir, tmp_path):
    with StoragePath(spark, str(tmp_path / "tuning")).new_version() as staging_dir:
        (staging_dir / "setting.json").write_json(vars(SMALL_TREE_SETTING))
    paths = {
        "input": delivery_dir,
        "pairs": delivery_dir / "pairs*",
        "tuning": tmp_path / "tuning",
        "out": tmp_path,
    }
    args = cli.parse_arguments(
        [
            "blend",
            *(f"--{name}={path}" for name, path in paths.items()),
            "--categories=2",
        ]
    )
    args.run(spark, args)
    model = RatingModel.load(StoragePath(spark, str(tmp_path)).latest() / "model")
    assert model.setting == SMALL_TREE_SETTING and len(model.vocabulary) == 2


def test_cli_item_cf_scores_specified_files(spark, small_dir, delivery_dir, tmp_path):
    file_args = [
        arg
        for dataset in ("train", "val", "pairs")
        for arg in (f"--{dataset}", f"{delivery_dir}/{dataset}*")
    ]
    args = cli.parse_arguments(["item-cf", *file_args, "--out", str(tmp_path)])
    assert_matches_sql(
        args.run(spark, args), item_cf_sql.ITEM_CF_PREDICT_FROM_FILES, small_dir
    )


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.JOBS
    )
