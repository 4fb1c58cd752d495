import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from starcast.operators.components import component_roots
from starcast.sources.sinks import (
    publish_table,
    read_predictions_csv,
    write_predictions_csv,
)
from starcast.sources.storage import (
    StoragePath,
    materialize,
    release,
    new_scratch_path,
    get_shared_folder,
)
from tests.odd_rows import EDGE_CASE_IDS
from tests.support import collect_rows


def test_each_publish_creates_one_complete_version(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path), note={"run": 1})
    publish_table(spark.range(5), str(tmp_path), note={"run": "zwölf"})
    output = StoragePath(spark, str(tmp_path))
    assert output.versions() == ["v00000001", "v00000002"]
    assert (output.latest() / "table").read_table().count() == 5
    assert (output.latest() / "note.json").read_json() == {"run": "zwölf"}


def test_failed_publish_leaves_only_previous_version(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="midway"):
        publish_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('midway'), id) AS id"),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["v00000001"]


def test_staged_version_is_hidden_and_does_not_overwrite_concurrent_publish(
    spark, tmp_path
):
    output = StoragePath(spark, str(tmp_path))
    with pytest.raises(Exception, match="exists"), output.new_version() as staging_dir:
        (staging_dir / "table").write_table(spark.range(1))
        assert output.versions() == []
        publish_table(spark.range(2), str(tmp_path))
    assert (output.latest() / "table").read_table().count() == 2


def test_scratch_tables_are_written_to_configured_directory(spark):
    shared_dir = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_iterative_job_keeps_only_final_scratch_table(spark):
    scratch_dir = StoragePath(spark, str(Path(new_scratch_path(spark).path).parent))
    n_tables_before = len(scratch_dir.names())
    roots = component_roots(spark.range(8).selectExpr("id", "id + 1 AS next"))
    assert {row.root for row in roots.collect()} == {0} and len(
        scratch_dir.names()
    ) == n_tables_before + 1


def test_release_ignores_non_scratch_tables(spark, tmp_path):
    df = StoragePath(spark, str(tmp_path / "table")).write_table(spark.range(3))
    release(df)
    assert df.count() == 3


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_predictions_csv_preserves_order_and_edge_case_ids(spark, tmp_path):
    ids = [
        *EDGE_CASE_IDS,
        "return\r",
        "\ttab",
        "both\r\nends",
        '"',
        '""',
        "slash\\",
        "user_id",
    ]
    rows = [
        (user, business, 1 / (index + 3))
        for index, (user, business) in enumerate(zip(ids, ids[::-1]))
    ]
    df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(rows)],
        "line_no int, user_id string, business_id string, prediction double",
    )
    output_dir = StoragePath(spark, str(tmp_path / "predictions"))
    write_predictions_csv(df.repartition(4), output_dir, ["line_no"])
    assert sorted(collect_rows(read_predictions_csv(output_dir))) == sorted(rows)

    written_rows = []
    for part_file in sorted((tmp_path / "predictions").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["user_id", "business_id", "prediction"]
        written_rows += [
            (user, business, float(prediction))
            for user, business, prediction in records
        ]
    assert written_rows == rows
