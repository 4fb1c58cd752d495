"""Output sinks for prediction files, published tables and quarantined rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from starcast.session import shuffle_cleanup
from starcast.sources.storage import StoragePath, resolve_output_folder

# Preserve whitespace in IDs, and escape quotes by doubling them per RFC 4180.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined or skipped."""


def quarantine(
    rejected_df: DataFrame, output_path: StoragePath, strict: bool = False
) -> None:
    """Write rejected rows, including their ``reason`` column. In strict mode, raise if there are any."""
    if strict:
        reason_counts = dict(rejected_df.groupBy("reason").count().collect())
        if reason_counts:
            summary = ", ".join(
                f"{count} {reason}" for reason, count in sorted(reason_counts.items())
            )
            raise RejectedInputError(f"strict mode found unusable input: {summary}")
    output_path.write_table(rejected_df)


def publish_table(df: DataFrame, out_dir: str | None, **documents: Any) -> DataFrame:
    """Publish ``df`` as ``table``, and each document as ``<name>.json``, in a single new version."""
    output_path = resolve_output_folder(df.sparkSession, out_dir)
    with output_path.new_version() as staging_path:
        (staging_path / "table").write_table(df)
        for name, document in documents.items():
            (staging_path / f"{name}.json").write_json(document)
    return (output_path.latest() / "table").read_table(df.schema)


def write_predictions_csv(
    predictions_df: DataFrame, output_path: StoragePath, sort_cols: Sequence[str]
) -> None:
    """Write ``user_id,business_id,prediction`` CSV files, each with a header.

    Part files are written in parallel. Reading them in filename order yields rows sorted by ``sort_cols``.
    """
    sorted_df = predictions_df.orderBy(*sort_cols).select(
        "user_id", "business_id", "prediction"
    )
    with shuffle_cleanup(predictions_df.sparkSession):
        sorted_df.write.options(**_CSV_OPTIONS).csv(output_path.path)


def read_predictions_csv(input_path: StoragePath) -> DataFrame:
    reader = input_path.spark.read.schema(
        "user_id string, business_id string, prediction double"
    )
    predictions_df = reader.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    ).csv(input_path.path)
    # Null IDs are never written, but the CSV reader parses empty strings as null.
    return predictions_df.fillna("")
