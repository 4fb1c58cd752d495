"""Ingest and validate a batch of CSV and JSON Lines files.

``data_dir`` contains either the raw files or the ``csv_lines`` and ``json_lines`` tables.
Every load publishes its ``table`` and its ``quarantine`` together as one new version, so reruns
do not create duplicates. With ``strict``, a rejected line or a file whose kind cannot be determined
fails the load before anything is published.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators.profiles import (
    latest_profiles,
    summarize_attributes,
    upsert_profiles,
)
from starcast.operators.ratings import PAIR
from starcast.plans.inputs import Inputs
from starcast.sources import csv_records
from starcast.sources.delivery import csv_delivery, delivered_requests, json_delivery
from starcast.sources.json_records import RECORD_FIELDS
from starcast.sources.sinks import quarantine
from starcast.sources.storage import resolve_output_folder


def read_ratings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the training and validation files into one typed ratings table."""
    batch = csv_delivery(
        Inputs(spark, data_dir, strict).csv_lines(), csv_records.RATING_KINDS
    )
    ratings_df = _publish(
        batch.accepted.withColumnRenamed("kind", "subset"),
        batch.rejected,
        out_dir,
        strict,
    )
    return ratings_df.select("subset", "file_name", *PAIR, "stars")


def read_pairs_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the requests from files with or without a rating column."""
    batch = csv_delivery(
        Inputs(spark, data_dir, strict).csv_lines(), (csv_records.PAIRS_KIND,)
    )
    return _publish(delivered_requests(batch), batch.rejected, out_dir, strict).select(
        "file_name", *PAIR
    )


def read_users_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the user records, one row per accepted line."""
    return _load_records(Inputs(spark, data_dir, strict), "user", out_dir)


def read_businesses_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the business records. The published table keeps all attributes; the returned DataFrame summarises them."""
    return summarize_attributes(
        _load_records(Inputs(spark, data_dir, strict), "business", out_dir)
    )


def read_photos_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the photo records without filtering by label."""
    return _load_records(Inputs(spark, data_dir, strict), "photo", out_dir)


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert the incoming user records into ``user_profiles`` and publish the result."""
    return _upsert(Inputs(spark, data_dir, strict), "user", out_dir)


def upsert_business_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert the incoming business records into ``business_profiles`` and publish the result."""
    merged_df = summarize_attributes(
        _upsert(Inputs(spark, data_dir, strict), "business", out_dir)
    )
    return merged_df.select(*merged_df.drop("outcome").columns, "outcome")


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a CSV batch before a run, counting each file's headers, accepted lines and rejections by reason."""
    return csv_records.file_report(_known_csv_lines(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw data lines of a CSV batch, dropping header rows, including repeated ones."""
    return csv_records.drop_header_rows(_known_csv_lines(spark, data_dir))


def _known_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .csv_lines()
        .filter(col("kind").isin(*csv_records.CSV_KINDS))
    )


def _load_records(inputs: Inputs, kind: str, out_dir: str | None) -> DataFrame:
    batch = json_delivery(inputs.json_lines(), kind)
    return _publish(batch.accepted, batch.rejected, out_dir, inputs.strict).select(
        *RECORD_FIELDS[kind]
    )


def _upsert(inputs: Inputs, kind: str, out_dir: str | None) -> DataFrame:
    key = f"{kind}_id"
    batch = json_delivery(inputs.json_lines(), kind)
    merged_df = upsert_profiles(
        inputs.table(f"{kind}_profiles"), latest_profiles(batch.accepted, key), key
    )
    return _publish(merged_df, batch.rejected, out_dir, inputs.strict)


def _publish(
    table: DataFrame, rejected_df: DataFrame, out_dir: str | None, strict: bool
) -> DataFrame:
    output = resolve_output_folder(table.sparkSession, out_dir)
    with output.new_version() as staging_dir:
        quarantine(rejected_df, staging_dir / "quarantine", strict)
        (staging_dir / "table").write_table(table)
    return (output.latest() / "table").read_table(table.schema)
