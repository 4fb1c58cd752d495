"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_RATINGS = "line_no bigint, user_id string, business_id string, stars double"
_LINES = "line_no bigint, file_name string, kind string, line string"

SCHEMAS = {
    "ratings_train": _RATINGS,
    "ratings_val": _RATINGS,
    "score_pairs": "line_no bigint, user_id string, business_id string",
    "user_profiles": (
        "user_id string, review_count bigint, average_stars double, fans bigint, useful bigint, "
        "funny bigint, cool bigint, compliment_hot bigint, elite string, friends string"
    ),
    "business_profiles": (
        "business_id string, review_count bigint, latitude double, longitude double, "
        "stars double, is_open bigint, attributes string, categories string"
    ),
    "photos": "photo_id string, business_id string, label string",
    "rating_feed": (
        "rating_id bigint, user_id string, business_id string, stars double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "csv_lines": _LINES,
    "json_lines": _LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the table as a streaming file source that picks up existing and new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
