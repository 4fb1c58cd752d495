"""Read corpus tables, stored as ``<data_dir>/<name>.parquet``, and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Columns required by the jobs. Tables may have additional columns.
COLUMNS = {
    "documents": {"doc_id": "bigint", "text": "string", "source": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast its ``COLUMNS``, so that even all-null columns have their declared types."""
    typed_columns = {
        column: col(column).cast(data_type)
        for column, data_type in COLUMNS[name].items()
    }
    return spark.read.parquet(f"{data_dir}/{name}.parquet").withColumns(typed_columns)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
