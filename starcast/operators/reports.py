"""Helpers for building small report DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType


def fill_missing_groups(
    report: DataFrame, key: str, groups: Sequence[str | int], count_cols: Sequence[str]
) -> DataFrame:
    """Return a report row for each of ``groups``. Missing groups get 0 in ``count_cols`` and null elsewhere."""
    expected = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(groups))).alias(key)
    )
    return expected.join(report, key, "left").fillna(0, list(count_cols))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], struct_type.names),
        struct_type,
    )
