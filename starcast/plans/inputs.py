"""Job inputs loaded from a single data directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.operators.features import Profiles
from starcast.operators.ratings import (
    union_ratings,
    filter_invalid_rows,
    filter_valid_rows,
)
from starcast.sources.lines import CSV_FILES, JSON_FILES, find_files, read_lines
from starcast.sources.storage import StoragePath
from starcast.sources.tables import read_table

SUBSETS = ("train", "val")
# Training subsets for each evaluation mode. "val_in_train" intentionally leaks the validation ratings.
TRAINING_MODES = {"held_out": ("train",), "val_in_train": SUBSETS}


@dataclass(frozen=True)
class Inputs:
    """Loads job inputs from ``data_dir``. With ``strict``, raw files of unknown or ambiguous kind raise an error."""

    spark: SparkSession
    data_dir: str
    strict: bool = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def ratings(self, *subsets: str) -> DataFrame:
        """Return the valid ratings in ``subsets``. Defaults to both, with validation treated as more recent."""
        return filter_valid_rows(
            union_ratings(
                {name: self.table(f"ratings_{name}") for name in subsets or SUBSETS}
            )
        )

    def held_out(self) -> DataFrame:
        """Return the valid rows of the validation set for scoring."""
        return filter_valid_rows(self.table("ratings_val"))

    def requests(self) -> DataFrame:
        """Return the scoring requests with non-null user and business IDs."""
        return filter_valid_rows(self.table("score_pairs"))

    def rejected(self, *table_names: str) -> DataFrame:
        """Return invalid rows with their ``table_name`` and ``reason``. Defaults to the rating and request tables."""
        invalid_dfs = (
            filter_invalid_rows(self.table(name)).withColumn("table_name", lit(name))
            for name in table_names or ("ratings_train", "ratings_val", "score_pairs")
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), invalid_dfs
        )

    def profiles(self) -> Profiles:
        return Profiles(
            self.table("user_profiles"),
            self.table("business_profiles"),
            self.table("photos"),
        )

    def csv_lines(self) -> DataFrame:
        """Read raw CSV lines from the ``csv_lines`` table if it exists, otherwise from files in ``data_dir``."""
        return self._lines("csv_lines", CSV_FILES)

    def json_lines(self) -> DataFrame:
        """Read raw JSON lines from the ``json_lines`` table if it exists, otherwise from files in ``data_dir``."""
        return self._lines("json_lines", JSON_FILES)

    def _lines(self, table_name: str, patterns: Mapping[str, str]) -> DataFrame:
        if StoragePath(self.spark, f"{self.data_dir}/{table_name}.parquet").exists():
            return self.table(table_name)
        return read_lines(
            self.spark, find_files(self.spark, self.data_dir, patterns, self.strict)
        )
