"""Read text files into a table of lines: ``kind, file_name, line_no, line``.

The record parsers consume this schema, so raw input is handled the same way whether it is a
directory of files or has already been landed as a table.
"""

import re
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from starcast.sources.sinks import RejectedInputError
from starcast.sources.storage import StoragePath, materialize

# Regex for each file kind, matched against the lowercased relative path. Compressed files also match.
CSV_FILES = {"pairs": r"pairs.*\.csv", "train": r"train.*\.csv", "val": r"val.*\.csv"}
JSON_FILES = {
    "photo": r"photo.*\.json",
    "user": r"user.*\.json",
    "business": r"business.*\.json",
}

FILE_ORDER = ("file_name", "line_no")


def read_lines(
    spark: SparkSession, paths_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read the files, directories or glob patterns for each kind. Line numbers start at 1 in each file.

    Large files are read in splits, so line numbers are offset by the line counts of the preceding splits.
    """
    source_dfs = [
        spark.read.text(list(paths)).select(
            lit(kind).alias("kind"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
        for kind, paths in paths_by_kind.items()
        if paths
    ]
    if not source_dfs:
        raise FileNotFoundError(f"no input files of kind {', '.join(paths_by_kind)}")
    lines_df = materialize(reduce(DataFrame.unionByName, source_dfs))
    split_keys = ["kind", "file_name", "split_start"]
    split_sizes_df = lines_df.groupBy(split_keys).agg(
        count("*").alias("n"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy("kind", "file_name").orderBy("split_start")
    )
    offsets_df = materialize(
        split_sizes_df.select(
            *split_keys, (last_line_no - col("last_serial")).alias("offset")
        )
    )
    line_no = (col("serial") + col("offset")).alias("line_no")
    return lines_df.join(offsets_df, split_keys).select(
        "kind", "file_name", line_no, "line"
    )


class SkippedFileWarning(UserWarning):
    """Issued when input files are skipped because their kind is unknown or ambiguous."""


def find_files(
    spark: SparkSession,
    input_dir: str,
    patterns: Mapping[str, str],
    strict: bool = False,
    exclude: Sequence[str] = (),
) -> dict[str, list[str]]:
    """Recursively list the files in ``input_dir`` for each kind in ``patterns``.

    Files that match no known kind, or more than one, are skipped and listed in a warning; strict mode
    raises instead. Parquet tables and paths matching the ``exclude`` globs are ignored.
    """
    input_path = StoragePath(spark, str(input_dir))
    all_patterns = {**CSV_FILES, **JSON_FILES, **patterns}
    excluded_prefixes = tuple(
        f"{path}/"
        for pattern in exclude
        for path in StoragePath(spark, pattern).matches()
    )
    files_by_kind: dict[str, list[str]] = {kind: [] for kind in all_patterns}
    skipped_files = []
    for name in input_path.files(but=".parquet"):
        if f"{(input_path / name).qualified()}/".startswith(excluded_prefixes):
            continue
        kinds = [
            kind
            for kind, pattern in all_patterns.items()
            if re.search(pattern, name.lower())
        ]
        if len(kinds) == 1:
            files_by_kind[kinds[0]].append((input_path / name).path)
        else:
            skipped_files.append(
                f"{name} (could be {' or '.join(kinds)})"
                if kinds
                else f"{name} (of no known kind)"
            )
    if skipped_files:
        message = f"cannot tell what these files in {input_dir} hold: {', '.join(skipped_files)}"
        if strict:
            raise RejectedInputError(message)
        warnings.warn(message, SkippedFileWarning, stacklevel=2)
    return {kind: files_by_kind[kind] for kind in patterns}
