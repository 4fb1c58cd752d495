"""Dictionary encoding of long ids as integers to reduce shuffle size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starcast.operators.ordering import add_row_index
from starcast.operators.skew import skew_join


@dataclass(frozen=True)
class IdMapping:
    """A mapping between the ids in column ``key`` and integer codes.

    ``table`` holds each id with its row count (``n_rows``) and code (``number``). The encoding
    preserves sort order, so it does not affect tie-breaking.
    """

    key: str
    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> IdMapping:
        indexed, num_ids = add_row_index(
            rows.groupBy(key).agg(count("*").alias("n_rows")), [key], "number"
        )
        return cls(
            key,
            indexed.withColumn(
                "number", col("number").cast("int" if num_ids < 1 << 31 else "bigint")
            ),
        )

    def encode(
        self, rows: DataFrame, how: str = "inner", extras: DataFrame | None = None
    ) -> DataFrame:
        """Replace ids with their codes. Rows with unknown ids are dropped, or get null if ``how`` is ``left``.

        ``extras`` must have at most one row per id. Its other columns are added in the same join.
        """
        lookup = self.table.withColumnRenamed("number", "_new")
        return _remap_column(
            rows,
            self.key,
            lookup if extras is None else lookup.join(extras, self.key, "left"),
            how,
        )

    def decode(
        self, rows: DataFrame, *columns: str, extras: DataFrame | None = None
    ) -> DataFrame:
        """Restore the original ids in ``columns``, which defaults to ``key``.

        ``extras`` must have at most one row per code in one of these columns. Its other columns are
        added in the same join.
        """
        for column in columns or [self.key]:
            lookup = self.table.select("number", self.key, "n_rows").toDF(
                column, "_new", "n_rows"
            )
            if extras is not None and column in extras.columns:
                lookup = lookup.join(extras, column, "left")
            rows = _remap_column(rows, column, lookup, "inner")
        return rows


def _remap_column(
    rows: DataFrame, column: str, lookup: DataFrame, how: str
) -> DataFrame:
    joined = skew_join(
        rows,
        (lookup.drop("n_rows"), column),
        how=how,
        keys_from=lookup,
        weight="n_rows",
    )
    extra_cols = lookup.drop(column, "_new", "n_rows").columns
    return joined.withColumn(column, col("_new")).select(*rows.columns, *extra_cols)
