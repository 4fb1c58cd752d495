"""Row keys that tolerate null or duplicate IDs, and cumulative sums over a seeded random order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

_COPIES_PER_ARRAY = 1 << 16


def text_key(docs: DataFrame) -> Column:
    """Return a non-null struct of ``doc_id`` and a hash of ``text``, used to join results back to documents."""
    return _build_key(docs, "text_hash", xxhash64("text"))


def fold(n_folds: int) -> Column:
    """Assign a fold using the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``. Null IDs go to fold 0."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary"))) % n_folds


def as_records(docs: DataFrame) -> DataFrame:
    """Return ``key, record``, nesting each row in a struct to avoid name collisions. Only identical rows share a key."""
    columns = [col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
    # xxhash64 skips nulls and rejects map types, so include null flags and cast to string.
    row_hash = xxhash64(
        *[
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        ]
    )
    return docs.select(
        _build_key(docs, "row_hash", row_hash).alias("key"),
        struct(*columns).alias("record"),
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index, exploding in chunks to bound array size."""
    last_index = col("copies") - 1
    chunks = df.withColumn(
        "copy", explode(sequence(lit(0), last_index, lit(_COPIES_PER_ARRAY)))
    )
    copy_indices = sequence(
        "copy", least(last_index, col("copy") + _COPIES_PER_ARRAY - 1)
    )
    return chunks.withColumn("copy", explode(copy_indices)).drop("copies")


def shuffled_offsets(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    weight: Column,
    seed: int,
    n_rows: int,
) -> DataFrame:
    """Add ``offset``, the exclusive cumulative sum of ``weight`` over a seeded permutation of each group.

    Rows are ordered by a hash of ``key_cols``. Sums are computed within and then across hash-range
    buckets, so each task processes about ``sqrt(n_rows)`` rows of a group.
    """
    bucket_bits = max(8, n_rows.bit_length() // 2)
    bucketed = df.withColumn("_order", xxhash64(lit(seed), group_col, *key_cols))
    bucketed = bucketed.withColumn("_range", shiftright("_order", 64 - bucket_bits))
    bucket_totals = bucketed.groupBy(group_col, "_range").agg(
        F.sum(weight).alias("_before")
    )
    group_window = Window.partitionBy(group_col).orderBy("_range")
    bucket_offsets = bucket_totals.withColumn(
        "_before", F.sum("_before").over(group_window) - col("_before")
    )
    bucket_window = Window.partitionBy(group_col, "_range").orderBy("_order", *key_cols)
    offset = col("_before") + F.sum(weight).over(bucket_window) - weight
    return (
        bucketed.join(bucket_offsets, [group_col, "_range"])
        .withColumn("offset", offset)
        .drop("_order", "_range", "_before")
    )


def _build_key(docs: DataFrame, hash_field: str, content_hash: Column) -> Column:
    # Match the key's stored type exactly, so joins with materialized keys avoid a cast and a second shuffle.
    stored_type = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, {hash_field}: bigint>"
    return struct("doc_id", content_hash).cast(stored_type)
