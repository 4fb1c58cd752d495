"""Shuffle a corpus into equal-sized shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform
permutation of the corpus, which is split into shards. A task holds one bucket at a time, regardless
of shard size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    first,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.rows import as_records, explode_copies
from starcast.operators.skew import fits_broadcast
from starcast.sources.storage import StoragePath, materialize

BUCKET_BYTES = 32 << 20
_RECORD_OVERHEAD = 64


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it. ``docs`` must have a ``doc_id`` column.

    Slots are contiguous from 0, and shard row counts differ by at most one. The result depends
    only on the rows and the arguments, not on the input partitioning.

    All columns pass through unchanged, including nulls and texts of any length, except that ``shard``
    and ``slot`` are overwritten. Duplicate rows are preserved and shuffled independently. With fewer
    rows than shards, the last shards are empty.
    """
    if n_shards < 1:
        raise ValueError(f"need at least one shard, not {n_shards}")
    records = as_records(docs)
    record_bytes = octet_length(col("record").cast("string")) + _RECORD_OVERHEAD
    key_stats = materialize(
        records.groupBy("key").agg(
            count("*").alias("copies"), F.sum(record_bytes).alias("bytes")
        )
    )
    n_rows, n_bytes = key_stats.agg(
        zeroifnull(F.sum("copies")), zeroifnull(F.sum("bytes"))
    ).first()
    n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))

    shuffle_key = xxhash64(lit(seed), "key", "copy")
    bucket = pmod(shuffle_key, lit(n_buckets)).alias("bucket")
    bucket_counts = explode_copies(key_stats).groupBy(bucket).count()
    bucket_offsets = bucket_counts.select(
        "bucket",
        (F.sum("count").over(Window.orderBy("bucket")) - col("count")).alias("start"),
    )
    bucketed = _with_copy_numbers(records, key_stats).select(
        bucket, shuffle_key.alias("ticket"), "record"
    )

    def shuffle_bucket(rows: pa.Table, bucket_info: pa.Table) -> pa.Table:
        # Input order is nondeterministic. Sort by shuffle key first so task retries produce the same permutation.
        order = np.argsort(rows["ticket"].to_numpy())
        _fisher_yates(
            order,
            np.random.default_rng([seed % 2**64, bucket_info["bucket"][0].as_py()]),
        )
        positions = bucket_info["start"][0].as_py() + np.arange(len(rows))
        return pa.table({"record": rows["record"].take(order), "position": positions})

    schema = bucketed.select("record", col("ticket").alias("position")).schema
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    shard, slot = _assign_shard_and_slot(col("position"), n_rows, n_shards)
    return shuffled.select(
        col("record").withField("shard", shard).withField("slot", slot).alias("r")
    ).select("r.*")


def write_shards(sharded: DataFrame, output: StoragePath) -> DataFrame:
    """Publish the result of ``shuffle_into_shards`` as a new version and return a scan of its files.

    Each shard is a ``shard=<n>`` partition directory of Parquet files sorted by ``slot``.
    """
    with output.new_version() as staging:
        sorted_df = sharded.sortWithinPartitions("shard", "slot")
        sorted_df.write.partitionBy("shard").parquet(staging.path, compression="zstd")
    return output.latest().read_table(sharded.schema)


def _with_copy_numbers(records: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Number identical rows from 0 in ``copy``. If duplicate keys can be broadcast, unique rows skip the shuffle."""

    def number_copies(df: DataFrame) -> DataFrame:
        return explode_copies(
            df.groupBy("key").agg(
                first("record").alias("record"), count("*").alias("copies")
            )
        )

    duplicate_keys = materialize(
        key_stats.filter("copies > 1").select("key").hint("rebalance")
    )
    if not fits_broadcast(duplicate_keys):
        return number_copies(records)
    unique_records = records.join(
        broadcast(duplicate_keys), "key", "left_anti"
    ).withColumn("copy", lit(0).cast("bigint"))
    return unique_records.unionByName(
        number_copies(records.join(broadcast(duplicate_keys), "key", "left_semi"))
    )


def _fisher_yates(items: np.ndarray, rng: np.random.Generator) -> None:
    swap_indices = rng.integers(np.arange(len(items)), len(items)).tolist()
    for i, j in enumerate(swap_indices):
        items[i], items[j] = items[j], items[i]


def _assign_shard_and_slot(
    position: Column, n_rows: int, n_shards: int
) -> tuple[Column, Column]:
    """Map a global position to its shard and slot. Remainder rows go to the first shards, one each."""
    base_size, n_larger = divmod(n_rows, n_shards)
    in_larger_shard = position < n_larger * (base_size + 1)
    adjusted_position = when(in_larger_shard, position).otherwise(position - n_larger)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    return (
        call_function("div", adjusted_position, shard_size).cast("int"),
        adjusted_position % shard_size,
    )
