"""Skew-resistant joins that avoid shuffling a large table when the other side is small."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starcast.session import shuffle_cleanup
from starcast.sources.storage import materialize

Keys = str | Sequence[str]

ROWS_PER_SLICE = 20_000
# Caps the broadcast list of hot keys. Any key past the cap has under 0.01% of the rows and is
# joined unsalted; adaptive query execution can still split its partition.
MAX_HOT_KEYS = 10_000
# Maximum size of a broadcast Bloom filter, in 64-bit words. Hitting the cap only adds false positives.
_MAX_FILTER_WORDS = 1 << 19
_KEYS_PER_WORD = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def skew_join(
    rows: DataFrame,
    *lookups: tuple[DataFrame, Keys],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to each ``(table, keys)`` lookup, where each table has few rows per key.

    A table within the broadcast threshold is broadcast. If ``rows`` fits instead, the table is
    prefiltered to the matching keys. Otherwise hot keys are salted, and the table's rows for each
    hot key are replicated to all of its salt buckets. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.

    Inspecting the keys scans ``rows`` a second time. If it is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``keys_from``. ``weight`` optionally names a column
    of that DataFrame holding the number of rows each record represents.
    """
    joined_df = rows
    keys_df = rows if keys_from is None else keys_from
    is_salted = False
    for table, keys in lookups:
        keys = _as_list(keys)
        if fits_broadcast(table):
            joined_df = joined_df.join(broadcast(table), keys, how)
        elif fits_broadcast(keys_df):
            joined_df = joined_df.join(
                prefilter_by_keys(table, keys_df, keys), keys, how
            )
        else:
            if not is_salted:
                # Hash once: rehashing per table would block column pruning and carry unused columns through every join.
                salt = pmod(xxhash64(*rows.columns), lit(_max_salt_buckets(rows)))
                joined_df = joined_df.withColumn("_salt", salt)
                is_salted = True
            hot_keys_df = _hot_key_salt_counts(keys_df, keys, weight)
            joined_df = _salted_join(
                _with_salt(joined_df, hot_keys_df, keys, pmod("_salt", "_slices")),
                table,
                hot_keys_df,
                keys,
                how,
            )
    return joined_df.drop("_salt")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, keys: Keys) -> DataFrame:
    """Semi-join ``table`` to the keys of ``rows`` if ``rows`` can be broadcast; otherwise return it unchanged."""
    if not fits_broadcast(rows):
        return table
    keys = _as_list(keys)
    return table.join(broadcast(rows.select(keys).distinct()), keys, "left_semi")


def prefilter_join_candidates(
    rows: DataFrame, *lookups: tuple[DataFrame, str]
) -> DataFrame:
    """Return a superset of the ``rows`` that match any ``(table, key)``. An exact join must follow.

    If any table is too large to broadcast, Bloom filters reduce the unmatched rows that the join has to shuffle.
    Each join key must have the same type on both sides.
    """
    if all(fits_broadcast(table) for table, _ in lookups):
        return rows
    flagged_df = rows.withColumn("_passes", lit(False))
    for table, key in lookups:
        n_words = min(table.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {offset}) & 63))"
                for offset in (0, 6, 12)
            )
        )
        word_index = pmod(shiftright(xxhash64(key), 18), lit(n_words))
        bloom_filter_df = table.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        joined_df = flagged_df.join(
            broadcast(bloom_filter_df), word_index == col("_word"), "left"
        )
        might_match = col("_passes") | (col("_bits").bitwiseAND(bitmask) == bitmask)
        flagged_df = joined_df.select(*rows.columns, might_match.alias("_passes"))
    return materialize(flagged_df.filter("_passes").drop("_passes"))


def join_on_composite_key(
    rows: DataFrame, table: DataFrame, key_sources: Mapping[str, DataFrame], by: str
) -> DataFrame:
    """Inner-join on a two-column key when ``rows`` is too expensive to scan for hot keys first.

    ``key_sources`` maps each key column to a table where each value occurs at least as often as any key pair
    containing it does in ``rows``. A pair is salted by the column ``by`` if both values are hot in their sources.
    """
    keys, salt_counts_by_key = list(key_sources), {}
    for key, source_df in key_sources.items():
        with shuffle_cleanup(rows.sparkSession):
            salt_counts = _hot_key_salt_counts(source_df, [key]).toArrow()
        if len(salt_counts) == 0:
            break
        salt_counts_by_key[key] = rows.sparkSession.createDataFrame(salt_counts).toDF(
            "_hot", f"_slices_{key}"
        )

    def add_salt(df: DataFrame, choice: Column) -> DataFrame:
        for key, hot_keys_df in salt_counts_by_key.items():
            df = df.join(
                broadcast(hot_keys_df), xxhash64(key) == col("_hot"), "left"
            ).drop("_hot")
        count_cols = [f"_slices_{key}" for key in salt_counts_by_key]
        n_buckets = least(*[coalesce(count_col, lit(1)) for count_col in count_cols])
        return (
            df.withColumn("_slices", n_buckets)
            .withColumn("_slice", choice)
            .drop("_slices", *count_cols)
        )

    if len(salt_counts_by_key) == len(keys):
        rows = add_salt(rows, pmod(xxhash64(by), "_slices"))
        table, keys = add_salt(table, expr("explode(sequence(0, _slices - 1))")), [
            *keys,
            "_slice",
        ]
    # Spark sorts by a prefix of the first join key. Unlike an ID prefix, this hash rarely ties.
    rows, table = (
        df.select(xxhash64(*keys).alias("_sort_key"), "*") for df in (rows, table)
    )
    return rows.join(table, ["_sort_key", *keys]).drop("_sort_key", "_slice")


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Keys, tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, partition and cache ``rows`` once, and yield a function that joins a table to the result.

    Intended for iterative algorithms: each join shuffles only the table, not ``rows``.
    """
    keys = _as_list(keys)
    hot_keys_df = materialize(_hot_key_salt_counts(rows, keys))
    # Sorting keeps each key's joined values adjacent, so they compress better in a later shuffle.
    salted_df = (
        _salt_by_hash(rows, hot_keys_df, keys, rows.columns)
        .repartition(tasks, *keys, "_slice")
        .sortWithinPartitions(keys)
    )
    salted_df.persist()
    try:
        yield lambda table: _salted_join(
            salted_df, table, hot_keys_df, keys, "inner", "shuffle_hash"
        )
    finally:
        salted_df.unpersist()


def find_hot_keys(rows: DataFrame, key: str, over: int | None = None) -> list:
    """Return the most frequent non-null ``key`` values with more than ``over`` rows (default ``ROWS_PER_SLICE``)."""
    counts_df = (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(col("count") > (over or ROWS_PER_SLICE))
    )
    with shuffle_cleanup(rows.sparkSession):
        return [
            row[key]
            for row in counts_df.orderBy(desc("count"), key)
            .limit(MAX_HOT_KEYS)
            .collect()
        ]


def apply_by_key(
    rows: DataFrame,
    key: str,
    hot_keys: list,
    tasks: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition ``rows`` by ``key`` and apply ``aggregate``, which groups by that key.

    Use when ``rows`` is smaller than the aggregation's shuffle. ``hot_keys`` skip the repartition and rely on
    partial aggregation instead.
    """
    is_hot = coalesce(col(key).isin(hot_keys), lit(False))
    non_hot_df = aggregate(rows.filter(~is_hot).repartition(tasks, key))
    return (
        non_hot_df.unionByName(aggregate(rows.filter(is_hot)))
        if hot_keys
        else non_hot_df
    )


def _hot_key_salt_counts(
    rows: DataFrame, keys: list[str], weight: str | None = None
) -> DataFrame:
    """Return the hash and salt bucket count of each hot key, including null keys."""
    row_count = (F.sum(weight) if weight else count("*")).alias("count")
    counts_df = (
        rows.groupBy(xxhash64(*keys).alias("_hot"))
        .agg(row_count)
        .filter(f"count > {ROWS_PER_SLICE}")
    )
    hot_keys_df = counts_df.orderBy(desc("count"), "_hot").limit(MAX_HOT_KEYS)
    return hot_keys_df.selectExpr(
        "_hot",
        f"least(ceil(count / {ROWS_PER_SLICE}), {_max_salt_buckets(rows)}) AS _slices",
    )


def _max_salt_buckets(rows: DataFrame) -> int:
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], choice: Column
) -> DataFrame:
    """Add the salt column ``_slice``, computed by ``choice`` from the bucket count ``_slices`` (1 for non-hot keys)."""
    joined_df = rows.join(
        broadcast(hot_keys_df), xxhash64(*keys) == col("_hot"), "left"
    ).fillna({"_slices": 1})
    return joined_df.withColumn("_slice", choice).drop("_hot", "_slices")


def _salt_by_hash(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], by: list[str]
) -> DataFrame:
    # Unlike a random salt, a row hash assigns the same bucket when a task is retried.
    return _with_salt(rows, hot_keys_df, keys, pmod(xxhash64(*by), "_slices"))


def _salted_join(
    salted_df: DataFrame,
    table: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    how: str,
    hint: str | None = None,
) -> DataFrame:
    replicated_df = _with_salt(
        table, hot_keys_df, keys, expr("explode(sequence(0, _slices - 1))")
    )
    return salted_df.join(
        replicated_df.hint(hint) if hint else replicated_df, [*keys, "_slice"], how
    ).drop("_slice")


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
