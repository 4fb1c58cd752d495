"""Ranking and row indexing without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from starcast.sources.storage import materialize

# ``monotonically_increasing_id`` stores the row's index within its partition in the low 33 bits.
_INDEX_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    is already truncated when it reaches its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based index following ``order_by``. Return the indexed rows and their count.

    The rows are range-partitioned, sorted and materialized. Only partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _INDEX_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    index_in_partition = col(index_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    return materialized.withColumn(index_col, offset + index_in_partition), sum(
        sizes.values()
    )
