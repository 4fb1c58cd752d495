"""Validation, merging and aggregation of ratings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from starcast.functions.validity import is_valid_row, reject_reason
from starcast.operators.ordering import add_row_index
from starcast.operators.skew import skew_join, prefilter_by_keys
from starcast.sources.storage import materialize

PAIR = ["user_id", "business_id"]
ENTITY = ["entity", "entity_id"]
RATER_BLOCK_SIZE = 1_000

_TOTAL_COLUMNS = ("n_ratings", "total_stars")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep ratings or requests that have both ids and, if the column exists, finite ``stars``."""
    return df.filter(is_valid_row("stars" in df.columns))


def filter_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, each with its rejection ``reason``."""
    return df.withColumn("reason", reject_reason("stars" in df.columns)).dropna(
        subset="reason"
    )


def union_ratings(
    subsets: Mapping[str, DataFrame], order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Union the named rating subsets, keeping duplicates and adding ``subset`` and ``position``.

    ``position`` sorts rows by the order of ``subsets``, then by ``order_by`` within each subset.
    """
    labelled = [
        df.withColumns(
            {
                "subset": lit(name),
                "position": struct(lit(index).alias("source"), *order_by),
            }
        )
        for index, (name, df) in enumerate(subsets.items())
    ]
    return reduce(DataFrame.unionByName, labelled)


def rating_matrix(ratings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ratings into one matrix cell per user and business.

    ``stars`` and the ``carry`` columns come from the pair's latest rating by ``position``.
    ``n_ratings`` and ``total_stars`` cover all its ratings, because means include duplicates.
    """
    latest = [max_by(name, "position").alias(name) for name in ("stars", *carry)]
    totals = [count("*").alias("n_ratings"), F.sum("stars").alias("total_stars")]
    return ratings.groupBy(PAIR).agg(*latest, *totals)


def merge_batch_cells(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the cells to upsert for a later ``batch``, with merged totals and ``old_stars`` (null if new)."""
    old = existing.select(
        *PAIR, *[col(name).alias(f"old_{name}") for name in ("stars", *_TOTAL_COLUMNS)]
    )
    totals = [
        (zeroifnull(f"old_{name}") + col(name)).alias(name) for name in _TOTAL_COLUMNS
    ]
    return batch.join(prefilter_by_keys(old, batch, PAIR), PAIR, "left").select(
        *PAIR, "stars", *totals, "old_stars"
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def distinct_businesses(ratings: DataFrame) -> DataFrame:
    return ratings.select("business_id").distinct()


def distinct_pairs(df: DataFrame) -> DataFrame:
    return df.select(PAIR).distinct()


def user_mean_rating(cells: DataFrame) -> DataFrame:
    """Compute ``user_id, n_ratings, n_businesses, user_mean`` from ``rating_matrix`` cells."""
    return _mean_rating(cells, "user_id", "n_businesses", "user_mean")


def business_mean_rating(cells: DataFrame) -> DataFrame:
    """Compute ``business_id, n_ratings, n_users, business_mean`` from ``rating_matrix`` cells."""
    return _mean_rating(cells, "business_id", "n_users", "business_mean")


def _mean_rating(
    cells: DataFrame, key: str, count_col: str, mean_col: str
) -> DataFrame:
    return cells.groupBy(key).agg(
        F.sum("n_ratings").alias("n_ratings"),
        count("*").alias(count_col),
        (F.sum("total_stars") / F.sum("n_ratings")).alias(mean_col),
    )


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate raw rating rows into ``n_ratings`` and ``total_stars`` by ``keys``."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), F.sum("stars").alias("total_stars")
    )


def union_entities(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union a per-user and a per-business table, keyed by ``entity, entity_id``."""
    labelled = [
        df.withColumnRenamed(f"{entity}_id", "entity_id").select(
            lit(entity).alias("entity"), "*"
        )
        for entity, df in (("user", users), ("business", businesses))
    ]
    return labelled[0].unionByName(labelled[1])


def users_by_business(
    ratings: DataFrame, block_size: int = RATER_BLOCK_SIZE
) -> DataFrame:
    """Collect each business's sorted raters into blocks of ``block_size``, keeping duplicates.

    Only lists longer than one block need a distributed sort to find their block boundaries.
    """
    rating_counts = ratings.groupBy("business_id").agg(count("*").alias("n_ratings"))
    hot_businesses = materialize(rating_counts.filter(col("n_ratings") > block_size))
    flagged = skew_join(ratings, (hot_businesses, "business_id"), how="left").select(
        *PAIR, "n_ratings"
    )
    is_hot = col("n_ratings").isNotNull()

    # Including position in the sort key lets a long run of one user's duplicates span partitions.
    hot_ratings = skew_join(
        ratings.select(*PAIR, "position"), (hot_businesses, "business_id")
    )
    indexed, _ = add_row_index(
        hot_ratings, ["business_id", "user_id", "position"], "number"
    )
    offsets = indexed.groupBy("business_id").agg(F.min("number").alias("start"))
    multi_block_rows = skew_join(
        indexed.drop("position"), (offsets, "business_id")
    ).select(
        *PAIR,
        "n_ratings",
        expr(f"(number - start) div {block_size:d}").alias("block_no"),
    )
    single_block_rows = flagged.filter(~is_hot).withColumn(
        "block_no", lit(0).cast("bigint")
    )
    return (
        single_block_rows.unionByName(multi_block_rows)
        .groupBy("business_id", "block_no")
        .agg(
            coalesce(F.max("n_ratings"), count("*")).alias("n_ratings"),
            sort_array(collect_list("user_id")).alias("user_ids"),
        )
    )


def businesses_by_user(cells: DataFrame) -> DataFrame:
    """Collect each user's full sorted history into one row, keeping duplicates.

    Duplicates are shuffled as counts, so a user's group holds one entry per business.
    """
    history = sort_array(collect_list(struct("business_id", "n_ratings")))
    repeated = transform(
        history, lambda cell: array_repeat(cell.business_id, cell.n_ratings.cast("int"))
    )
    return cells.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"), flatten(repeated).alias("business_ids")
    )


def assign_consecutive_folds(ratings: DataFrame, num_folds: int) -> DataFrame:
    """Add a ``fold`` column of contiguous ``position`` ranges. Sizes differ by at most one, larger folds first."""
    indexed, num_rows = add_row_index(ratings, ["position"], "number")
    fold_size, remainder = divmod(num_rows, num_folds)
    fold_starts = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    fold = sum(((col("number") >= start).cast("int") for start in fold_starts), lit(0))
    return indexed.withColumn("fold", fold).drop("number")
