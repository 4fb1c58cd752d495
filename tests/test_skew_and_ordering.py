import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from starcast.operators.ordering import add_row_index
from starcast.operators.ratings import assign_consecutive_folds, users_by_business
from starcast.operators.skew import fits_broadcast, join_on_composite_key, skew_join
from tests.support import assert_same_rows, ratings_frame, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(1_000).selectExpr("id % 500 AS key", "id AS value")
    assert_same_rows(
        collect_rows(skew_join(skewed, (lookup_df, "key"), how=how)),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = skew_join(
            skewed,
            (spark.range(500).selectExpr("id AS key", "id AS value"), "key"),
            how="left",
        )
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(count("*"), F.max("value"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row[1] for row in partition_stats) < 700


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_with_small_input_and_large_lookup_matches_plain_join(
    spark, skewed, how
):
    lookup_df = spark.range(2_000_000).selectExpr("id * 7 AS key", "id AS value")
    assert fits_broadcast(skewed) and not fits_broadcast(lookup_df)
    assert_same_rows(
        collect_rows(skew_join(skewed, (lookup_df, "key"), how=how)),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_hot_composite_key_is_distributed_across_partitions(spark, as_if_large):
    pairs_df = spark.range(4_000).selectExpr(
        "id AS user_id", "if(id % 9 = 0, id, 1) AS business_id", "2L AS neighbor_id"
    )
    similarities = spark.range(1_000).selectExpr(
        "id AS business_id", "2L AS neighbor_id", "id / 1000 AS similarity"
    )
    joined = join_on_composite_key(
        pairs_df,
        similarities,
        {"business_id": pairs_df, "neighbor_id": pairs_df},
        by="user_id",
    )
    assert_same_rows(
        collect_rows(joined),
        collect_rows(pairs_df.join(similarities, ["business_id", "neighbor_id"])),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_large_table_fails_broadcast_check(spark):
    assert fits_broadcast(spark.range(100)) and not fits_broadcast(spark.range(10**10))


def test_row_index_is_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df, n_rows = add_row_index(
            spark.range(1_000).selectExpr("id * 7919 % 1000 AS value"),
            ["value"],
            "number",
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n_rows == 1_000 and len(indexed_df.inputFiles()) > 1
    assert sorted(collect_rows(indexed_df)) == [
        (value, value) for value in range(1_000)
    ]


def test_user_lists_split_at_block_boundaries(spark):
    raters = {"short": "ba", "full": "cab", "over": "dcba", "double": "aaaaab"}
    ratings = [
        (user, business, 3.0) for business, users in raters.items() for user in users
    ]
    blocks = collect_rows(
        users_by_business(ratings_frame(spark, ratings), block_size=3)
    )
    assert sorted(
        (business, block, n, "".join(users)) for business, block, n, users in blocks
    ) == [
        ("double", 0, 6, "aaa"),
        ("double", 1, 6, "aab"),
        ("full", 0, 3, "abc"),
        ("over", 0, 4, "abc"),
        ("over", 1, 4, "d"),
        ("short", 0, 2, "ab"),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [(7, [0, 0, 1, 1, 2, 3, 4]), (3, [0, 1, 2])]
)
def test_folds_are_consecutive_with_larger_folds_first(spark, rows, expected):
    folds_df = assign_consecutive_folds(
        ratings_frame(spark, [("u", "b", 1.0)] * rows), 5
    )
    assert [row.fold for row in folds_df.orderBy("line_no").collect()] == expected
