"""Integrity checks of ratings and requests against each other and against the profiles."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    when,
)

from starcast.functions.validity import is_valid_row
from starcast.operators.features import Profiles
from starcast.operators.ratings import (
    PAIR,
    distinct_businesses,
    distinct_pairs,
    distinct_users,
)
from starcast.operators.reports import fill_missing_groups
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize


def cold_start_flags(
    requests: DataFrame, ratings: DataFrame, profiles: Profiles
) -> DataFrame:
    """Flag whether each request's ids appear in the ratings and profiles. Null ids never match."""
    keys_by_flag = {
        "user_known": distinct_users(ratings),
        "business_known": distinct_businesses(ratings),
        **_profile_ids(profiles),
        "already_rated": distinct_pairs(ratings),
    }
    return _add_membership_flags(requests, keys_by_flag)


def integrity_report(tables: Mapping[str, DataFrame], profiles: Profiles) -> DataFrame:
    """Report invalid rows, distinct ids and profile coverage for each ratings or requests table."""
    id_dfs = [
        df.select(
            lit(name).alias("table_name"),
            *[
                when(is_valid_row("stars" in df.columns), col(key)).alias(key)
                for key in PAIR
            ],
        )
        for name, df in tables.items()
    ]
    all_ids = reduce(DataFrame.unionByName, id_dfs)
    valid_ids = all_ids.filter(col("user_id").isNotNull())
    profile_ids = dict(zip(PAIR, _profile_ids(profiles).values()))

    def count_by_id(key: str) -> DataFrame:
        """Count the rows (``n``) and matching profiles (``profiles``) per table and id."""
        row_counts = valid_ids.groupBy("table_name", key).agg(count("*").alias("n"))
        profile_counts = profile_ids[key].groupBy(key).agg(count("*").alias("profiles"))
        return materialize(
            row_counts.join(profile_counts, key, "left").fillna({"profiles": 0})
        )

    # Most ids have exactly one profile, so only join those with missing or duplicate profiles.
    user_counts, business_counts = map(count_by_id, PAIR)
    anomaly_lookups = [
        (
            materialize(
                counts.filter("profiles <> 1")
                .selectExpr(key, f"profiles AS {key}_profiles")
                .distinct()
            ),
            key,
        )
        for key, counts in zip(PAIR, (user_counts, business_counts))
    ]
    pair_counts = all_ids.groupBy("table_name", *PAIR).agg(count("*").alias("n"))
    flagged = skew_join(pair_counts, *anomaly_lookups, how="left", keys_from=all_ids)
    user_matches, business_matches = (
        coalesce(f"{key}_profiles", lit(1)) for key in PAIR
    )
    is_valid = col("user_id").isNotNull()
    fanout = greatest(user_matches, lit(1)) * greatest(business_matches, lit(1))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n") * fanout))

    metrics = {
        "n_rows": F.sum(col("n") * fanout),
        "n_invalid": count_rows_where(~is_valid),
        "n_pairs": F.sum(when(is_valid, fanout)),
        "n_no_user_profile": count_rows_where(user_matches == 0),
        "n_no_business_profile": count_rows_where(business_matches == 0),
        "n_with_profiles": count_rows_where(
            is_valid & (user_matches > 0) & (business_matches > 0)
        ),
    }
    report = flagged.groupBy("table_name").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    for name, counts in (("n_users", user_counts), ("n_businesses", business_counts)):
        report = report.join(
            counts.groupBy("table_name").agg(count("*").alias(name)),
            "table_name",
            "left",
        )
    metric_names = [*list(metrics)[:2], "n_users", "n_businesses", *list(metrics)[2:]]
    return fill_missing_groups(
        report.select("table_name", *metric_names),
        "table_name",
        list(tables),
        metric_names,
    )


def subset_overlap(ratings: DataFrame, first: str, second: str) -> DataFrame:
    """Return the pairs rated in both subsets, with their row count and latest stars in each."""
    subset_filters = {name: col("subset") == name for name in (first, second)}
    counts = [
        count_if(in_subset).alias(f"n_{name}")
        for name, in_subset in subset_filters.items()
    ]
    latest_stars = [
        max_by("stars", when(in_subset, col("line_no"))).alias(f"{name}_stars")
        for name, in_subset in subset_filters.items()
    ]
    pair_stats = ratings.groupBy(PAIR).agg(*counts, *latest_stars)
    return pair_stats.filter((col(f"n_{first}") > 0) & (col(f"n_{second}") > 0))


def _profile_ids(profiles: Profiles) -> dict[str, DataFrame]:
    return {
        "has_user_profile": profiles.users.select("user_id"),
        "has_business_profile": profiles.businesses.select("business_id"),
    }


def _add_membership_flags(
    df: DataFrame, keys_by_flag: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean column per table of distinct keys, true if the table contains the row's keys."""
    lookups = [
        (keys.withColumn(flag, lit(True)), keys.columns)
        for flag, keys in keys_by_flag.items()
    ]
    return (
        skew_join(df, *lookups, how="left")
        .fillna(False, list(keys_by_flag))
        .select(*df.columns, *keys_by_flag)
    )
