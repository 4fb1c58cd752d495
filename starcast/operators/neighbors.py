"""Neighbour selection for rating predictions, similar-business lists and recommendations."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    get,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starcast.functions.correlation import similarity_desc
from starcast.functions.scores import NEIGHBOR_COUNT, round_score
from starcast.operators.ordering import add_row_index, top_per_group
from starcast.operators.ratings import PAIR
from starcast.operators.skew import (
    find_hot_keys,
    join_on_composite_key,
    skew_join,
    prefilter_by_keys,
    apply_by_key,
)
from starcast.operators.waves import Waves
from starcast.session import task_count
from starcast.sources.storage import materialize, release

LIST_LENGTH = 10
# Targets with up to this many neighbours use an array lookup; those with more use a join.
_SEARCHED_LENGTH = 2_000


def filter_positive_neighbors(similarities: DataFrame) -> DataFrame:
    """Keep rows with strictly positive similarity, excluding self-pairs."""
    return similarities.filter(
        (col("similarity") > 0) & (col("neighbor_id") != col("business_id"))
    )


def find_neighbor_candidates(
    pairs: DataFrame,
    cells: DataFrame,
    similarities: DataFrame,
    long_histories: DataFrame | None = None,
    per_pair: Callable[[DataFrame], DataFrame] = lambda candidates: candidates,
    waves: Waves = Waves(),
) -> DataFrame:
    """For distinct ``pairs``, find each business the user rated that has a similarity to the target.

    Returns the pair with ``neighbor_id, similarity`` and the user's ``stars`` for the neighbour.
    By default, the user's history is shuffled to the target as an array and exploded there. Users in
    ``long_histories`` are joined through the target's similar businesses instead, so many requests by
    one very active user stay cheap.

    ``per_pair`` is a transform that groups the candidates by pair. It runs before the partial results are
    combined, which avoids a shuffle for most candidates. Each of ``waves`` handles a subset of the targets.
    """
    history = cells.select("user_id", col("business_id").alias("neighbor_id"), "stars")
    similarities = prefilter_by_keys(
        similarities.select("business_id", "neighbor_id", "similarity"),
        pairs,
        "business_id",
    )
    hot_keys = [
        *find_hot_keys(pairs, "business_id"),
        *find_hot_keys(similarities, "business_id", _SEARCHED_LENGTH),
    ]
    is_hot = col("business_id").isin(hot_keys)
    columns = [*PAIR, "neighbor_id", "similarity", "stars"]

    def explode_history(rows: DataFrame) -> DataFrame:
        exploded = rows.select("*", posexplode("rated").alias("step", "neighbor_id"))
        return exploded.withColumn("stars", col("stars")[col("step")])

    regular_pairs, regular_history = pairs, history
    if long_histories is not None:
        heavy_users = (long_histories.select("user_id"), "user_id")
        regular_pairs, regular_history = skew_join(
            pairs, heavy_users, how="left_anti"
        ), skew_join(history, heavy_users, how="left_anti")
    materialized = pairs_with_history = waves.gather(
        skew_join(
            regular_pairs.filter(in_wave),
            (
                _collect_neighbor_lists(
                    regular_history.filter(in_wave), "user_id", "stars", "rated"
                ),
                "user_id",
            ),
        )
        for in_wave in waves.shares("user_id")
    )
    if waves.count > 1:
        # Force a sort-merge join: repeated histories compress so well that the file size could trigger a broadcast.
        pairs_with_history = materialized.hint("merge")

    def lookup_similarities(in_wave: Column) -> DataFrame:
        neighbor_lists = _collect_neighbor_lists(
            similarities.filter(in_wave & ~is_hot),
            "business_id",
            "similarity",
            "similar",
        )
        joined = explode_history(
            pairs_with_history.filter(in_wave & ~is_hot).join(
                neighbor_lists, "business_id"
            )
        )
        position = array_position("similar", col("neighbor_id")).cast("int")
        return joined.filter(position > 0).withColumn(
            "similarity", get("similarity", position - 1)
        )

    parts = [lookup_similarities(in_wave) for in_wave in waves.shares("business_id")]
    if hot_keys:
        hot_candidates = explode_history(pairs_with_history.filter(is_hot)).select(
            *PAIR, "neighbor_id", "stars"
        )
        key_sources = {"business_id": regular_pairs, "neighbor_id": regular_history}
        parts.append(
            join_on_composite_key(
                hot_candidates, similarities.filter(is_hot), key_sources, by="user_id"
            )
        )
    if long_histories is not None:
        target_neighbors = skew_join(
            similarities,
            (skew_join(pairs, heavy_users, how="left_semi"), "business_id"),
        )
        parts.append(target_neighbors.join(history, ["user_id", "neighbor_id"]))
    result = waves.gather(per_pair(part.select(columns)) for part in parts)
    release(materialized)
    return result


def _collect_neighbor_lists(
    rows: DataFrame, key: str, value_col: str, ids_col: str
) -> DataFrame:
    """Group by ``key`` into two parallel arrays: the neighbour ids in ``ids_col`` and their values in ``value_col``."""
    entries = sort_array(collect_list(struct(value_col, "neighbor_id"))).alias(
        "entries"
    )
    grouped = rows.repartition(key).groupBy(key).agg(entries)
    return grouped.select(
        key,
        col("entries.neighbor_id").alias(ids_col),
        col(f"entries.{value_col}").alias(value_col),
    )


def top_neighbors(candidates: DataFrame, k: int = NEIGHBOR_COUNT) -> DataFrame:
    """Return each pair's ``k`` most similar candidates with ``neighbor_rank``, breaking ties by smaller id."""
    return top_per_group(
        candidates, PAIR, [similarity_desc(), "neighbor_id"], k, "neighbor_rank"
    )


def neighbor_mean(condition: Column | None = None) -> Column:
    """Build an aggregate for the similarity-weighted mean stars, optionally filtered by ``condition``."""
    weight = (
        col("similarity") if condition is None else when(condition, col("similarity"))
    )
    return F.sum(weight * col("stars")) / F.sum(weight)


def weighted_neighbor_rating(neighbors: DataFrame) -> DataFrame:
    return neighbors.groupBy(PAIR).agg(neighbor_mean().alias("neighbor_mean"))


def top_k_similar_businesses(
    similarities: DataFrame, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Return each business's ``k`` most similar neighbours, breaking ties by more common raters, then smaller id."""
    order_by = [similarity_desc(), desc("n_common"), "neighbor_id"]
    ranked = top_per_group(similarities, ["business_id"], order_by, k, "neighbor_rank")
    return ranked.select(
        "business_id", "neighbor_rank", "neighbor_id", "n_common", "similarity"
    )


def top_n_per_user(
    scored: DataFrame, score_col: str, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top rows by ``score_col`` with ``list_rank``, breaking ties by smaller business id."""
    order_by = [round_score(col(score_col)).desc(), "business_id"]
    return top_per_group(scored, ["user_id"], order_by, top_n, "list_rank")


def recommend_popular(
    cells: DataFrame, users: DataFrame, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend to each of the distinct ``users`` the most popular businesses they have not rated.

    Businesses are ranked by rater count, then smaller id. Each user needs at most the first
    ``top_n`` ranks plus one for each business they rated.
    """
    ranking, _ = add_row_index(
        cells.groupBy("business_id").count(), [desc("count"), "business_id"], "place"
    )
    (max_history,) = (
        cells.groupBy("user_id").count().agg(zeroifnull(F.max("count"))).first()
    )
    top_businesses = materialize(
        ranking.filter(col("place") < max_history + top_n).drop("count")
    )
    rated = skew_join(cells.select(PAIR), (top_businesses, "business_id"))
    # A rated business only affects the result if it ranks within the user's history length plus top_n.
    within_cutoff = skew_join(
        rated, (rated.groupBy("user_id").count(), "user_id")
    ).filter(f"place < count + {top_n:d}")
    rated_ranks = within_cutoff.groupBy("user_id").agg(
        collect_list("place").alias("taken")
    )
    exclusions = users.join(rated_ranks, "user_id", "left").selectExpr(
        "user_id", "coalesce(taken, array()) AS taken"
    )
    unrated_ranks_expr = f"slice(array_except(sequence(0L, size(taken) + {top_n - 1}), taken), 1, {top_n:d})"
    recommended_ranks = exclusions.selectExpr(
        "user_id", f"posexplode({unrated_ranks_expr}) AS (index, place)"
    )
    return skew_join(recommended_ranks, (top_businesses, "place")).select(
        *PAIR, (col("index") + 1).alias("list_rank")
    )


def recommend_from_neighbors(
    cells: DataFrame, neighbors: DataFrame, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend unrated businesses from the ``top_k_similar_businesses`` of those each user rated.

    A candidate's score is similarity times the user's stars, summed over the rated businesses that list it.
    """
    neighbor_lists = _collect_neighbor_lists(
        neighbors, "business_id", "similarity", "listed"
    )
    rated = skew_join(
        cells.select(*PAIR, "stars"), (neighbor_lists, "business_id"), how="left"
    )

    def rank_candidates(rows: DataFrame) -> DataFrame:
        # Emit each rated business with a null contribution so it can be excluded without a second shuffle.
        explode_expr = "posexplode(concat(array(business_id), coalesce(listed, array()))) AS (place, business_id)"
        candidates = rows.selectExpr("user_id", "stars", "similarity", explode_expr)
        contribution = get("similarity", col("place") - 1) * col("stars")
        scored = candidates.groupBy(PAIR).agg(
            count(contribution).alias("n_sources"),
            F.sum(contribution).alias("score"),
            count("*").alias("n_rows"),
        )
        return top_n_per_user(
            scored.filter(col("n_rows") == col("n_sources")), "score", top_n
        )

    num_partitions = task_count(
        cells.sparkSession, cells.count(), least=10_000, most=150_000
    )
    recommendations = apply_by_key(
        rated,
        "user_id",
        find_hot_keys(cells, "user_id"),
        num_partitions,
        rank_candidates,
    )
    return recommendations.select(
        "user_id", "list_rank", "business_id", "n_sources", "score"
    )
