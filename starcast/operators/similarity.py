"""Pearson similarity between businesses, computed from the cells of the rating matrix.

Every user who rated both businesses contributes to their similarity, so the cost is quadratic in
the length of a user's history. These optimizations limit the cost without dropping any ratings:

* Rating pairs are not shuffled. Each rating is shuffled to its business's partition with an array of
  the ratings to pair it with, then exploded and aggregated locally.
* A hot business is never a shuffle key. Its pairs are aggregated under the other business, or through
  partial aggregation if both are hot.
* A large matrix is processed in waves, each for a subset of the businesses. Longer histories need more waves.
* A long history is split into tiles, and each pair of tiles is a separate join key.
* Pairs are generated only for the businesses or changed ratings that the caller requests.
* When only non-zero similarities are needed, a user who rated a large part of the catalogue is excluded
  from pair generation and looked up for the pairs that other users produce.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.functions.correlation import SUM_COLUMNS, pearson_from_sums, pearson_terms
from starcast.functions.records import to_struct_array
from starcast.operators.ratings import PAIR
from starcast.operators.skew import find_hot_keys, skew_join, prefilter_by_keys
from starcast.operators.waves import Waves
from starcast.session import shuffle_cleanup, task_count
from starcast.sources.storage import (
    materialize,
    materialize_parts,
    release,
    replace_materialized,
)

BUSINESS_PAIR = ["business_a", "business_b"]
_NEIGHBOR_COLUMNS = ("business_id", "neighbor_id", "n_common", "similarity")
TILE_SIZE = 1_000
# Looking up a user needs extra joins. They pay off once pairing that user's ratings would add this
# fraction of the total work for all users with short histories.
_DOMINANT_SHARE = 0.25
# Businesses in a history of at least this length are co-located, unless they exceed the rater threshold.
_COLOCATION_HISTORY_THRESHOLD = 50
_COLOCATION_RATER_THRESHOLD = 300
# Pairing work per wave for each matrix cell, so a wave's shuffle scales with matrix size, not pair count.
_WAVE_WORK_PER_CELL = 6


@dataclass(frozen=True)
class TilingConfig:
    """Settings for pairing histories longer than ``size``.

    If ``across_tiles`` is false, ratings are paired only within their own tile. This approximates the
    similarities at a cost linear in the number of ratings.
    """

    size: int = TILE_SIZE
    across_tiles: bool = True


@dataclass(frozen=True)
class HistoryStats:
    """History length statistics of a rating matrix, used to choose the pairing strategy."""

    tiling: TilingConfig
    long: DataFrame | None
    longest: int
    short_work: float
    long_work: float
    n_cells: int

    def pairing_waves(self, waves: Waves) -> Waves:
        """Scale the wave count to the pairing work, clamped between ``waves.count`` and its square."""
        required_waves = math.ceil(
            (self.short_work + self.long_work)
            / max(1, _WAVE_WORK_PER_CELL * self.n_cells)
        )
        return Waves(min(waves.count**2, max(waves.count, required_waves)))


def compute_history_stats(
    cells: DataFrame, tiling: TilingConfig = TilingConfig()
) -> HistoryStats:
    """Estimate the pairing work and list ``user_id, history`` for the users who need tiling."""
    history_lengths = cells.groupBy("user_id").agg(count("*").alias("history"))
    length = col("history").cast("double")
    is_long = length > tiling.size
    pairs_per_cell = length if tiling.across_tiles else tiling.size
    with shuffle_cleanup(cells.sparkSession):
        max_length, short_work, long_work, n_cells = history_lengths.agg(
            zeroifnull(F.max("history")),
            zeroifnull(F.sum(when(~is_long, length * length))),
            zeroifnull(F.sum(when(is_long, length * pairs_per_cell))),
            zeroifnull(F.sum("history")),
        ).first()
    long_histories = (
        materialize(history_lengths.filter(is_long))
        if max_length > tiling.size
        else None
    )
    return HistoryStats(
        tiling, long_histories, max_length, short_work, long_work, n_cells
    )


def with_tile_hash(cells: DataFrame) -> DataFrame:
    """Add ``tile_hash`` for tiling long histories. An existing hash is kept, so tiles are stable when ids are remapped."""
    return (
        cells
        if "tile_hash" in cells.columns
        else cells.withColumn("tile_hash", xxhash64("business_id"))
    )


def _assign_tiles(cells: DataFrame, stats: HistoryStats) -> DataFrame:
    """Add the tile count of the user's history (``tiles``) and the cell's tile index (``tile``)."""
    with_lengths = with_tile_hash(skew_join(cells, (stats.long, "user_id"), how="left"))
    num_tiles = coalesce(ceil(col("history") / stats.tiling.size), lit(1))
    return with_lengths.withColumns(
        {"tiles": num_tiles, "tile": pmod("tile_hash", num_tiles)}
    )


def self_join_on_user(
    cells: DataFrame, stats: HistoryStats, focus_col: str | None = None
) -> DataFrame:
    """Self-join cells on user, returning each unordered pair once as columns ``*_a`` and ``*_b``.

    By default, side a has the smaller business id. If ``focus_col`` names a boolean column, only
    pairs with a flagged cell are generated, and side a is always flagged.
    """
    left = right = cells
    join_keys = ["user_id"]
    if stats.long is not None:
        tiled = _assign_tiles(cells, stats)
        tile = col("tile")
        other_tile = (
            expr("explode(sequence(0, tiles - 1))")
            if stats.tiling.across_tiles
            else tile
        )
        left = tiled.withColumn("tile_a", tile).withColumn("tile_b", other_tile)
        right = tiled.withColumn("tile_a", other_tile).withColumn("tile_b", tile)
        join_keys += ["tile_a", "tile_b"]

    # Adaptive query execution sizes partitions by input, which is a poor estimate of this join's output.
    total_work = stats.short_work + stats.long_work
    num_partitions = task_count(
        cells.sparkSession, total_work, least=100_000, most=2_000_000
    )

    def prepare_join_side(df: DataFrame, suffix: str) -> DataFrame:
        value_cols = [name for name in cells.columns if name != "user_id"]
        renamed = [
            col(name).alias(f"{name.removesuffix('_id')}_{suffix}")
            for name in value_cols
        ]
        return df.repartition(num_partitions, *join_keys).select(*join_keys, *renamed)

    pairs = prepare_join_side(left, "a").join(
        prepare_join_side(right, "b").hint("merge"), join_keys
    )
    pair_filter = col("business_a") < col("business_b")
    if focus_col:
        pair_filter = col(f"{focus_col}_a") & (pair_filter | ~col(f"{focus_col}_b"))
    return pairs.filter(pair_filter).drop("tile_a", "tile_b")


def compute_pair_sums(
    cells: DataFrame,
    stats: HistoryStats,
    focus_col: str | None = None,
    homes: DataFrame | None = None,
) -> DataFrame:
    """Compute the Pearson sums for every pair ``business_a < business_b`` with a common rater.

    If ``focus_col`` names a boolean column, only pairs with a flagged business are aggregated.
    ``homes``, from ``assign_colocation_keys``, improves compression of long ids without affecting the sums.
    """
    (sums,) = _pair_sums_by_wave(cells, stats, focus_col, Waves(), homes)
    return sums


def _pair_sums_by_wave(
    cells: DataFrame,
    stats: HistoryStats,
    focus_col: str | None,
    waves: Waves,
    homes: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield ``compute_pair_sums`` results by wave. Each must be computed before requesting the next."""
    hot_keys = find_hot_keys(cells, "business_id")
    cells = cells.dropna(subset=PAIR).withColumn(
        "is_busy", col("business_id").isin(hot_keys)
    )
    total_work = stats.short_work + stats.long_work
    num_partitions = task_count(
        cells.sparkSession, total_work, least=100_000, most=6_000_000
    )
    sum_exprs = [
        F.sum(term).alias(name)
        for name, term in pearson_terms(col("stars_a"), col("stars_b")).items()
    ]

    keyed_cells = (
        cells.withColumn("home", F.hash("business_id"))
        if homes is None
        else skew_join(cells, (homes, "business_id"))
    )
    for wave, partner_lists in enumerate(
        _partner_lists_by_wave(
            keyed_cells, stats, focus_col, num_partitions, stats.pairing_waves(waves)
        )
    ):
        partitioned = partner_lists.repartition(num_partitions, "home")
        # With a plain explode, Spark infers a filter that would build each partner array a second time.
        pairs = partitioned.select(
            "*", posexplode_outer("partners").alias("place", "business_b")
        ).dropna(subset="place")
        rating_pairs = pairs.withColumn("stars_b", col("partner_stars")[col("place")])
        sums = rating_pairs.groupBy("home", *BUSINESS_PAIR).agg(*sum_exprs).drop("home")
        if len(hot_keys) > 1 and wave == 0:
            hot_pairs = self_join_on_user(cells.filter("is_busy"), stats, focus_col)
            sums = sums.unionByName(hot_pairs.groupBy(BUSINESS_PAIR).agg(*sum_exprs))
        yield _normalize_pair_order(sums)


def _normalize_pair_order(sums: DataFrame) -> DataFrame:
    column_swaps = {"business_a": "business_b", "sum_a": "sum_b", "sum_aa": "sum_bb"}
    column_swaps |= {other: name for name, other in column_swaps.items()}
    is_ordered = col("business_a") < col("business_b")
    return sums.withColumns(
        {a: when(is_ordered, col(a)).otherwise(col(b)) for a, b in column_swaps.items()}
    )


def _partner_lists_by_wave(
    cells: DataFrame,
    stats: HistoryStats,
    focus_col: str | None,
    num_partitions: int,
    waves: Waves,
) -> Iterator[DataFrame]:
    """Yield each wave's non-hot cells as ``home, business_a, stars_a`` with arrays ``partners, partner_stars``.

    A cell's partners are the businesses rated by the same user that are hot or have a larger id.
    Each row holds the partners from one tile.
    """
    keys = ["user_id"]
    if stats.long is not None:
        cells = _assign_tiles(cells, stats)
        keys = ["user_id", "tiles", "tile"]
    # Sort by stars first so that the stars arrays compress well.
    cell_struct = struct(
        "stars", "business_id", "is_busy", "home", *([focus_col] if focus_col else [])
    )
    tiles = (
        cells.repartition(num_partitions, *keys)
        .groupBy(keys)
        .agg(sort_array(collect_list(cell_struct)).alias("cells"))
    )
    if waves.count > 1:
        tiles = materialize(tiles.select("cells") if stats.long is None else tiles)
    tile_pairs = tiles.selectExpr("cells", "cells AS others")
    if stats.long is not None and stats.tiling.across_tiles:
        keys = ["user_id", "tile", "other"]
        left = tiles.filter("tiles > 1").selectExpr(
            "*", "explode(array_remove(sequence(0, tiles - 1), tile)) AS other"
        )
        right = left.select("user_id", "other", "tile", "cells").toDF(*keys, "others")
        cross_tile_pairs = left.repartition(num_partitions, *keys).join(
            right.repartition(num_partitions, *keys).hint("merge"), keys
        )
        tile_pairs = tile_pairs.union(cross_tile_pairs.select("cells", "others"))

    cell = col("own")

    def is_partner(other: Column) -> Column:
        is_eligible = (other["business_id"] > cell["business_id"]) | other["is_busy"]
        return (
            is_eligible & (cell[focus_col] | other[focus_col])
            if focus_col
            else is_eligible
        )

    exploded = tile_pairs.select(explode("cells").alias("own"), "others").filter(
        ~cell["is_busy"]
    )
    for in_wave in waves.shares(cell["home"]):
        with_partners = exploded.filter(in_wave).select(
            "own", F.filter("others", is_partner).alias("partners")
        )
        partner_lists = with_partners.select(
            "own.home",
            "own.business_id",
            "own.stars",
            "partners.business_id",
            "partners.stars",
        )
        yield partner_lists.toDF(
            "home", "business_a", "stars_a", "partners", "partner_stars"
        )
    release(tiles)


def assign_colocation_keys(cells: DataFrame) -> DataFrame:
    """Return ``business_id, home``, giving businesses with the same most active rater the same partition key.

    These businesses tend to share other raters too, so co-locating their partner arrays improves
    compression. Very long histories and heavily rated businesses are excluded to bound the size of each group.
    """
    history_lengths = cells.groupBy("user_id").agg(count("*").alias("history"))
    eligible_users = materialize(
        history_lengths.filter(
            col("history").between(_COLOCATION_HISTORY_THRESHOLD, TILE_SIZE)
        )
    )
    user_hash = when(col("history").isNotNull(), F.hash("user_id"))
    most_active = max_by(user_hash, shiftleft("history", 32) + user_hash)
    colocation_key = coalesce(
        when(count("*") <= _COLOCATION_RATER_THRESHOLD, most_active),
        F.hash("business_id"),
    )
    with_lengths = skew_join(
        cells.select(PAIR), (eligible_users, "user_id"), how="left"
    )
    return materialize(
        with_lengths.groupBy("business_id").agg(colocation_key.alias("home"))
    )


def pearson_similarity(
    cells: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``business_a < business_b, n_common, similarity`` for all business pairs with a common rater."""
    return _similarities_from_sums(
        compute_pair_sums(
            cells,
            compute_history_stats(cells, tiling),
            homes=assign_colocation_keys(cells),
        )
    )


def nonzero_similarities(
    cells: DataFrame, stats: HistoryStats, focus_col: str | None = None
) -> DataFrame:
    """Return ``business_id, neighbor_id, n_common, similarity`` for non-zero similarities, in both directions.

    If ``focus_col`` names a boolean column, pairs without a flagged business are skipped.
    """
    (similarities,) = nonzero_similarities_by_wave(cells, stats, focus_col, Waves())
    return similarities


def nonzero_similarities_by_wave(
    cells: DataFrame, stats: HistoryStats, focus_col: str | None, waves: Waves
) -> Iterator[DataFrame]:
    """Yield ``nonzero_similarities`` results by wave. Each must be computed before requesting the next."""
    dominant_threshold = max(
        stats.tiling.size, math.sqrt(_DOMINANT_SHARE * stats.short_work)
    )
    if stats.tiling.across_tiles and stats.longest > dominant_threshold:
        dominant_users = stats.long.filter(col("history") > dominant_threshold)
        wave_sums = _skew_aware_pair_sums(
            cells, dominant_users, stats.tiling, focus_col, waves
        )
    else:
        wave_sums = _pair_sums_by_wave(cells, stats, focus_col, waves)

    return (
        to_symmetric_pairs(
            _similarities_from_sums(sums.filter(col("n_common") > 1)),
            col("similarity") != 0,
        )
        for sums in wave_sums
    )


def to_canonical_pairs(similarities: DataFrame) -> DataFrame:
    """Invert ``to_symmetric_pairs``, returning each pair once as ``business_a < business_b, n_common, similarity``."""
    canonical = similarities.filter(col("business_id") < col("neighbor_id"))
    return canonical.withColumnsRenamed(dict(zip(_NEIGHBOR_COLUMNS, BUSINESS_PAIR)))


def to_symmetric_pairs(
    similarities: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return the pairs matching ``condition`` in both directions, as ``business_id, neighbor_id, n_common, similarity``."""
    directions = to_struct_array(
        [
            dict(zip(_NEIGHBOR_COLUMNS, map(col, (*id_cols, "n_common", "similarity"))))
            for id_cols in (BUSINESS_PAIR, reversed(BUSINESS_PAIR))
        ]
    )
    # A filter would be pushed down below the similarity projection and evaluate the whole formula twice.
    return similarities.select(
        inline(directions if condition is None else when(condition, directions))
    )


def cluster_linked_businesses(edges: DataFrame) -> DataFrame:
    """Cluster ``to_canonical_pairs`` edges into ``business_a, group``. Businesses in a group tend to share neighbours.

    The group label is the business reached after four hops, each to the neighbour with the largest id.
    """
    groups = materialize(
        edges.groupBy("business_a").agg(F.max("business_b").alias("group"))
    )
    for _ in range(2):
        next_hop = skew_join(
            groups, (groups.toDF("group", "further"), "group"), how="left"
        )
        groups = replace_materialized(
            groups,
            next_hop.select("business_a", coalesce("further", "group").alias("group")),
        )
    return groups


def _skew_aware_pair_sums(
    cells: DataFrame,
    dominant_users: DataFrame,
    tiling: TilingConfig,
    focus_col: str | None,
    waves: Waves,
) -> Iterator[DataFrame]:
    """Yield exact sums for every pair with two or more common raters, and for some pairs with one.

    Each business's anchor, the rating by its most active dominant rater, is excluded from pair generation.
    Only the most active of a pair's common raters can be an anchor on either side, so any second
    common rater still generates the pair. The only rater who can be missing from its sums is the
    less active of the two anchors, whose contribution is looked up and added afterwards.
    """
    dominant_cells = materialize(
        skew_join(cells.select(*PAIR, "stars"), (dominant_users, "user_id"))
    )
    most_active = F.max(struct("history", "user_id", "stars")).alias("anchor")
    anchors = materialize(dominant_cells.groupBy("business_id").agg(most_active))
    non_anchors = materialize(
        cells.join(anchors.select("anchor.user_id", "business_id"), PAIR, "left_anti")
    )
    sums = materialize_parts(
        _pair_sums_by_wave(
            non_anchors, compute_history_stats(non_anchors, tiling), focus_col, waves
        )
    )
    release(non_anchors)
    for in_wave in waves.shares("business_a"):
        yield _add_anchor_contributions(sums.filter(in_wave), anchors, dominant_cells)
    if waves.count > 1:
        release(sums, anchors, dominant_cells)


def _add_anchor_contributions(
    sums: DataFrame, anchors: DataFrame, dominant_cells: DataFrame
) -> DataFrame:
    with_anchors = skew_join(
        sums,
        (anchors.toDF("business_a", "anchor_a"), "business_a"),
        (anchors.toDF("business_b", "anchor_b"), "business_b"),
        how="left",
    )
    use_anchor_a = col("anchor_a") <= col("anchor_b")
    anchor = when(use_anchor_a, col("anchor_a")).when(~use_anchor_a, col("anchor_b"))
    probes = with_anchors.select(
        *sums.columns,
        use_anchor_a.alias("from_a"),
        anchor["stars"].alias("anchor_stars"),
        anchor["user_id"].alias("user_id"),
        when(use_anchor_a, col("business_b"))
        .otherwise(col("business_a"))
        .alias("business_id"),
    )
    joined = skew_join(probes, (dominant_cells.drop("history"), PAIR), how="left")
    terms = pearson_terms(
        when(col("from_a"), col("anchor_stars")).otherwise(col("stars")),
        when(col("from_a"), col("stars")).otherwise(col("anchor_stars")),
    )
    rated_both = col("stars").isNotNull()
    updated_sums = [
        (col(name) + when(rated_both, terms[name]).otherwise(0)).alias(name)
        for name in terms
    ]
    return joined.select(*BUSINESS_PAIR, *updated_sums)


def _similarities_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        *BUSINESS_PAIR, "n_common", pearson_from_sums().alias("similarity")
    )


def co_ratings(business_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the common raters of each ``business_a, business_b`` pair, with ``stars_a, stars_b``.

    The join starts from the business with fewer raters, so a popular business adds no work.
    """
    rater_counts = cells.groupBy("business_id").count()
    with_counts = skew_join(
        business_pairs.select(BUSINESS_PAIR),
        (rater_counts.toDF("business_a", "raters_a"), "business_a"),
        (rater_counts.toDF("business_b", "raters_b"), "business_b"),
    )
    a_is_smaller = col("raters_a") <= col("raters_b")
    oriented_pairs = with_counts.select(
        *BUSINESS_PAIR,
        a_is_smaller.alias("walk_a"),
        when(a_is_smaller, col("business_a"))
        .otherwise(col("business_b"))
        .alias("walked"),
        when(a_is_smaller, col("business_b"))
        .otherwise(col("business_a"))
        .alias("business_id"),
    )
    ratings = cells.select(*PAIR, "stars")
    joined = skew_join(
        ratings.toDF("user_id", "walked", "walked_stars"), (oriented_pairs, "walked")
    ).join(ratings, PAIR)
    return joined.select(
        *BUSINESS_PAIR,
        "user_id",
        when(col("walk_a"), col("walked_stars"))
        .otherwise(col("stars"))
        .alias("stars_a"),
        when(col("walk_a"), col("stars"))
        .otherwise(col("walked_stars"))
        .alias("stars_b"),
    )


def compute_sum_deltas(
    merged_cells: DataFrame,
    batch_cells: DataFrame,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Compute the change in the Pearson sums of each pair affected by a batch.

    ``batch_cells`` comes from ``merge_batch_cells``, and ``merged_cells`` holds all cells with the same schema.
    Only pairs with a new or changed rating are generated.
    """
    is_changed = ~col("stars").eqNullSafe(col("old_stars"))
    cells = merged_cells.select(
        *PAIR, "stars", "old_stars", is_changed.alias("changed")
    )
    affected_users = batch_cells.filter(is_changed).select("user_id").distinct()
    cells = materialize(skew_join(cells, (affected_users, "user_id"), how="left_semi"))
    pairs = self_join_on_user(cells, compute_history_stats(cells, tiling), "changed")

    is_ordered = col("business_a") < col("business_b")
    canonical = pairs.select(
        *[
            when(is_ordered, col(f"{name}_{side}"))
            .otherwise(col(f"{name}_{other}"))
            .alias(f"{name}_{side}")
            for name in ("business", "stars", "old_stars")
            for side, other in ("ab", "ba")
        ]
    )
    new_terms = pearson_terms(col("stars_a"), col("stars_b"))
    old_terms = pearson_terms(col("old_stars_a"), col("old_stars_b"))
    was_co_rated = col("old_stars_a").isNotNull() & col("old_stars_b").isNotNull()
    deltas = [
        F.sum(new_terms[name] - when(was_co_rated, old_terms[name]).otherwise(0)).alias(
            name
        )
        for name in new_terms
    ]
    return canonical.groupBy(BUSINESS_PAIR).agg(*deltas)


def apply_sum_deltas(sums: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the pairs in ``deltas`` with their updated sums, new ``similarity`` and ``old_similarity``."""
    old_sums = sums.select(
        *BUSINESS_PAIR,
        *[col(name).alias(f"old_{name}") for name in (*SUM_COLUMNS, "similarity")],
    )
    updated_sums = [
        (zeroifnull(f"old_{name}") + col(name)).alias(name) for name in SUM_COLUMNS
    ]
    merged = deltas.join(
        prefilter_by_keys(old_sums, deltas, BUSINESS_PAIR), BUSINESS_PAIR, "left"
    )
    return merged.select(*BUSINESS_PAIR, *updated_sums, "old_similarity").withColumn(
        "similarity", pearson_from_sums()
    )
