"""Item-based collaborative filtering (Sarwar, Karypis, Konstan and Riedl, WWW 2001)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starcast.functions.scores import NEIGHBOR_COUNT, ScoreRule, cf_branch, cf_score
from starcast.operators.neighbors import (
    filter_positive_neighbors,
    find_neighbor_candidates,
    top_k_similar_businesses,
    top_neighbors,
    weighted_neighbor_rating,
)
from starcast.operators.numbering import IdMapping
from starcast.operators.ratings import (
    PAIR,
    business_mean_rating,
    distinct_businesses,
    distinct_pairs,
    rating_matrix,
    user_mean_rating,
)
from starcast.operators.similarity import (
    BUSINESS_PAIR,
    TilingConfig,
    to_symmetric_pairs,
    nonzero_similarities_by_wave,
    cluster_linked_businesses,
    compute_history_stats,
    to_canonical_pairs,
    with_tile_hash,
)
from starcast.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    skew_join,
    apply_by_key,
)
from starcast.operators.waves import Waves
from starcast.session import task_count
from starcast.sources.buckets import BucketedTable
from starcast.sources.storage import (
    StoragePath,
    materialize,
    materialize_parts,
    release,
)

CF_SCORE = "item_based_prediction"


@dataclass(frozen=True)
class NeighborIndex:
    """Rating matrix cells and positive similarities used for neighbour lookups.

    If ``numbering`` is set, both tables use encoded business ids. Results always use the original ids.
    An index created by ``build`` is backed by two scratch tables: ``matrix``, the full encoded rating
    matrix, and ``links``, which has one row per pair of similar businesses.
    """

    cells: DataFrame
    similarities: DataFrame
    long_histories: DataFrame | None = None
    numbering: IdMapping | None = None
    matrix: DataFrame | None = None
    links: DataFrame | None = None
    waves: Waves = Waves()

    @classmethod
    def build(
        cls,
        df: DataFrame,
        targets: DataFrame | None,
        tiling: TilingConfig,
        are_cells: bool = True,
    ) -> NeighborIndex:
        """Build an index from ``rating_matrix`` cells, or from ratings if ``are_cells`` is false.

        Ratings are encoded first, so their matrix is never materialized with the original business ids.
        """
        n_rows = df.count()
        id_mapping = IdMapping.of(df, "business_id")
        waves = Waves.for_rows(n_rows)
        n_tasks = task_count(
            df.sparkSession, n_rows / waves.count, least=20_000, most=250_000
        )
        df = df if are_cells else df.select(*PAIR, "stars", "position")
        if not tiling.across_tiles:
            # Hash the original ids: tile assignment affects the result here and must not depend on the encoding.
            df = with_tile_hash(df)
        target_col = None if targets is None else "is_target"
        target_flags = (
            waves.gather(
                [distinct_businesses(targets).withColumn(target_col, lit(True))]
            )
            if target_col
            else None
        )
        extra_cols = ([target_col] if target_col else []) + (
            [] if tiling.across_tiles else ["tile_hash"]
        )

        def encode_wave(wave_filter: Column) -> DataFrame:
            encoded = id_mapping.encode(df.filter(wave_filter), extras=target_flags)
            encoded = encoded.fillna({target_col: False}) if target_col else encoded
            if are_cells:
                cells = encoded.hint("rebalance", "user_id")
            else:
                hot_users = find_hot_keys(df.filter(wave_filter), "user_id")
                cells = apply_by_key(
                    encoded,
                    "user_id",
                    hot_users,
                    n_tasks,
                    partial(rating_matrix, carry=extra_cols),
                )
            # Sort by user so that repeated user ids compress well in files and shuffles.
            return cells.sortWithinPartitions("user_id")

        matrix = materialize_parts(map(encode_wave, waves.shares("user_id")))
        history_stats = compute_history_stats(matrix, tiling)
        similarity_parts = nonzero_similarities_by_wave(
            matrix.select(*PAIR, "stars", *extra_cols), history_stats, target_col, waves
        )
        links = materialize_parts(
            to_canonical_pairs(filter_positive_neighbors(part))
            for part in similarity_parts
        )
        return cls(
            matrix.select(*PAIR, "stars"),
            to_symmetric_pairs(links),
            history_stats.long,
            id_mapping,
            matrix,
            links,
            waves,
        )

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Decode ``business_id`` and ``neighbor_id`` in a DataFrame derived from this index."""
        id_cols = [
            name for name in ("neighbor_id", "business_id") if name in df.columns
        ]
        return self.numbering.decode(df, *id_cols) if self.numbering else df

    def pairs(self, requests: DataFrame) -> DataFrame:
        """Return the distinct requested pairs, encoded as the lookup methods expect."""
        pairs = distinct_pairs(requests)
        return self.numbering.encode(pairs) if self.numbering else pairs

    def candidates(self, pairs: DataFrame) -> DataFrame:
        candidates = find_neighbor_candidates(
            pairs, self.cells, self.similarities, self.long_histories
        )
        if not self.numbering:
            return candidates
        # Decode target ids first: each pair's candidates stay adjacent in the shuffle, so the user id compresses well.
        return self.numbering.decode(
            materialize(self.numbering.decode(candidates)), "neighbor_id"
        )

    def neighbors(self, pairs: DataFrame, k: int) -> DataFrame:
        return self.with_ids(
            self._per_pair(pairs, partial(top_neighbors, k=k), Waves())
        )

    def neighbor_means(self, pairs: DataFrame, k: int) -> DataFrame:
        return self.with_ids(self._means(pairs, k))

    def stored_neighbor_means(self, requests: DataFrame, k: int) -> DataFrame:
        """Materialize ``neighbor_means`` for the requested pairs and release the intermediate scratch tables."""
        pairs = materialize_parts(
            self.pairs(requests.filter(wave_filter))
            for wave_filter in self.waves.shares("business_id")
        )
        encoded_means = self._means(pairs, k)
        means = materialize(self.with_ids(encoded_means))
        release(pairs, encoded_means)
        return means

    def similar_businesses(self, k: int) -> DataFrame:
        parts = (
            top_k_similar_businesses(self.similarities.filter(wave_filter), k)
            for wave_filter in self.waves.shares("business_id")
        )
        return self.with_ids(self.waves.gather(parts))

    def named_similarities(self) -> DataFrame:
        """Return the similarities with original ids. Each link is decoded once, before adding its reverse pair."""
        if self.links is None:
            return self.with_ids(self.similarities)
        return to_symmetric_pairs(
            self.numbering.decode(self.links, *reversed(BUSINESS_PAIR))
        )

    def into_similarities(self) -> DataFrame:
        """Return ``named_similarities`` and release the scratch tables that are no longer needed.

        The index must come from ``build`` and cannot be used afterwards. A large link table is decoded
        in waves and materialized, so reading the result needs no shuffle.
        """
        release(self.matrix)
        if self.waves.count == 1:
            return self.named_similarities()
        clusters = cluster_linked_businesses(self.links)

        def decode_wave(wave_filter: Column) -> DataFrame:
            links = self.numbering.decode(
                self.links.filter(wave_filter),
                *reversed(BUSINESS_PAIR),
                extras=clusters,
            )
            # A cluster's links repeat a few ids, so co-locating them improves compression here and in the caller's files.
            return (
                links.hint("rebalance", "group")
                .sortWithinPartitions("group", "business_a")
                .drop("group")
            )

        decoded_links = materialize_parts(
            map(decode_wave, self.waves.shares("business_a"))
        )
        release(self.links, clusters)
        return to_symmetric_pairs(decoded_links)

    def _means(self, pairs: DataFrame, k: int) -> DataFrame:
        return self._per_pair(
            pairs,
            lambda candidates: weighted_neighbor_rating(top_neighbors(candidates, k)),
            self.waves,
        )

    def _per_pair(
        self,
        pairs: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        waves: Waves,
    ) -> DataFrame:
        return find_neighbor_candidates(
            pairs, self.cells, self.similarities, self.long_histories, transform, waves
        )


@dataclass(frozen=True)
class Neighborhood:
    """An item-based neighbourhood model. Its tables are never collected to the driver."""

    cells: DataFrame
    user_means: DataFrame
    business_means: DataFrame
    similarities: DataFrame
    index: NeighborIndex

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        targets: DataFrame | None = None,
        tiling: TilingConfig = TilingConfig(),
    ) -> Neighborhood:
        """Fit the model on valid ratings, as returned by ``union_ratings``.

        Pass the rows to be scored as ``targets`` to compute only the similarities they need.
        """
        return cls._around(
            NeighborIndex.build(ratings, targets, tiling, are_cells=False)
        )

    @classmethod
    def from_cells(
        cls,
        cells: DataFrame,
        targets: DataFrame | None = None,
        tiling: TilingConfig = TilingConfig(),
    ) -> Neighborhood:
        """Fit the model on a stored ``rating_matrix``. See ``fit``."""
        return cls._around(NeighborIndex.build(cells, targets, tiling))

    @classmethod
    def from_similarities(
        cls,
        cells: DataFrame,
        similarities: DataFrame,
        long_histories: DataFrame | None = None,
    ) -> Neighborhood:
        """Build the model from a ``rating_matrix`` and its positive similarities, given as symmetric pairs."""
        return cls._around(NeighborIndex(cells, similarities, long_histories))

    @classmethod
    def _around(cls, index: NeighborIndex) -> Neighborhood:
        cells = (
            index.cells
            if index.matrix is None
            else index.matrix.drop("is_target", "tile_hash")
        )
        user_means = user_mean_rating(cells).select(
            "user_id", col("n_ratings").alias("user_ratings"), "user_mean"
        )
        business_means = business_mean_rating(cells).select(
            "business_id", col("n_ratings").alias("business_ratings"), "business_mean"
        )
        return cls(
            index.with_ids(cells),
            user_means,
            index.with_ids(business_means),
            index.named_similarities(),
            index,
        )

    def candidates(self, requests: DataFrame) -> DataFrame:
        """Return every positively similar business the user rated, for each distinct requested pair."""
        return self.index.candidates(materialize(self.index.pairs(requests)))

    def neighbors(self, requests: DataFrame, k: int = NEIGHBOR_COUNT) -> DataFrame:
        return self.index.neighbors(materialize(self.index.pairs(requests)), k)

    def with_means(self, requests: DataFrame, pair_stats: DataFrame) -> DataFrame:
        """Left-join user and business means, rating counts and ``pair_stats`` onto the requests."""
        return _with_means(requests, self.user_means, self.business_means, pair_stats)

    def predict(
        self,
        requests: DataFrame,
        rule: ScoreRule = ScoreRule(),
        output_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Score every request, adding ``item_based_prediction``, its ``branch`` and the underlying means.

        If ``output_cols`` is given, only those columns are returned. A large model then scores in waves
        and materializes just those columns.
        """
        waves = self.index.waves
        neighbor_means = self.index.stored_neighbor_means(requests, rule.neighbors)
        if not output_cols or waves.count == 1:
            return _with_cf_score(
                self.with_means(requests, neighbor_means), rule
            ).select(*output_cols or ["*"])
        business_means = materialize(self.business_means)

        def score_wave(wave_filter: Column) -> DataFrame:
            means = _with_means(
                requests.filter(wave_filter),
                self.user_means.filter(wave_filter),
                business_means,
                neighbor_means.filter(wave_filter),
            )
            return _with_cf_score(means, rule).select(*output_cols)

        scores = materialize_parts(map(score_wave, waves.shares("user_id")))
        release(neighbor_means, business_means)
        return scores


class SavedNeighborhood:
    """A saved neighbourhood model for scoring many small batches, with each table bucketed by its lookup key."""

    _KEYS = {
        "cells": "user_id",
        "user_means": "user_id",
        "long_histories": "user_id",
        "business_means": "business_id",
        "similarities": "business_id",
        "numbers": "business_id",
    }

    def __init__(self, path: StoragePath) -> None:
        self.tables = {name: BucketedTable.open(path / name) for name in path.names()}

    @classmethod
    def save(cls, neighborhood: Neighborhood, path: StoragePath) -> None:
        index = neighborhood.index
        tables = (
            vars(neighborhood)
            | vars(index)
            | {"numbers": index.numbering.table if index.numbering else None}
        )
        tables = {name: tables[name] for name in cls._KEYS if tables[name] is not None}
        writes = [
            partial(BucketedTable.write, table, cls._KEYS[name], path / name)
            for name, table in tables.items()
        ]
        index.waves.run(path.spark, *writes)

    def predict(self, requests: DataFrame, rule: ScoreRule = ScoreRule()) -> DataFrame:
        """Score like ``Neighborhood.predict``, reading only the buckets for the requested users and businesses.

        Large batches create scratch tables, so streaming jobs should call this inside ``temporary_tables``.
        """
        pruned = {
            name: table.around(requests)
            for name, table in self.tables.items()
            if name != "similarities"
        }
        id_mapping = (
            IdMapping("business_id", pruned["numbers"]) if "numbers" in pruned else None
        )
        targets = distinct_businesses(requests)
        similarities = self.tables["similarities"].around(
            id_mapping.encode(targets) if id_mapping else targets
        )
        waves = (
            Waves()
            if fits_broadcast(requests)
            else Waves.for_rows(pruned["cells"].count())
        )
        index = NeighborIndex(
            pruned["cells"],
            similarities,
            pruned.get("long_histories"),
            id_mapping,
            waves=waves,
        )
        neighbor_means = index.neighbor_means(
            waves.gather([index.pairs(requests)]), rule.neighbors
        )
        return _with_cf_score(
            _with_means(
                requests, pruned["user_means"], pruned["business_means"], neighbor_means
            ),
            rule,
        )


def predict_ratings(
    ratings: DataFrame,
    requests: DataFrame,
    rule: ScoreRule = ScoreRule(),
    output_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit on ``ratings`` and score ``requests`` with ``Neighborhood.predict``, computing only the required similarities."""
    model = Neighborhood.fit(ratings, targets=requests)
    scored = model.predict(requests, rule, output_cols)
    release(model.index.links)
    return scored


def _with_means(
    requests: DataFrame,
    user_means: DataFrame,
    business_means: DataFrame,
    pair_stats: DataFrame,
) -> DataFrame:
    return skew_join(
        requests,
        (user_means, "user_id"),
        (business_means, "business_id"),
        (pair_stats, PAIR),
        how="left",
    )


def _with_cf_score(means: DataFrame, rule: ScoreRule) -> DataFrame:
    return means.withColumns({"branch": cf_branch(), CF_SCORE: cf_score(rule)})
