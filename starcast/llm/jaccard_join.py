"""Exact Jaccard similarity join on word n-grams, using a forest of signature trees.

A single tree over the whole corpus would prune nothing near its root, where the bitmaps are saturated.
The upper levels are therefore stored as tables, and only the lower levels as bitmaps within tasks:

* Prefix filtering: two similar sets must share a token in their *prefixes* (their rarest tokens). Each
  set is assigned to the *family* keyed by its most frequent prefix token.
* A family is summarized by the union of its members' prefixes and their sizes. A set is routed only
  to families whose summary allows enough overlap.
* Families are partitioned into *tiles* of bounded size. A *cell* is a pair of tiles, which one task
  joins by dual-tree traversal (see ``signature_tree``).

When only groups are needed, each multi-tile family is first compared with its most central set. Sets
that match it are known to be connected and are not compared with each other again, so a large cluster
of near-duplicates takes linear work. Sets all just below the threshold still need tile-by-tile comparison.
"""

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from starcast.llm.rows import text_key
from starcast.llm.settings import with_text_settings
from starcast.llm.shingle_sets import DIGEST_COLUMNS, ShingleSets, min_required_overlap
from starcast.llm.signature_tree import (
    LINK_SCHEMA,
    PAIR_SCHEMA,
    all_pairs,
    meets_jaccard_threshold,
    spanning_links,
)
from starcast.operators.components import component_roots
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize, release

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Approximate number of tokens per tile, including a fixed overhead for each set.
TILE_TOKENS = 1 << 19
_TOKENS_PER_SET = 256


@with_text_settings
def near_duplicate_groups(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Assign each row of ``docs (doc_id, text)`` to a connected component of near-duplicates.

    Each document is represented by its distinct ``n``-word shingles, with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``similarity``.

    Returns ``doc_id, key, n_shingles, component_id, component_size, is_first``. ``component_id`` is the
    smallest id in the component, ``is_first`` flags the document with that id, and ``key`` is ``text_key``.

    Null texts and texts without words are never linked. Texts are not truncated. Every row counts as a
    document, even with a duplicate or null id. Null ids sort last, so ``component_id`` is null only if
    all ids in the component are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    threshold = _parse_threshold(n, similarity)
    sets = ShingleSets.of(docs, n, threshold)
    index = _build_prefix_index(sets.ranked, threshold)
    centre_links = _link_to_centres(index, sets.ranked, threshold, tile_tokens)
    routes = _route_to_cells(
        index if centre_links is None else _with_labels(index, centre_links),
        threshold,
        tile_tokens,
    )
    links = _join_cells(routes, sets.ranked, spanning_links, LINK_SCHEMA, threshold)
    roots = component_roots(
        links if centre_links is None else links.union(centre_links)
    )

    clusters = sets.nodes.join(roots, "node", "left").select(
        *DIGEST_COLUMNS, coalesce("root", "node").alias("root")
    )
    members = skew_join(
        sets.members, (materialize(clusters), DIGEST_COLUMNS), how="left"
    )
    group_key = struct(
        "root",
        when(col("root").isNull(), struct(*DIGEST_COLUMNS)).alias("lone_set"),
        when(col("size") == 0, monotonically_increasing_id()).alias("wordless_row"),
    )
    members = materialize(members.select("key", "size", group_key.alias("group")))
    release(sets.members, sets.ranked, index)

    first_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    groups = (
        members.groupBy("group")
        .agg(first_key.alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    first_key = coalesce("first", "key")
    return skew_join(members, (materialize(groups), "group"), how="left").select(
        "key.doc_id",
        "key",
        col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        coalesce("count", lit(1)).alias("component_size"),
        (first_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per ``near_duplicate_groups`` component, deduplicating identical rows."""
    duplicates = materialize(
        near_duplicate_groups(docs, n, similarity)
        .filter("NOT is_first")
        .select("key")
        .distinct()
    )
    records = docs.select(text_key(docs).alias("key"), struct("*").alias("record"))
    return (
        records.dropDuplicates(["key"])
        .join(duplicates, "key", "left_anti")
        .select("record.*")
    )


@with_text_settings
def similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    tile_tokens: int = TILE_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Find all links underlying ``near_duplicate_groups``, between classes of documents with identical shingle sets.

    Returns the pairs ``class_a, class_b, jaccard`` and the membership table ``doc_id, class_id``. Each
    class is identified by its smallest document id. Documents without words belong to no class.
    """
    threshold = _parse_threshold(n, similarity)
    sets = ShingleSets.of(docs, n, threshold)
    classes = materialize(
        sets.members.filter("size > 0")
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(F.min("key.doc_id").alias("id"))
    )
    class_nodes = classes.join(sets.nodes, DIGEST_COLUMNS).select("node", "id", "size")
    routes = _route_to_cells(
        _build_prefix_index(sets.ranked, threshold), threshold, tile_tokens
    )
    matches = materialize(
        _join_cells(routes, sets.ranked, all_pairs, PAIR_SCHEMA, threshold)
    )
    pairs = skew_join(
        matches,
        *[
            (class_nodes.toDF(side, f"id_{side}", f"size_{side}"), side)
            for side in "ab"
        ],
    ).selectExpr(
        "least(id_a, id_b) AS class_a",
        "greatest(id_a, id_b) AS class_b",
        "overlap / (size_a + size_b - overlap) AS jaccard",
    )
    return pairs, skew_join(
        sets.members, (classes.drop("size"), DIGEST_COLUMNS)
    ).selectExpr("key.doc_id", "id AS class_id")


def _parse_threshold(n: int, similarity: float) -> Fraction:
    if n < 1 or not 0.001 <= similarity <= 1:
        raise ValueError(
            f"need shingles of at least one word and a similarity in [0.001, 1], not {n} and {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)


def _build_prefix_index(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the index ``node, size, family, prefix, label``. Sets sharing a ``label`` are known to be connected.

    ``prefix`` holds ``token, room`` entries, where ``room`` is an upper bound on the overlap with any
    set whose first common token is ``token``.
    """
    prefix_length = size("tokens") - min_required_overlap(col("size"), threshold) + 1
    prefix_tokens = posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
        "place", "token"
    )
    postings = ranked.select(
        "node", "size", size("tokens").cast("bigint").alias("n_shared"), prefix_tokens
    )
    token_counts = materialize(postings.groupBy("token").count().filter("count > 1"))
    index = (
        skew_join(postings, (token_counts, "token"))
        .groupBy("node", "size")
        .agg(
            F.max(struct("count", "token"))["token"].alias("family"),
            collect_list(
                struct("token", (col("n_shared") - col("place")).alias("room"))
            ).alias("prefix"),
        )
    )
    index = materialize(index.withColumn("label", lit(None).cast("bigint")))
    release(token_counts)
    return index


def _find_large_families(index: DataFrame, tile_tokens: int) -> DataFrame:
    """Materialize ``family, n_tiles`` for families that need more than one tile."""
    n_tiles = least(
        count("*"), ceil(F.sum(col("size") + _TOKENS_PER_SET) / tile_tokens)
    )
    return materialize(
        index.groupBy("family").agg(n_tiles.alias("n_tiles")).filter("n_tiles > 1")
    )


def _tile_key() -> Column:
    return xxhash64("family", pmod(xxhash64("node"), "n_tiles"))


def _link_to_centres(
    index: DataFrame, ranked: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame | None:
    """Return ``node, root`` for sets matching the centre of their large family, or ``None`` if no family is large."""
    large_families = _find_large_families(index, tile_tokens)
    if large_families.isEmpty():
        return None
    # Among sets containing the family's token, pick the one with the lowest proportion of rarer tokens,
    # since those represent edits specific to that set.
    postings = index.select("node", "size", inline("prefix")).withColumnRenamed(
        "token", "family"
    )
    centre = F.max(struct(col("room") / col("size"), "node"))["node"]
    centres = (
        skew_join(postings, (large_families, "family"))
        .groupBy("family", "n_tiles")
        .agg(centre.alias("node"))
    )
    replicas = centres.withColumn("tile", expr("explode(sequence(0, n_tiles - 1))"))
    routes = replicas.select(
        "node", xxhash64("family", "tile").alias("cell"), lit(True).alias("on_right")
    ).union(
        skew_join(index.select("node", "family"), (large_families, "family")).select(
            "node", _tile_key(), lit(False)
        )
    )
    return component_roots(
        _join_cells(routes, ranked, spanning_links, LINK_SCHEMA, threshold)
    )


def _with_labels(index: DataFrame, centre_links: DataFrame) -> DataFrame:
    """Label connected sets with their component root and split families by label."""
    labels = centre_links.union(centre_links.select("root", "root").distinct()).toDF(
        "node", "label"
    )
    labelled_index = index.drop("label").join(labels, "node", "left")
    return materialize(labelled_index.withColumn("family", xxhash64("family", "label")))


def _route_to_cells(
    index: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame:
    """Return ``node, cell, on_right`` for each cell in which a set could have a match."""
    tiled_index = skew_join(
        index, (_find_large_families(index, tile_tokens), "family"), how="left"
    ).fillna({"n_tiles": 1})
    postings = tiled_index.select(
        "node",
        "size",
        "family",
        "n_tiles",
        "label",
        _tile_key().alias("tile"),
        inline("prefix"),
    )
    summaries = postings.groupBy(
        "token", struct("family", "n_tiles", "label").alias("other")
    ).agg(F.min("size").alias("smallest"), F.max("room").alias("most_room"))
    is_candidate = meets_jaccard_threshold(
        least("room", "most_room"), col("size"), col("smallest"), threshold
    )
    is_connected = coalesce(col("label") == col("other.label"), lit(False))
    candidates = skew_join(postings, (materialize(summaries), "token")).filter(
        is_candidate & ~is_connected
    )
    candidates = candidates.select(
        "node", "tile", "other.family", "other.n_tiles"
    ).distinct()

    tile = col("tile")
    other_tile = xxhash64("family", "other_tile")
    return candidates.withColumn(
        "other_tile", expr("explode(sequence(0, n_tiles - 1))")
    ).select(
        "node",
        array(least(tile, other_tile), greatest(tile, other_tile)).alias("cell"),
        when(tile != other_tile, tile > other_tile).alias("on_right"),
    )


def _join_cells(
    routes: DataFrame,
    ranked: DataFrame,
    join: Callable[..., pa.Table],
    schema: str,
    threshold: Fraction,
) -> DataFrame:
    return (
        routes.join(ranked, "node")
        .groupBy("cell")
        .applyInArrow(lambda cell: join(cell, threshold), schema)
    )
