"""Connected components of the user-business graph.

Users are collapsed into edges between businesses, and the much smaller business graph is contracted
by alternating large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, SoCC 2014). The number of steps grows with the logarithm of a component's size
rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from starcast.operators.numbering import IdMapping
from starcast.operators.ratings import PAIR, distinct_pairs, union_entities
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize, replace_materialized


def rating_components(ratings: DataFrame) -> DataFrame:
    """Assign each user and business to a connected component, labelled with its smallest business id.

    Returns ``entity, entity_id, component, n_users, n_businesses``.
    """
    id_mapping = IdMapping.of(ratings, "business_id")
    pairs = materialize(distinct_pairs(id_mapping.encode(ratings.select(PAIR))))
    min_business_per_user = materialize(
        pairs.groupBy("user_id").agg(F.min("business_id").alias("low"))
    )
    roots = component_roots(
        skew_join(pairs, (min_business_per_user, "user_id")).select(
            "business_id", "low"
        )
    )

    nodes = union_entities(
        min_business_per_user.withColumnRenamed("low", "node"),
        id_mapping.table.selectExpr("business_id", "number AS node"),
    )
    with_roots = skew_join(nodes, (roots, "node"), how="left")
    members = materialize(
        with_roots.select(
            "entity", "entity_id", coalesce("root", "node").alias("component")
        )
    )
    sizes = members.groupBy("component").agg(
        count_if(col("entity") == "user").alias("n_users"),
        count_if(col("entity") == "business").alias("n_businesses"),
    )
    decoded_sizes = materialize(
        id_mapping.decode(sizes.withColumn("business_id", col("component")))
    )
    with_sizes = skew_join(members, (decoded_sizes, "component")).withColumn(
        "component", col("business_id")
    )
    return with_sizes.select(*members.columns, "n_users", "n_businesses")


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list. The root is a component's smallest node and has no row."""
    edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    star_edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(star_edges):
        star_edges = replace_materialized(star_edges, _small_star(star_edges))
        star_edges = replace_materialized(star_edges, _large_star(star_edges))
    return star_edges.toDF("node", "root")


def _lowest_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = skew_join(edges, (_lowest_neighbors(edges), "high"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges,
        (_lowest_neighbors(edges).withColumnRenamed("high", "low"), "low"),
        how="left",
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()
