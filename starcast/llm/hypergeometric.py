"""Randomly allocate exact quotas across shards using a tree of multivariate hypergeometric draws.

The root holds every source's quota and spans all shards. Each node samples items without replacement
for the left half of its shards and assigns the remainder to the right half. Per-shard counts follow
the same distribution as a global random shuffle, without reading any items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

_LEVELS_PER_SHUFFLE = 4


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split ``source_no, quota`` rows into ``shard, source_no, first, count`` rows, omitting zero counts.

    A shard is assigned items ``first`` to ``first + count - 1`` of the source. These ranges cover each quota
    exactly once, and shard totals differ by at most one. Each tree node is one row, with an entry per source.
    """
    allocation = struct(
        "source_no",
        lit(0).cast("bigint").alias("first"),
        col("quota").cast("bigint").alias("count"),
    )
    nodes = quotas.agg(sort_array(collect_list(allocation)).alias("shares"))
    nodes = nodes.select(lit(0).alias("shard"), lit(n_shards).alias("width"), "shares")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", inline("shares")).filter("count > 0")


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: add Gumbel noise to each count's log probability and take the argmax.
    Counts far from the mean are skipped; by Hoeffding's bound, their probability is below 1e-21.
    """
    mean = draws * zeroifnull(try_divide(successes, population))
    max_deviation = 5 * sqrt(least(draws, successes))
    min_count = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_count = least(draws, successes, ceil(mean + max_deviation))

    def add_gumbel_noise(log_p: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / float(1 << 52)
        return struct((log_p - log(-log(uniform))).alias("noisy"), count.alias("count"))

    def update_argmax(acc: Column, count: Column) -> Column:
        pmf_ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (population - successes - draws + count)
        )
        log_p = acc["log_p"] + log(pmf_ratio)
        return struct(
            log_p.alias("log_p"),
            greatest(acc["best"], add_gumbel_noise(log_p, count)).alias("best"),
        )

    initial_state = struct(
        lit(0.0).alias("log_p"), add_gumbel_noise(lit(0.0), min_count).alias("best")
    )
    sampled_count = aggregate(
        sequence(min_count + 1, max_count), initial_state, update_argmax
    )["best"]["count"]
    return when(min_count == max_count, min_count).otherwise(sampled_count)


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. Leaves pass through unchanged because their left child is empty."""
    total = aggregate(
        "shares",
        lit(0).cast("bigint"),
        lambda acc, allocation: acc + allocation["count"],
    )
    sized_nodes = nodes.withColumns({"total": total, "half": shiftright("width", 1)})

    def build_state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), counts.alias("counts")
        )

    def sample_source(acc: Column, allocation: Column) -> Column:
        def update_state(count: Column) -> Column:
            remaining = acc["population"] - allocation["count"]
            return build_state(
                remaining, acc["draws"] - count, concat(acc["counts"], array(count))
            )

        draw_seed = xxhash64(lit(seed), "shard", "width", allocation["source_no"])
        # Wrap the sample in a single-element array so that it is evaluated only once.
        sample = array(
            hypergeometric(
                acc["population"], allocation["count"], acc["draws"], draw_seed
            )
        )
        return transform(sample, update_state)[0]

    initial_state = build_state(
        col("total"), expr("total * half div width"), array().cast("array<bigint>")
    )
    children = expr("""array(
        struct(shard, half AS width,
               zip_with(shares, drawn, (s, n) -> struct(s.source_no, s.first AS first, n AS count)) AS shares),
        struct(shard + half AS shard, width - half AS width,
               zip_with(shares, drawn, (s, n) -> struct(s.source_no, s.first + n AS first, s.count - n AS count))
               AS shares))""")
    sampled_nodes = sized_nodes.withColumn(
        "drawn", aggregate("shares", initial_state, sample_source)["counts"]
    )
    return sampled_nodes.select(inline(children)).filter("width > 0")
