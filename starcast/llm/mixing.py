"""Mix data sources according to target weights using only DataFrame functions.

1. Compute a target word count for each source.
2. Shuffle each source's documents with a seed and repeat them until the target is reached. Split the
   resulting stream into blocks of whole documents; the block count is the source's quota.
3. Distribute the quotas across the output shards with a hypergeometric splitting tree.
4. Assign each shard its own range of every source's permuted blocks, then shuffle within the shard.

These steps use only sizes and keys. Texts are shuffled once, when ``mix_documents`` joins them back.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.hypergeometric import split_quotas
from starcast.llm.rows import as_records, explode_copies, shuffled_offsets
from starcast.llm.words import WORD
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize

DOCUMENT_KEY = ["key", "copy"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing data sources.

    ``weights`` is either a mapping from source to weight, where unlisted sources get weight 0, or a
    sequence that is cycled over the sources in code point order, nulls last. ``budget`` is the output
    word count as a multiple of the corpus word count. Each source is capped at ``max_epochs`` passes,
    and any shortfall is redistributed to the other sources by weight. Each shard holds about
    ``shard_words`` words, subject to a minimum of ``min_shards`` shards.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 4_096
    shard_words: int = 1 << 24
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError(
                "need some weights, and neither they nor the budget may be negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError(
                f"epochs, block size, shard size and shard count must be positive: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan and shard assignments for a mix.

    ``documents`` has ``key, copy, size, source_no, source_size, target`` for each input row.
    ``draws`` has ``key, copy, size, source_no, block, shard, slot`` for each time a document is sampled.
    """

    documents: DataFrame
    draws: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how many times each row of ``docs (doc_id, text, source)`` is sampled and where it is placed.

    Each source's sampled word count is within half a document of its target. The plan depends only on
    the rows and the config, not on the input partitioning.

    Documents are never split or truncated. Null and empty texts have size 0 and are never sampled.
    A null source is treated as a regular source. Duplicate rows and rows with null IDs each count as
    a document. Other columns are used only to distinguish rows. Empty input yields an empty plan.
    """
    size = zeroifnull(regexp_count("record.text", lit(WORD))).cast("bigint")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = as_records(docs).select(
        "key", struct("record.source").alias("origin"), size.alias("size")
    )
    doc_sizes = materialize(
        explode_copies(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
        )
    )
    sources = materialize(_compute_source_targets(doc_sizes, config))
    n_docs, n_words = sources.agg(
        zeroifnull(F.sum("n_docs")), zeroifnull(F.sum("target"))
    ).first()
    documents = skew_join(doc_sizes, (sources, "origin")).select(
        *DOCUMENT_KEY, "size", "source_no", "source_size", "target"
    )

    streams = materialize(_build_source_streams(documents, config, n_docs))
    n_shards = max(config.min_shards, math.ceil(n_words / config.shard_words))
    sharded = streams.join(
        _assign_blocks_to_shards(streams, n_shards, config.seed, n_docs),
        ["source_no", "block"],
    )
    sample_key = [*DOCUMENT_KEY, "epoch"]
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), *sample_key), *sample_key
    )
    slot = (row_number().over(shard_window) - 1).cast("bigint")
    return MixPlan(
        documents,
        sharded.select(
            *DOCUMENT_KEY, "size", "source_no", "block", "shard", slot.alias("slot")
        ),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply ``plan_mix`` and return ``shard, slot, record``, where ``record`` is the full input row as a struct."""
    draws = plan_mix(docs, config).draws
    return (
        as_records(docs)
        .dropDuplicates(["key"])
        .join(draws, "key")
        .select("shard", "slot", "record")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``origin, source_no, n_docs, source_size, target`` for each source.

    Targets are allocated by water-filling: a common level times the source's weight, limited by its cap.
    Assuming the first k sources to saturate are at their caps gives a candidate level for each k, and
    the true level is the maximum. The unpartitioned windows process only one row per source.
    """
    sources = doc_sizes.groupBy("origin").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("origin.source")))
    )
    sources = sources.withColumns(
        {
            "weight": _source_weight(config.weights),
            "cap": config.max_epochs * col("source_size"),
        }
    )

    saturation_order = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = config.budget * F.sum("source_size").over(
        full_window
    ) - zeroifnull(F.sum("cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    source_levels = sources.withColumn(
        "level",
        when(col("weight") > 0, remaining_words / remaining_weight).otherwise(0.0),
    )
    target = least(
        col("cap").cast("double"), col("weight") * F.max("level").over(full_window)
    )
    return source_levels.select(
        "origin", "source_no", "n_docs", "source_size", target.alias("target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("source_no") - 1) % len(weights)
        ]
    weight_exprs = [
        when(col("origin.source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*weight_exprs, lit(0.0))


def _build_source_streams(
    documents: DataFrame, config: MixConfig, n_docs: int
) -> DataFrame:
    """Return one row per sample with its ``epoch`` and ``block``. Documents are assigned by their midpoint offset."""
    size = col("size")
    ordered = shuffled_offsets(
        documents.filter(size > 0), "source_no", DOCUMENT_KEY, size, config.seed, n_docs
    )
    repeated = ordered.withColumn(
        "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
    )
    midpoint = col("epoch") * col("source_size") + col("offset") + size / 2
    block = floor(midpoint / config.block_words).alias("block")
    return repeated.filter(midpoint < col("target")).select(
        *DOCUMENT_KEY, "size", "source_no", "epoch", block
    )


def _assign_blocks_to_shards(
    streams: DataFrame, n_shards: int, seed: int, n_docs: int
) -> DataFrame:
    """Assign each block to a shard and return ``source_no, block, shard``."""
    blocks = streams.select("source_no", "block").distinct()
    shard_quotas = split_quotas(
        blocks.groupBy("source_no").agg(count("*").alias("quota")), n_shards, seed
    )
    shard_offsets = shard_quotas.select(
        "shard",
        "source_no",
        expr("explode(sequence(first, first + count - 1)) AS offset"),
    )
    permuted = shuffled_offsets(blocks, "source_no", ["block"], lit(1), seed, n_docs)
    return permuted.join(shard_offsets, ["source_no", "offset"]).drop("offset")
