"""Build the distinct shingle sets of a corpus that are candidates for a similarity join.

A set can reach Jaccard similarity ``t`` with another only if at most ``1 - t`` of its shingles are
*singletons*, meaning they occur in no other set. Most documents exceed this bound by so much that a
prefilter over one range of shingle hashes rules them out. Full shingle frequencies are computed
only for the rest. Both filters are exact: neither drops a set that has a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from starcast.llm.bloom import BloomFilter
from starcast.llm.rows import text_key
from starcast.llm.words import (
    Batches,
    Words,
    to_list_array,
    run_offsets,
    mix64,
    run_ids,
    slice_batches,
)
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize, release

# A 128-bit digest identifies each set, so identical sets are deduplicated across documents up front.
DIGEST_COLUMNS = ["digest", "digest_check"]
_DIGEST_SCHEMA = "digest bigint, digest_check bigint"
# The prefilter samples this multiple of the maximum allowed fraction of singleton shingles.
_PREFILTER_MARGIN = 1.5


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus, as three materialized tables.

    * ``members``: ``key, size`` and the ``DIGEST_COLUMNS`` of every document's set.
    * ``nodes``: the ``DIGEST_COLUMNS`` and a ``node`` ID for each set that passed the prefilter.
    * ``ranked``: ``node, size, tokens`` for sets that passed both filters. The tokens are the hashes
      of the shared shingles, in ascending order of frequency.
    """

    members: DataFrame
    nodes: DataFrame
    ranked: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, n: int, threshold: Fraction) -> ShingleSets:
        keyed_docs = docs.select(text_key(docs).alias("key"), "text")
        schema = f"key {keyed_docs.schema['key'].dataType.simpleString()}, size bigint, {_DIGEST_SCHEMA}"
        members = materialize(
            keyed_docs.mapInArrow(partial(_summarize_shingle_sets, n=n), schema)
        )
        nodes = materialize(
            _prefilter_candidates(keyed_docs, members, n, threshold).withColumn(
                "node", monotonically_increasing_id()
            )
        )

        build_sets = partial(
            _build_candidate_sets, n=n, wanted=BloomFilter.of(nodes.select("text_hash"))
        )
        sets = keyed_docs.mapInArrow(
            build_sets, f"{_DIGEST_SCHEMA}, tokens array<bigint>"
        ).dropDuplicates(DIGEST_COLUMNS)
        sets = materialize(sets.join(nodes, DIGEST_COLUMNS).select("node", "tokens"))
        node_tokens = sets.select("node", explode("tokens").alias("token"))
        shared_tokens = materialize(
            node_tokens.groupBy("token").count().filter("count > 1")
        )
        tokens_by_frequency = sort_array(collect_list(struct("count", "token")))[
            "token"
        ]
        ranked = (
            skew_join(node_tokens, (shared_tokens, "token"))
            .groupBy("node")
            .agg(tokens_by_frequency.alias("tokens"))
        )
        ranked = ranked.join(nodes.select("node", "size"), "node")
        ranked = materialize(
            ranked.filter(
                F.size("tokens") >= min_required_overlap(col("size"), threshold)
            )
        )
        release(sets, shared_tokens)
        return cls(members, nodes.select(*DIGEST_COLUMNS, "node"), ranked)


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to reach the threshold."""
    return call_function(
        "div",
        size * threshold.numerator + threshold.denominator - 1,
        lit(threshold.denominator),
    )


def compute_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct ``n``-word shingle hashes, and the count per text."""
    words = Words.of(texts)
    hashes = words.grams(n)
    is_start = words.words_left >= n
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < n)]
    ).tolist():
        starts = run_offsets(words.counts)[:-1][words.counts == length]
        hashes[starts], is_start[starts] = words.grams(length)[starts], True
    tokens = hashes[is_start]
    counts = words.count_per_text(is_start)
    for start, end in pairwise(run_offsets(counts).tolist()):
        tokens[start:end].sort()
    text_indices = run_ids(counts)
    is_first_occurrence = np.ones(len(tokens), bool)
    is_first_occurrence[1:] = (tokens[1:] != tokens[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return tokens[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(counts)
    )


def _prefilter_candidates(
    keyed_docs: DataFrame, members: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return the sets not ruled out by the sampled hash range, each with a representative text hash."""
    sample_shingles = partial(
        _shingles_in_range, n=n, share=_PREFILTER_MARGIN * float(1 - threshold)
    )
    sampled = keyed_docs.select("text").mapInArrow(
        sample_shingles, "digest bigint, tokens array<bigint>"
    )
    by_token = sampled.select("digest", explode("tokens").alias("token")).groupBy(
        "token"
    )
    singletons = by_token.agg(
        F.min("digest").alias("digest"), F.max("digest").alias("last")
    ).filter("digest = last")
    sets = (
        members.filter("size > 0")
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(F.min("key.text_hash").alias("text_hash"))
    )
    set_stats = sets.join(singletons.groupBy("digest").count(), "digest", "left")
    # Counting by half of the digest halves the shuffle. Sets that collide on that half bypass the filter.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    is_candidate = col("size") - zeroifnull("count") >= min_required_overlap(
        col("size"), threshold
    )
    return (
        set_stats.withColumn("passes", is_candidate | has_collision)
        .filter("passes")
        .drop("count", "passes")
    )


def _compute_digests(tokens: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(run_offsets(values.view(np.int64))[run_offsets(counts)])

    return dict(zip(DIGEST_COLUMNS, (sum_per_set(tokens), sum_per_set(mix64(tokens)))))


def _summarize_shingle_sets(batches: Batches, n: int) -> Batches:
    for batch in slice_batches(batches):
        tokens, counts = compute_shingles(batch["text"], n)
        yield pa.record_batch(
            {"key": batch["key"], "size": counts, **_compute_digests(tokens, counts)}
        )


def _shingles_in_range(batches: Batches, n: int, share: float) -> Batches:
    for batch in slice_batches(batches):
        tokens, counts = compute_shingles(batch["text"], n)
        in_range = tokens >> 32 < int(share * 2**32)
        sampled_tokens = to_list_array(
            tokens[in_range].view(np.int64),
            np.diff(run_offsets(in_range)[run_offsets(counts)]),
        )
        yield pa.record_batch(
            {
                "digest": _compute_digests(tokens, counts)["digest"],
                "tokens": sampled_tokens,
            }
        )


def _build_candidate_sets(batches: Batches, n: int, wanted: BloomFilter) -> Batches:
    candidate_batches = (
        batch.filter(wanted.might_contain(batch["key"].field("text_hash").to_numpy()))
        for batch in batches
    )
    for batch in slice_batches(candidate_batches):
        tokens, counts = compute_shingles(batch["text"], n)
        yield pa.record_batch(
            {
                **_compute_digests(tokens, counts),
                "tokens": to_list_array(tokens.view(np.int64), counts),
            }
        )
