"""Score documents with a subword lattice language model and a word-count baseline.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices,
and its marginal probability is the product of theirs. Each distinct word is therefore scored only once.
Scores for frequent words are broadcast, which also keeps hot keys out of the join used for
rare words.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from starcast.llm.settings import with_text_settings
from starcast.llm.subword_lattice import PieceModel
from starcast.llm.words import Batches, to_list_array, slice_batches
from starcast.session import task_count
from starcast.sources.storage import materialize, release, replace_materialized

# A word is frequent if its share of all tokens exceeds 1 / MAX_FREQUENT_WORDS, which bounds the number of such words.
MAX_FREQUENT_WORDS = 1 << 21
_FREQUENT_WORD_BYTES = 24

_WORD_COUNTS_SCHEMA = "word string, count bigint, seen bigint"
_SUM_COLUMNS = ("n_known", "base_score", "score")
_COUNTING_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 16


@with_text_settings
def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column | None = None,
    iterations: int = 1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score each row of ``docs (doc_id, text)`` with the language model and the baseline.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Rows where ``held_out`` is not true
    form the training set: the piece weights are fitted to all of them with ``iterations`` rounds of
    expectation maximization, keeping the vocabulary fixed. ``score`` is the text's log10 probability,
    marginalized over all segmentations. ``base_score`` is its log10 probability under add-one smoothed
    word counts, and ``n_known`` counts its tokens that occur among the ``train_tokens``.

    Null and empty texts contain only the end-of-text token. Texts and words are never truncated.
    Duplicate rows and rows with null IDs are each counted and scored. Other columns are ignored. Without
    training data, the model's weights are unchanged. Empty input yields empty output.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    counts = texts.drop("doc_id").mapInArrow(_count_words, _WORD_COUNTS_SCHEMA)
    words = materialize(
        counts.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("seen").alias("seen")
        )
    )
    totals = words.agg(
        F.sum("count"), count_if(col("count") > 0), F.sum("seen"), count("*")
    ).first()
    train_tokens, n_known_words, total_tokens, n_words = (
        total or 0 for total in totals
    )

    partitioned_words = words.repartition(
        task_count(docs.sparkSession, n_words, least=20_000, most=500_000), "word"
    )
    for _ in range(iterations):
        model = model.reweighted(
            _expected_counts(partitioned_words.filter("count > 0"), model)
        )
    # Scale the frequency threshold by word length to also bound the broadcast size in bytes.
    length_units = ceil((octet_length("word") + 1) / _FREQUENT_WORD_BYTES)
    scored = partitioned_words.mapInArrow(
        partial(_score_words, model=model), f"{_WORD_COUNTS_SCHEMA}, score double"
    ).select(
        "word",
        (col("seen") / length_units > total_tokens / max_frequent_words).alias("hot"),
        (col("count") > 0).cast("double").alias("n_known"),
        log10((col("count") + 1) / (train_tokens + n_known_words + 1)).alias(
            "base_score"
        ),
        "score",
    )
    words = replace_materialized(words, scored)

    frequent = docs.sparkSession.sparkContext.broadcast(
        words.filter("hot").drop("hot").toArrow().combine_chunks()
    )
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, n_tokens bigint, rare array<string>"
    partial_scores = texts.mapInArrow(
        partial(_sum_frequent_word_scores, frequent=frequent),
        ", ".join([schema, *(f"frequent_{name} double" for name in _SUM_COLUMNS)]),
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = partial_scores.select("row", explode("rare").alias("word")).join(
        words.filter("NOT hot"), "word"
    )
    rare_scores = materialize(
        rare_scores.groupBy("row").agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
    )
    release(words)

    total_scores = {
        name: col(f"frequent_{name}") + zeroifnull(name) for name in _SUM_COLUMNS
    }
    return (
        partial_scores.join(rare_scores, "row", "left")
        .withColumns(total_scores)
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            col("n_known").cast("bigint"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        )
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words plus an empty end-of-text token, produced by appending a trailing space."""
    texts = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, "", " "))
    )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, size=_COUNTING_BYTES):
        tokens = _tokenize(batch["text"])
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_words = len(encoded.dictionary)
        is_train = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.value_lengths()
        )
        train_counts = np.bincount(codes[is_train], minlength=n_words)
        total_counts = np.bincount(codes)
        yield pa.record_batch(
            {"word": encoded.dictionary, "count": train_counts, "seen": total_counts}
        )


def _expected_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        expected = np.zeros(len(model.log_probs))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            expected += model.expected_counts(batch["word"], batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "expected": expected[expected != 0]}
        )

    totals = (
        words.mapInArrow(aggregate_partition, "piece bigint, expected double")
        .groupBy("piece")
        .sum("expected")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(model.log_probs))


def _score_words(batches: Batches, model: PieceModel) -> Batches:
    for batch in slice_batches(batches, "word", _LATTICE_BYTES):
        yield batch.append_column(
            "score", pa.array(model.word_log_probs(batch["word"]) / math.log(10))
        )


def _sum_frequent_word_scores(batches: Batches, frequent: Broadcast) -> Batches:
    """Sum the scores of each text's frequent tokens and list its rare tokens."""
    lookup_table = frequent.value
    score_columns = {
        f"frequent_{name}": np.append(lookup_table[name].to_numpy(), 0.0)
        for name in _SUM_COLUMNS
    }
    for batch in slice_batches(batches, size=_COUNTING_BYTES):
        tokens = _tokenize(batch["text"])
        start_offsets = tokens.offsets.to_numpy()[:-1]
        indices = (
            pc.index_in(tokens.values, value_set=lookup_table["word"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        is_rare = indices < 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": tokens.value_lengths().cast(pa.int64()),
                "rare": to_list_array(
                    tokens.values.filter(is_rare),
                    np.add.reduceat(is_rare, start_offsets, dtype=np.int64),
                ),
                **{
                    name: np.add.reduceat(column[indices], start_offsets)
                    for name, column in score_columns.items()
                },
            }
        )
