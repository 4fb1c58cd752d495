"""A toxicity classifier trained with weak supervision.

1. Lexicons and patterns vote on every document. If labels are available, terms that discriminate
   toxic from clean documents form additional voters, covering languages that the lexicons lack.
2. A generative label model is fitted to the votes of the whole corpus.
3. Its posterior labels on a bounded sample are used to select terms and train a linear classifier.

The corpus is scanned but never shuffled. A score depends only on the document's text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.llm.label_model import LabelModel, sigmoid
from starcast.llm.logistic import fit_logistic
from starcast.llm.settings import with_text_settings
from starcast.llm.toxic_voters import (
    LEXICONS,
    PATTERNS,
    Voters,
    find_terms,
    tokenize_words,
    extract_terms,
    word_terms,
)
from starcast.llm.words import (
    Batches,
    Words,
    to_list_array,
    mix64,
    slice_batches,
    iter_slices,
)
from starcast.operators.ordering import top_per_group
from starcast.sources.storage import materialize, release

THRESHOLD = 0.7
SAMPLE_SIZE = 20_000
MAX_TERMS = 4_000
# A term is discriminative if at least this fraction of its occurrences is toxic, at a significance level of e**-14.
MIN_PRECISION = 0.75
MIN_SURPRISE = 14.0
# Lexicon words start with this toxic pseudocount, so they are selected unless the data contradicts it.
_LEXICON_PSEUDOCOUNT = 8.0
_FAMILY_HASHES = 3

# Besides one feature per term, there is a pooled indicator for each hit count and hit density threshold.
# These are their prior weights. The zero-hit feature is active for every text and acts as the intercept.
_HIT_WEIGHTS = {0: -4.0, 1: 0.0, 2: 3.0, 3: 1.0, 5: 0.0}
_SHARE_WEIGHTS = {0.002: 1.0, 0.005: 1.0, 0.01: 1.0}
_POOLED_PENALTY, _TERM_PENALTY = 0.3, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's ``terms`` and ``weights``, with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    terms: pd.Index
    weights: np.ndarray

    @classmethod
    @with_text_settings
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        sample_size: int = SAMPLE_SIZE,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> ToxicityModel:
        """Fit the model on ``docs (doc_id, text)`` and optional ``labels (doc_id, toxic)``.

        The label model uses every document and label. Terms and weights are fitted on at most ``sample_size``
        labeled IDs and as many unlabeled ones, with one document per ID and near-duplicates removed.

        Label rows containing nulls are ignored, and multiple labels for an ID are averaged. Null texts
        are treated as empty, and long texts are never truncated. Other columns are ignored. Without
        documents or labels, the model still flags texts in which lexicon words are frequent.
        """
        texts = docs.select("doc_id", "text")
        labels = (
            texts.limit(0).withColumn("toxic", lit(0)) if labels is None else labels
        )
        doc_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
        )
        materialized_sample, sample = _sample_and_deduplicate(
            texts, doc_labels, sample_size
        )

        lexicon_terms = word_terms(" ".join(lexicons.values()))
        voters = Voters(
            lexicons,
            patterns,
            _select_discriminative_terms(sample.dropna(subset="toxic"), lexicon_terms),
        )
        label_model = _fit_label_model(texts, doc_labels, voters)

        posterior = _apply_text_udf(
            lambda texts: label_model.posterior(voters.vote(texts)), "double"
        )
        train_df = materialize(
            sample.select("text", coalesce("toxic", posterior).alias("toxic"))
        )
        terms = _select_discriminative_terms(train_df, lexicon_terms)
        weights = _fit_weights(train_df, terms)
        release(doc_labels, materialized_sample, train_df)
        return cls(voters, label_model, terms, weights)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as texts with no matching terms."""
        terms, weights = self.terms, self.weights

        def score_batch(texts: pa.Array) -> np.ndarray:
            features = _extract_features(texts, terms)
            return sigmoid(
                np.add.reduceat(
                    weights[features.values.to_numpy()],
                    features.offsets.to_numpy()[:-1],
                )
            )

        return _apply_text_udf(score_batch, "double", text)


def _apply_text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[row_slice])) for row_slice in iter_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)(make_valid_utf8(text))


def _sample_and_deduplicate(
    texts: DataFrame, doc_labels: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return a materialized sample, and its ``text, toxic`` rows with near-duplicates removed."""

    def sample_ids(ids: DataFrame) -> DataFrame:
        return ids.orderBy(xxhash64("doc_id"), "doc_id").limit(size)

    unlabeled_ids = (
        texts.select("doc_id").distinct().join(doc_labels, "doc_id", "left_anti")
    )
    sampled_ids = sample_ids(doc_labels).unionByName(
        sample_ids(unlabeled_ids), allowMissingColumns=True
    )
    sampled_docs = texts.join(broadcast(sampled_ids), "doc_id").withColumn(
        "rank", xxhash64("doc_id", "text")
    )
    unique_docs = top_per_group(sampled_docs, ["doc_id"], ["rank"], 1, "place")
    sample = materialize(
        unique_docs.withColumn(
            "families", _apply_text_udf(_min_hashes, "array<bigint>")
        )
    )

    # Deduplicate texts that share a MinHash, or every word of a heavily duplicated toxic text would look abusive.
    min_hashes = sample.select(
        "toxic", "rank", posexplode("families").alias("hash_no", "family")
    )
    representative_rank = F.min(struct(col("toxic").isNull(), "rank"))["rank"].alias(
        "rank"
    )
    representative_counts = (
        min_hashes.groupBy("hash_no", "family")
        .agg(representative_rank)
        .groupBy("rank")
        .count()
    )
    canonical_ranks = materialize(
        representative_counts.where(col("count") == _FAMILY_HASHES).select("rank")
    )
    return sample, sample.join(broadcast(canonical_ranks), "rank").select(
        make_valid_utf8("text").alias("text"), "toxic"
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    is_start = words.words_left >= 3
    text_indices = words.owners[is_start]
    trigrams = words.grams(3)[is_start]
    # Texts too short for a trigram fall back to a hash of all their words.
    text_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(text_hashes, words.owners, words.hashes)
    signatures = np.tile(
        np.where(words.counts < 3, text_hashes, np.iinfo(np.uint64).max),
        (_FAMILY_HASHES, 1),
    )
    for hash_index, row in enumerate(signatures):
        np.minimum.at(row, text_indices, mix64(trigrams + np.uint64(hash_index)))
    return to_list_array(
        signatures.T.ravel().view(np.int64), np.full(len(texts), _FAMILY_HASHES)
    )


def _select_discriminative_terms(
    examples: DataFrame, lexicon_terms: np.ndarray
) -> pd.Index:
    """Select the terms that predict toxicity in ``examples (text, toxic)``, in ascending order of significance."""
    toxic_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    base_rate = min(max(toxic_rate, 0.01), 0.5)
    pseudocount = max(_LEXICON_PSEUDOCOUNT, float(1 - MIN_SURPRISE / np.log(base_rate)))
    prior_counts = pa.table(
        {
            "term": lexicon_terms,
            "toxic": np.full(len(lexicon_terms), pseudocount),
            "uses": np.full(len(lexicon_terms), pseudocount),
        }
    )
    term_counts = examples.mapInArrow(
        _count_term_occurrences, "term bigint, toxic double, uses double"
    )
    term_counts = term_counts.union(
        examples.sparkSession.createDataFrame(prior_counts).coalesce(1)
    )
    term_stats = term_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), (F.sum("toxic") / F.sum("uses")).alias("share")
    )

    precision = col("share")
    divergence = precision * log(precision / base_rate) + zeroifnull(
        (1 - precision) * log((1 - precision) / (1 - base_rate))
    )
    scored_terms = term_stats.where(precision >= MIN_PRECISION).withColumn(
        "surprise", F.round(col("uses") * divergence, 6)
    )
    top_terms = (
        scored_terms.where(col("surprise") >= MIN_SURPRISE)
        .orderBy(desc("surprise"), "term")
        .limit(MAX_TERMS)
    )
    return pd.Index([row.term for row in reversed(top_terms.collect())], dtype=np.int64)


def _count_term_occurrences(batches: Batches) -> Batches:
    """Yield each term's occurrence count and label sum per slice. A word counts at most once per text."""
    for batch in slice_batches(batches):
        words = tokenize_words(batch["text"])
        text_indices = words.owners
        word_indices = np.flatnonzero(
            ~pd.Index(words.hashes + text_indices.astype(np.uint64)).duplicated()
        )
        positions, terms = map(np.concatenate, zip(*extract_terms(words, word_indices)))
        codes, unique_terms = pd.factorize(terms)
        label_sums = np.bincount(
            codes, batch["toxic"].to_numpy()[text_indices[word_indices[positions]]]
        ).astype(float)
        yield pa.record_batch(
            {
                "term": unique_terms,
                "toxic": label_sums,
                "uses": np.bincount(codes).astype(float),
            }
        )


def _fit_label_model(
    texts: DataFrame, doc_labels: DataFrame, voters: Voters
) -> LabelModel:
    """Fit the label model, collecting only the distinct vote patterns, each encoded as a bitmask."""
    bits = np.arange(len(voters.names))
    if len(bits) > 63:
        raise ValueError(f"at most 63 voters fit into a pattern, not {len(bits)}")
    doc_votes = texts.select(
        "doc_id",
        _apply_text_udf(lambda texts: voters.vote(texts) @ (1 << bits), "bigint").alias(
            "votes"
        ),
    )
    labeled_votes = (
        doc_votes.groupBy("doc_id", "votes").count().join(doc_labels, "doc_id", "left")
    )
    patterns = (
        labeled_votes.groupBy("votes", F.round("toxic").alias("label"))
        .sum("count")
        .toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in patterns.columns)
    return LabelModel.fit(votes[:, None] >> bits & 1, counts, labels)


def _extract_features(texts: pa.Array, terms: pd.Index) -> pa.ListArray:
    """Return each text's active feature indices in ascending order: pooled features, then term features."""
    words = tokenize_words(texts)
    term_indices = find_terms(words, terms)
    text_indices = words.owners[term_indices >= 0]
    term_indices = term_indices[term_indices >= 0]
    n_hits = np.bincount(text_indices, minlength=len(texts))[:, None]
    pooled = np.hstack(
        [
            n_hits >= list(_HIT_WEIGHTS),
            n_hits > words.counts[:, None] * list(_SHARE_WEIGHTS),
        ]
    )
    n_features = pooled.shape[1] + len(terms)
    rows, columns = pooled.nonzero()
    flat_indices = np.unique(
        np.concatenate(
            [
                rows * n_features + columns,
                text_indices * n_features + pooled.shape[1] + term_indices,
            ]
        )
    )
    return to_list_array(
        flat_indices % n_features,
        np.bincount(flat_indices // n_features, minlength=len(texts)),
    )


def _fit_weights(examples: DataFrame, terms: pd.Index) -> np.ndarray:
    features_df = examples.withColumn(
        "features",
        _apply_text_udf(lambda texts: _extract_features(texts, terms), "array<bigint>"),
    )
    rows = sorted(
        features_df.groupBy("features")
        .agg(F.round(F.sum("toxic"), 9), count("*"))
        .collect()
    )
    pooled_priors = [*_HIT_WEIGHTS.values(), *_SHARE_WEIGHTS.values()]
    return fit_logistic(
        [row[0] for row in rows],
        positives=np.array([row[1] for row in rows]),
        counts=np.array([row[2] for row in rows]),
        prior=np.concatenate([pooled_priors, np.zeros(len(terms))]),
        penalty=np.repeat(
            [_POOLED_PENALTY, _TERM_PENALTY], [len(pooled_priors), len(terms)]
        ),
    )
