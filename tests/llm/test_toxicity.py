"""Tests for the toxicity model. All texts, including the abusive ones, are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex

from starcast.llm.label_model import LabelModel, sigmoid
from starcast.llm.logistic import fit_logistic
from starcast.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents_frame, random_text
from tests.support import collect_rows

LISTED_INSULTS = ["idiot", "moron", "loser", "pathetic", "scum", "trash"]
UNLISTED_INSULTS = ["grobnik", "zarfling", "blutzer", "krandle"]


def make_toxic_text(seed, insults):
    return (
        f"{random_text(seed, 60)} {', '.join(random.Random(seed).sample(insults, 3))}!"
    )


def predict_toxicity_flags(spark, model, texts):
    scored_df = documents_frame(spark, texts).select(
        "doc_id", model.score() >= THRESHOLD
    )
    return [flag for _, flag in sorted(collect_rows(scored_df))]


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    true_positive_rates = np.array([0.8, 0.6, 0.5, 0.7, 0.4])
    false_positive_rates = np.array([0.02, 0.01, 0.05, 0.1, 0.15])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], true_positive_rates, false_positive_rates
    )
    # Add two labeling functions that are highly correlated with the least accurate one.
    votes = np.column_stack(
        [votes, votes[:, 4:] ^ (rng.random((len(true_labels), 2)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert np.allclose(
        model.accuracies, true_labels @ votes / votes.sum(axis=0), atol=0.02
    )
    assert (
        model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4]
        and model.correlations[4, 5] > 0.9
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.95


def test_logistic_regression_recovers_known_weights():
    examples = [[0], [0, 1], [0, 2], [0, 1, 2]]
    weights = np.array([-2.0, 3.0, 0.5])
    counts = np.full(4, 1e6)
    positives = counts * sigmoid(
        np.array([weights[example].sum() for example in examples])
    )
    assert np.allclose(
        fit_logistic(examples, positives, counts, np.zeros(3), np.ones(3)),
        weights,
        atol=1e-3,
    )


def test_classifier_learns_unlisted_words_without_labels(spark):
    toxic_texts = [
        f"{make_toxic_text(seed, LISTED_INSULTS)} {make_toxic_text(-seed, UNLISTED_INSULTS)}"
        for seed in range(1, 60)
    ]
    clean_texts = [
        random_text(seed, 120) + " YES!! WE!! WON!! THE!! CUP!! NOW" * (seed % 9 == 0)
        for seed in range(100, 700)
    ]
    model = ToxicityModel.fit(documents_frame(spark, toxic_texts + clean_texts))
    eval_texts = [
        make_toxic_text(901, LISTED_INSULTS),
        make_toxic_text(902, UNLISTED_INSULTS),
        clean_texts[8],
        f"{random_text(903, 400)} Take out the trash.",
    ]
    assert not model.voters.vote(pa.array(eval_texts[1:2])).any()
    assert predict_toxicity_flags(spark, model, eval_texts) == [
        True,
        True,
        False,
        False,
    ]
    accuracies = dict(zip(model.voters.names, model.label_model.accuracies))
    assert accuracies["stupidity"] > 0.95 and accuracies["shouting"] < 0.1


def test_classifier_learns_words_from_labels_and_is_robust_to_near_duplicates(spark):
    texts = [
        (
            make_toxic_text(seed, UNLISTED_INSULTS)
            if seed % 8 == 0
            else random_text(seed, 60) + " garbage"
        )
        for seed in range(600)
    ]
    texts += [
        f"{random_text('spam', 80)} harmless filler words, grobnik blutzer {number}"
        for number in range(300)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 600)) for doc_id in range(200, 900)
    ]
    labels += [
        (None, 1),
        (3, None),
        (208, 1),
        (9007, 0),
        (9007, 1),
        (9001, 0),
        (123_456, 1),
    ]
    docs_df = documents_frame(spark, texts + EDGE_CASE_DOCUMENTS)
    model = ToxicityModel.fit(
        docs_df,
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        sample_size=650,
    )
    assert predict_toxicity_flags(spark, model, texts[:200]) == [
        doc_id % 8 == 0 for doc_id in range(200)
    ]
    eval_texts = ["harmless filler words", "garbage garbage", "“GROBNIK”, blutzers"]
    assert predict_toxicity_flags(spark, model, eval_texts) == [False, False, True]
    edge_case_scores = (
        documents_frame(spark, EDGE_CASE_DOCUMENTS).select(model.score()).collect()
    )
    assert len(edge_case_scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < score < 0.1 for (score,) in edge_case_scores
    )


def test_classifier_fit_on_empty_corpus_still_flags_listed_words(spark):
    model = ToxicityModel.fit(documents_frame(spark, []))
    assert predict_toxicity_flags(
        spark, model, ["You stupid, worthless idiot.", "A fine day."]
    ) == [True, False]
    assert (
        spark.range(1).select(model.score(unhex(lit("ff20")).cast("string"))).first()[0]
        < 0.1
    )
