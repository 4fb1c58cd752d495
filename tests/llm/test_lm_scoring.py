import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.llm.lm_scoring import score_documents
from starcast.llm.queries import PIECE_VOCABULARY
from starcast.llm.subword_lattice import END, PieceModel
from starcast.llm.tables import read_table, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents_frame,
    random_text,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_rows

SCORES = {
    b" ": -2,
    b"a": -1,
    b"b": -2,
    b" a": -2.5,
    b"ab": -1.5,
    b"aba": -3,
    b" baba": -4,
    "é".encode(): -3,
    b"w1": -9,
}
MODEL = PieceModel.from_scores(SCORES)


def find_trie_node(piece):
    node = 0
    for byte in piece:
        node = MODEL.steps.get_loc(256 * node + byte) + 1
    return node


def segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        data[:end]
        for end in range(1, len(data) + 1)
        if end == 1 or data[:end] in SCORES
    ]
    return [
        [find_trie_node(prefix), *rest]
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abéz", max_size=7), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    probabilities = []
    expected = np.zeros(len(MODEL.log_probs))
    for word in words:
        paths = [[0]] if word == END else segmentations(f" {word}".encode())
        weights = np.array([np.exp(MODEL.log_probs[path].sum()) for path in paths])
        probabilities.append(weights.sum())
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(expected, path, 2 * posterior)
    assert np.allclose(MODEL.word_log_probs(pa.array(words)), np.log(probabilities))
    assert np.allclose(
        MODEL.expected_counts(pa.array(words), np.full(len(words), 2)), expected
    )


@pytest.mark.parametrize("max_frequent_words", [1, 3_000, 1 << 21])
def test_scores_match_brute_force_regardless_of_broadcast_size(
    spark, max_frequent_words
):
    rows = [
        (doc_id, random_text(doc_id, doc_id, 30), "web") for doc_id in range(40)
    ] + EDGE_CASE_DOCUMENTS
    tokenized_docs = [[*tokenize_words(text), END] for _, text, _ in rows]
    is_held_out = [doc_id is not None and doc_id % 4 == 0 for doc_id, _, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, is_held_out)
        if not held_out
        for token in tokens
    )
    fitted_model = MODEL.reweighted(
        MODEL.expected_counts(pa.array(list(counts)), np.array(list(counts.values())))
    )
    n_tokens = counts.total()
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                n_tokens,
            ),
            sum(
                math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
                for token in tokens
            ),
            float(fitted_model.word_log_probs(pa.array(tokens)).sum() / math.log(10)),
        )
        for (doc_id, _, _), held_out, tokens in zip(rows, is_held_out, tokenized_docs)
    ]
    scored_df = score_documents(
        documents_frame(spark, rows),
        MODEL,
        col("doc_id") % 4 == 0,
        1,
        max_frequent_words,
    )
    assert_same_rows(collect_rows(scored_df), expected)


def test_training_improves_held_out_likelihood(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    held_out = col("doc_id") % 4 == 0
    model = PieceModel.from_sentencepiece(tokenizer_file(PIECE_VOCABULARY))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    word_log_prob, scrambled_log_prob = model.word_log_probs(
        pa.array(["understanding", "gdnntuirnesda"])
    )
    assert word_log_prob > scrambled_log_prob
    score_before, score_after = (
        score_documents(docs_df, model, held_out, iterations)
        .filter("held_out")
        .agg(F.sum("score"))
        .first()[0]
        for iterations in (0, 1)
    )
    assert score_before < 1.2 * score_after < 0


def test_empty_training_set_leaves_weights_unchanged(spark):
    (row,) = score_documents(documents_frame(spark, [None]), MODEL, lit(True)).collect()
    assert row[2:] == (1, 0, 0, 0.0, pytest.approx(MODEL.log_probs[0] / math.log(10)))
    assert score_documents(documents_frame(spark, []), MODEL).isEmpty()
