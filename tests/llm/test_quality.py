"""Tests for text quality filtering. All texts, including the low-quality samples, are synthetic."""

from collections import Counter

from pyspark.sql.functions import col, length, lit

from starcast.llm.quality import clean_lines, text_statistics
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents_frame,
    random_text,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_rows

GOOD_LINES = [
    'The river rose overnight, and by morning the lower fields were gone. "We have seen worse," she said.',
    "",
    "Did the council's privacy policy matter to anyone here? "
    + "It did not, for the water was still rising. " * 4,
    "河水在夜里上涨了。",
]
BAD_LINES = {
    "boilerplate": "This site uses cookies.",
    "navigation": "Home | News | Sport | About us.",
    "no_punctuation": "latest offers",
    "excess_punctuation": "BUY!! NOW!! CHEAP$$$ deals.",
}


def brute_force_statistics(text):
    words = tokenize_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_failing_lines_are_removed_and_counted_by_rule(spark):
    text = "\n".join(
        line for pair in zip(GOOD_LINES, BAD_LINES.values()) for line in pair
    )
    (row,) = clean_lines(
        documents_frame(spark, [text]).withColumn("kept", lit("stale"))
    ).collect()
    assert row.clean_text == "\n".join(
        GOOD_LINES
    ) and row.removed_lines.asDict() == dict.fromkeys(BAD_LINES, 1)
    assert row.kept is True and row.text == text and row.lines == row["a.b"] == "kept"


def test_max_loss_threshold_is_inclusive(spark):
    docs_df = documents_frame(
        spark,
        ["Fine.\nmenu1", "Fine.\nmenu12", "menu", "", None, " \n ", "Fine.\n" * 50_000],
    )
    actual = sorted(
        collect_rows(
            clean_lines(docs_df, max_loss=0.5).select("doc_id", "lost_share", "kept")
        )
    )
    assert [row[1:] for row in actual] == [
        (0.5, True),
        (6 / 11, False),
        *[(1.0, False)] * 4,
        (0.0, True),
    ]


def test_supports_custom_rules(spark):
    cleaned_df = clean_lines(
        documents_frame(spark, ["a\nbbb\ncc"]), {"short": lambda line: length(line) < 2}
    )
    assert collect_rows(cleaned_df.select("clean_text", "removed_lines.short")) == [
        ("bbb\ncc", 1)
    ]


def test_statistics_match_brute_force(spark):
    texts = [random_text(seed, seed, vocabulary=2) for seed in range(40)]
    texts += [
        "a\n\na\n \n \na\r\nA\na",
        "<b>#1 & 50% * $2 | </b>",
        "a b c d e A b c d e",
        "z " * 6,
    ]
    rows = [
        (doc_id, text, "web") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    stats_df = documents_frame(spark, rows).select(
        "doc_id", *text_statistics(col("text")).values()
    )
    assert_same_rows(
        collect_rows(stats_df),
        [(doc_id, *brute_force_statistics(text)) for doc_id, text, _ in rows],
    )


def test_rejects_edge_case_documents_and_handles_empty_input(spark):
    assert clean_lines(documents_frame(spark, EDGE_CASE_DOCUMENTS)).filter(
        "NOT kept"
    ).count() == len(EDGE_CASE_DOCUMENTS)
    assert clean_lines(documents_frame(spark, [])).isEmpty()
