"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

All operations are row-local, so the corpus is read once and never shuffled.
"""

import re
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starcast.llm.words import WORD, Words, iter_slices

MAX_REMOVED_FRACTION = 0.4
REPEAT_WINDOW = 5

SYMBOL = r"[#*$%&|<>]"
# Sentence-ending punctuation in Latin, Arabic, Indic and East Asian scripts.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_PUNCTUATION_RUN = r"[!?#*$%&~^=+@]{2,}"
_MENU_SEPARATOR = r"[|›•·]| [>/] "
# Phrases found in consent banners, legal footers, account prompts and placeholders.
BOILERPLATE_PHRASES = (
    "uses cookies",
    "use cookies",
    "accept cookies",
    "accept all cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "all rights reserved",
    "enable javascript",
    "javascript is disabled",
    "your browser",
    "subscribe to our",
    "sign up for",
    "log in to",
    "click here",
    "read more",
    "share this",
    "follow us on",
    "skip to content",
    "back to top",
    "lorem ipsum",
)
# Longer lines are treated as paragraphs that only mention a boilerplate phrase.
_NOTICE_CHARS = 200


def lacks_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation."""
    return ~line.rlike(_SENTENCE_END)


def abuses_punctuation(line: Column) -> Column:
    """Check whether punctuation runs such as ``!!`` or ``$$$`` occur at least twice and at least once per 40 characters."""
    return regexp_count(line, lit(_PUNCTUATION_RUN)) >= greatest(
        lit(2), length(line) / 40
    )


def is_navigation(line: Column) -> Column:
    """Check whether menu separators split the line into three or more entries averaging under 30 characters."""
    return regexp_count(line, lit(_MENU_SEPARATOR)) >= greatest(
        lit(2), length(line) / 30
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains one of ``BOILERPLATE_PHRASES``."""
    phrases = "|".join(map(re.escape, BOILERPLATE_PHRASES))
    return (length(line) <= _NOTICE_CHARS) & line.rlike(rf"(?i)\b(?:{phrases})\b")


LINE_RULES = {
    "boilerplate": is_boilerplate,
    "navigation": is_navigation,
    "no_punctuation": lacks_punctuation,
    "excess_punctuation": abuses_punctuation,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_loss: float = MAX_REMOVED_FRACTION,
) -> DataFrame:
    """Filter the lines of ``text`` and add ``clean_text, removed_lines, lost_share, kept`` to ``docs``.

    ``clean_text`` omits lines that violate a rule, and ``removed_lines`` counts them by the first rule
    violated. ``lost_share`` is the fraction of characters removed, counting only non-blank lines.
    A document is ``kept`` if that fraction is at most ``max_loss``.

    Blank lines are exempt from the rules and preserved. Null and blank texts have a ``lost_share`` of 1
    and are not kept; null is cleaned to an empty string. Texts are never truncated, and duplicate rows
    are cleaned independently. Other columns are preserved unless they share a name with one of the four
    output columns. Empty input yields empty output.
    """

    def evaluate_line(line: Column) -> Column:
        violation = coalesce(
            *[when(predicate(line), name) for name, predicate in rules.items()]
        )
        has_word = line.rlike(WORD)
        n_chars = when(has_word, length(line)).otherwise(0)
        return struct(
            line.alias("text"),
            n_chars.alias("chars"),
            when(has_word, violation).alias("fault"),
        )

    def filter_by_violation(name: str | None) -> Column:
        return F.filter("lines", lambda line: line["fault"].eqNullSafe(name))

    def count_chars(lines: Column) -> Column:
        return aggregate(lines, lit(0), lambda total, line: total + line["chars"])

    evaluated = docs.select(
        struct("*").alias("record"),
        transform(_lines(col("text")), evaluate_line).alias("lines"),
    )
    total_chars = count_chars(col("lines"))
    removed_fraction = coalesce(
        try_divide(total_chars - count_chars(filter_by_violation(None)), total_chars),
        lit(1.0),
    )
    cleaned = (
        col("record")
        .withField("clean_text", array_join(filter_by_violation(None)["text"], "\n"))
        .withField(
            "removed_lines",
            struct(*[size(filter_by_violation(name)).alias(name) for name in rules]),
        )
        .withField("lost_share", removed_fraction)
        .withField("kept", (total_chars > 0) & (removed_fraction <= max_loss))
    )
    return evaluated.select(cleaned.alias("record")).select("record.*")


def text_statistics(text: Column) -> dict[str, Column]:
    """Return document-level statistics as named columns. All are 0 for null text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by repeated n-grams of length
    ``REPEAT_WINDOW``, including the first occurrence. Comparisons are case-sensitive.
    """
    word_stats = arrow_udf(
        _word_counts, "n_words bigint, word_chars bigint, n_repeat_words bigint"
    )(text)
    non_blank_lines = F.filter(_lines(text), lambda line: line.rlike(WORD))
    return {
        "n_words": word_stats["n_words"],
        "word_chars": word_stats["word_chars"],
        "n_symbols": zeroifnull(regexp_count(text, lit(SYMBOL))).cast("bigint"),
        "n_dup_lines": (
            size(non_blank_lines) - size(array_distinct(non_blank_lines))
        ).cast("bigint"),
        "n_repeat_words": word_stats["n_repeat_words"],
    }


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _word_counts(texts: pa.Array) -> pa.Array:
    counts = np.zeros((3, len(texts)), np.int64)
    for rows in iter_slices(texts):
        words = Words.of(texts[rows], lower=False)
        # Whitespace is ASCII, so every UTF-8 continuation byte belongs to a word.
        continuation_bytes = (
            pc.subtract(pc.binary_length(texts[rows]), pc.utf8_length(texts[rows]))
            .fill_null(0)
            .to_numpy()
        )
        word_bytes = np.bincount(words.owners, words.lengths, len(words.counts))
        counts[:, rows] = (
            words.counts,
            word_bytes - continuation_bytes,
            words.count_per_text(_in_repeated_window(words)),
        )
    return pa.StructArray.from_arrays(
        list(counts), ["n_words", "word_chars", "n_repeat_words"]
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.words_left >= REPEAT_WINDOW)
    ngram_hashes = (words.grams(REPEAT_WINDOW) + words.owners.astype(np.uint64))[starts]
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
