import random
from itertools import groupby

import pyarrow as pa
import pytest

from starcast.llm.decontamination import drop_contaminated, find_overlaps, winnow
from starcast.llm.words import ALPHANUMERIC_WORD, Words
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents_frame,
    random_text,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import collect_rows


def benchmark_frame(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string").coalesce(2)
    )


def brute_force_overlap(text, items, window):
    words = tokenize_words(text, ALPHANUMERIC_WORD)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, ALPHANUMERIC_WORD)
        length = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) - length + 1) if item_words else ():
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    return (
        len(words),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("window", "gram", "vocabulary"), [(10, 5, 5_000), (10, 5, 2), (6, 2, 3)]
)
def test_overlaps_match_brute_force(spark, request, window, gram, vocabulary):
    if vocabulary == 3:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    items = [
        (length, random_text(f"item{length}", length, vocabulary))
        for length in (4, 5, 6, 9, 10, 11, 25, 40)
    ]
    items += [
        items[-1],
        (41, items[-1][1]),
        (None, "no id"),
        (50, None),
        (51, "?!"),
        (52, "ONE"),
        (53, "same " * 12),
    ]
    texts = ["Same, same; SAME " * 4, "same " * 9]
    for seed in range(150):
        words = rng.choice(items[:8])[1].split()
        start = rng.randrange(max(1, len(words) - 8))
        passage = (
            rng.choice([" ", "-", ",\n"])
            .join(words[start : start + rng.randint(7, 14)])
            .upper()
        )
        texts.append(
            f"{random_text(seed, seed % 7, vocabulary)} {passage} {random_text(-seed, seed % 5, vocabulary)}"
        )
    rows = [
        (doc_id, text, "web") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS

    overlaps = find_overlaps(
        documents_frame(spark, rows), benchmark_frame(spark, items), window, gram
    ).collect()
    actual = [
        (row.doc_id, row.n_words, [tuple(span) for span in row.spans], row.item_ids)
        for row in overlaps
    ]
    expected = [
        (doc_id, *brute_force_overlap(text, items, window)) for doc_id, text, _ in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_winnowing_keeps_about_two_in_seven_fingerprints():
    selected, _ = winnow(
        Words.of(pa.array([random_text(0, 20_000)])), window=10, gram=5
    )
    assert len(selected) / 20_000 == pytest.approx(2 / 7, abs=0.01)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents_frame(
        spark,
        [
            (1, random_text(0, 30), "a"),
            (1, random_text(1, 30), "b"),
            (None, random_text(0, 12), "c"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark_frame(spark, [(7, random_text(0, 10))])
    )
    assert clean_df.columns == docs_df.columns and collect_rows(
        clean_df.select("source")
    ) == [("b",)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents_frame(spark, ["some text"]), benchmark_frame(spark, [])
        ).count()
        == 1
    )
    assert find_overlaps(
        documents_frame(spark, []), benchmark_frame(spark, [(1, "an item")])
    ).isEmpty()
