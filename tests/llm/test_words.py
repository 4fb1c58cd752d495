import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.bloom import BloomFilter
from starcast.llm.rows import explode_copies
from starcast.llm.words import ALPHANUMERIC_WORD, WORD, Words, iter_slices
from tests.llm.samples import tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aAbB1 \t\n\x00\x1c-éÉ😀", max_size=40), max_size=6
)


@pytest.mark.parametrize("pattern", [WORD, ALPHANUMERIC_WORD])
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(pattern, texts):
    words = Words.of(pa.array(texts, pa.string()), pattern)
    expected = [tokenize_words(text, pattern) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    assert (
        len(set(all_tokens))
        == len(set(words.hashes))
        == len(set(zip(all_tokens, words.hashes)))
    )


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    variants = ["x" * position + "y" + "x" * (39 - position) for position in range(40)]
    variants += [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "b" * 8 + "a" * 8 + "c" * 8,
    ]
    assert len(set(Words.of(pa.array(variants)).hashes)) == len(variants)


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_slices_cover_every_text_once(texts):
    assert [
        text
        for row_slice in iter_slices(pa.array(texts, pa.string()), 20)
        for text in texts[row_slice]
    ] == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5_000).selectExpr("xxhash64(id)")
    bloom = BloomFilter.of(keys_df)
    assert bloom.might_contain(keys_df.toArrow()[0].to_numpy()).all()
    assert (
        bloom.might_contain(
            np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
        ).mean()
        < 0.01
    )


def test_explode_copies_assigns_contiguous_indices_for_large_counts(spark):
    exploded_df = explode_copies(spark.range(1).selectExpr("150000L AS copies"))
    assert exploded_df.selectExpr(
        "count(*)", "count(DISTINCT copy)", "max(copy)"
    ).first() == (150_000, 150_000, 149_999)
