import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jaccard_join
from starcast.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from starcast.llm.signature_tree import all_pairs
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents_frame,
    random_text,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_rows


def shingle_set(text, n):
    words = tokenize_words(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = [(i, j) for i, j in combinations(range(len(sets)), 2) if sets[i] & sets[j]]
    similarities = {
        (i, j): Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j]))
        for i, j in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_clusters(rows, n, threshold):
    sets = [shingle_set(text, n) for _, text, _ in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in brute_force_similar_pairs(sets, threshold):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, len(group))
        for row, shingles, min_id, group in zip(rows, sets, min_ids, groups)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Variants above and below the similarity threshold, a transitive chain, exact duplicates, and texts sharing lines."""
    rng = random.Random(0)
    lines = [random_text(f"line{i}", 12) for i in range(5)]
    texts = [
        apply_random_edits(random_text(seed, 20 + 30 * seed), rng, rng.randrange(5))
        for seed in range(6)
        for _ in range(25)
    ]
    chain_words = random_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 60, 3)]
    texts += [
        "\n".join(rng.sample(lines, rng.randint(1, 3)))
        + " "
        + random_text(n + 50, n % 4)
        for n in range(80)
    ]
    texts += [texts[30].upper()] * 20
    rng.shuffle(texts)
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("n", "percent", "tile_tokens"), [(4, 85, 1 << 19), (5, 80, 2_000), (1, 50, 4_000)]
)
def test_groups_match_brute_force(spark, corpus, n, percent, tile_tokens):
    rows = corpus + EDGE_CASE_DOCUMENTS
    groups_df = near_duplicate_groups(
        documents_frame(spark, rows), n, percent / 100, tile_tokens
    )
    actual = collect_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "component_size")
    )
    assert_same_rows(actual, brute_force_clusters(rows, n, Fraction(percent, 100)))


def test_pairs_between_equivalence_classes_match_brute_force(
    spark, corpus, as_if_large
):
    pairs_df, membership_df = similar_pairs(
        documents_frame(spark, corpus), tile_tokens=3_000
    )
    sets = [shingle_set(text, 5) for _, text, _ in corpus]
    class_ids = [sets.index(shingles) for shingles in sets]
    similarities = brute_force_similar_pairs(sets, Fraction(4, 5))
    expected = [
        (i, j, float(similarity))
        for (i, j), similarity in similarities.items()
        if (class_ids[i], class_ids[j]) == (i, j)
    ]
    assert_same_rows(collect_rows(pairs_df), expected)
    assert sorted(collect_rows(membership_df)) == list(enumerate(class_ids))


def test_threshold_is_inclusive_and_one_document_is_kept_per_group(spark):
    texts = [
        "a b c d",
        "a b c d e",
        "p q r",
        "p q r s",
        "",
        None,
        (6, "twice", "web"),
        (6, "twice", "web"),
    ]
    docs_df = documents_frame(spark, [*texts, (None, "A B C D", "web")])
    deduplicated_df = drop_near_duplicates(docs_df, n=1, similarity=0.8)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [0, 2, 3, 4, 5, 6]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    route_counts = []
    original_join_cells = jaccard_join._join_cells

    def spy_join_cells(routes_df, *args):
        route_counts.append(routes_df.count())
        return original_join_cells(routes_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_cells", spy_join_cells)
    docs_df = documents_frame(
        spark, [f"{random_text(0, 100)} visitor{i}" for i in range(1_500)]
    )
    groups_df = near_duplicate_groups(docs_df, tile_tokens=10_000)
    assert collect_rows(
        groups_df.select("component_id", "component_size").distinct()
    ) == [(0, 1_500)]
    assert sum(route_counts) < 2 * 1_500


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_frame(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.booleans(),
    st.integers(1, 10),
)
def test_traversal_does_not_prune_similar_pairs(sets, two_sided, tenths):
    on_right = [index % 3 == 0 if two_sided else None for index in range(len(sets))]
    columns = {
        "node": range(len(sets)),
        "size": list(map(len, sets)),
        "tokens": list(map(list, sets)),
    }
    result = all_pairs(
        pa.table({**columns, "on_right": pa.array(on_right, pa.bool_())}),
        Fraction(tenths, 10),
    )
    pairs = np.sort([result["a"].to_numpy(), result["b"].to_numpy()], axis=0).T.tolist()
    similarities = brute_force_similar_pairs(sets, Fraction(tenths, 10))
    assert sorted(pairs) == [
        [i, j] for i, j in similarities if not two_sided or on_right[i] != on_right[j]
    ]
