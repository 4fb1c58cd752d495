"""Similarity join of two tiles of sets by simultaneous traversal of their signature trees.

A leaf holds one set's bitmap. An internal node holds the OR of its children's bitmaps and the range
of their set sizes. The intersection of two nodes' bitmaps is an upper bound on the overlap between
their descendant sets, so a node pair is pruned if even its smallest sets would need more overlap.

Each relevant token in the two tiles has a dedicated bit, so at the leaves the bound equals the
exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starcast.llm.words import run_offsets, run_ids

FANOUT = 4
LINK_SCHEMA = "a bigint, b bigint"
PAIR_SCHEMA = f"{LINK_SCHEMA}, overlap bigint"
_WORDS_PER_STEP = 1 << 20


def meets_jaccard_threshold(overlap, size_a, size_b, threshold: Fraction):
    """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts arrays or columns."""
    return (
        threshold.numerator + threshold.denominator
    ) * overlap >= threshold.numerator * (size_a + size_b)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a tree. The children of node ``i`` start at index ``FANOUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        child_offsets = np.arange(0, len(self.smallest), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def traverse(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left leaf, right leaf, overlap) for all pairs that meet the threshold.

    For a self-join (``left is right``), each pair of distinct leaves is yielded once.
    """
    levels = [(left, right)]
    while max(len(level.smallest) for level in levels[-1]) > 1:
        left_level, right_level = levels[-1]
        parent_level = left_level.parents()
        levels.append(
            (parent_level, parent_level if left is right else right_level.parents())
        )

    batch_size = max(1, _WORDS_PER_STEP // (FANOUT**2 * left.bitmaps.shape[1]))
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left_parents, right_parents = stack.pop()
        left_level, right_level = levels[height]
        i, j = (
            FANOUT * left_parents[:, None] + left_offsets,
            FANOUT * right_parents[:, None] + right_offsets,
        )
        is_valid = (i < len(left_level.smallest)) & (j < len(right_level.smallest))
        if left is right:
            is_valid &= i <= j if height else i < j
        i, j = i[is_valid], j[is_valid]

        n_common_bits = np.bitwise_count(
            left_level.bitmaps[i] & right_level.bitmaps[j]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            n_common_bits, np.minimum(left_level.largest[i], right_level.largest[j])
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap, left_level.smallest[i], right_level.smallest[j], threshold
        )
        i, j = i[is_candidate], j[is_candidate]
        if height:
            stack += [
                (
                    height - 1,
                    i[start : start + batch_size],
                    j[start : start + batch_size],
                )
                for start in range(0, len(i), batch_size)
            ]
        else:
            yield i, j, max_overlap[is_candidate]


def all_pairs(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the similar pairs in ``cell (node, size, tokens, on_right)`` as a ``PAIR_SCHEMA`` table.

    Left-side sets are joined with right-side sets. If ``on_right`` is null, the cell is self-joined.
    """
    nodes = cell["node"].to_numpy()
    a, b, overlap = np.hstack(
        [np.zeros((3, 0), np.int64), *_find_similar_rows(cell, threshold)]
    )
    return pa.table({"a": nodes[a], "b": nodes[b], "overlap": overlap})


def spanning_links(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return ``LINK_SCHEMA`` edges, at most one per set, with the same connected components as ``all_pairs``."""
    nodes = cell["node"].to_numpy()
    node_order = np.argsort(nodes)
    ranks = np.argsort(node_order)
    roots = np.arange(len(nodes))
    for a, b, _ in _find_similar_rows(cell, threshold):
        a, b = roots[ranks[a]], roots[ranks[b]]
        while (needs_union := a != b).any():
            a, b = a[needs_union], b[needs_union]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            a, b = roots[a], roots[b]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"a": nodes[node_order[non_roots]], "b": nodes[node_order[roots[non_roots]]]}
    )


def _find_similar_rows(
    cell: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    token_lists = cell["tokens"].combine_chunks()
    tokens = token_lists.flatten().to_numpy()
    counts = token_lists.value_lengths().to_numpy()
    sizes = cell["size"].to_numpy()
    bitmaps = _build_bitmaps(tokens, counts)
    # Sets with the same minimum token tend to be similar. Sorting them together keeps ancestor bitmaps sparse.
    left = right = np.lexsort(
        (sizes, np.minimum.reduceat(tokens, run_offsets(counts)[:-1]))
    )
    if not cell["on_right"].null_count:
        on_right = cell["on_right"].to_numpy()[left]
        left, right = left[~on_right], left[on_right]
    if len(left) and len(right):
        left_leaves = TreeLevel(bitmaps[left], sizes[left], sizes[left])
        right_leaves = (
            left_leaves
            if left is right
            else TreeLevel(bitmaps[right], sizes[right], sizes[right])
        )
        for i, j, overlap in traverse(left_leaves, right_leaves, threshold):
            yield left[i], right[j], overlap


def _build_bitmaps(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each token that occurs in at least two sets."""
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    token_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[token_mask]]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(counts) * width, np.uint64)
    np.add.at(
        bitmaps,
        run_ids(counts)[token_mask] * width + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(len(counts), width)
