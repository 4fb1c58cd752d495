"""Word probabilities under a unigram subword model, marginalized over all segmentations.

A word is encoded as a space followed by its UTF-8 bytes. Its lattice has an edge for each occurrence
of a piece, and the forward algorithm sums all paths in log space (Kudo, ACL 2018). Every byte is a
piece, so every word has a path. The computation is vectorized across words, one position at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from starcast.llm.words import run_offsets, run_ids, run_positions

# The empty word is the end-of-text marker.
END = ""
# Total pseudocount, in pieces, given to the prior weights when fitting to a corpus.
PRIOR_STRENGTH = 1_000
_ZIPF_SHIFT = 10


@dataclass(frozen=True)
class PieceModel:
    """A trie of subword pieces. ``steps[i]`` is the transition to node ``i + 1``, encoded as ``256 * parent + byte``.

    ``log_probs`` has one entry per node, ``-inf`` where no piece ends. The root entry represents ``END``.
    """

    steps: pd.Index
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a normalized model from natural log weights. ``END`` and missing bytes get the minimum weight.

        Pieces with a non-leading space cannot occur in a word and are skipped.
        """
        default_scores = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(256))], min(scores.values())
        )
        nodes, weights = {}, {}
        for piece, score in {**default_scores, **scores}.items():
            if b" " not in piece[1:]:
                node = 0
                for byte in piece:
                    node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
                weights[node] = score
        log_probs = np.full(len(nodes) + 1, -np.inf)
        log_probs[list(weights)] = list(weights.values())
        return cls(pd.Index(list(nodes)), log_probs - np.logaddexp.reduce(log_probs))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load a SentencePiece model file. BPE scores are ranks, so they are converted to weights by Zipf's law."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_SHIFT
            )
        pieces = (
            piece.replace("▁", " ").encode() for piece in processor.id_to_piece(ids)
        )
        return cls.from_scores(dict(zip(pieces, scores.tolist())))

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        lattice = _Lattice(self, words)
        return np.where(
            lattice.lengths == 1,
            self.log_probs[0],
            lattice.forward()[lattice.word_lasts],
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each node's piece over all segmentations, weighted by word ``counts``."""
        lattice = _Lattice(self, words)
        forward = lattice.forward()
        is_end = lattice.lengths == 1
        word_indices = run_ids(lattice.lengths)[lattice.firsts]
        edge_log_probs = (
            forward[lattice.before]
            + lattice.weights
            + lattice.backward()[lattice.after]
        )
        posteriors = np.exp(edge_log_probs - forward[lattice.word_lasts][word_indices])
        expected = np.bincount(
            lattice.pieces,
            posteriors * np.where(is_end, 0, counts)[word_indices],
            len(self.log_probs),
        )
        expected[0] = counts[is_end].sum()
        return expected

    def reweighted(self, expected: np.ndarray) -> PieceModel:
        """Return a copy with weights re-estimated from ``expected_counts``, smoothed so that no piece gets zero."""
        with np.errstate(divide="ignore"):
            weights = np.logaddexp(
                np.log(expected), np.log(PRIOR_STRENGTH) + self.log_probs
            )
        return replace(self, log_probs=weights - np.logaddexp.reduce(weights))


class _Lattice:
    """Segmentation lattices for a batch of words. An edge spans bytes ``firsts`` to ``lasts`` with one of ``pieces``.

    ``before`` and ``after`` are the adjacent byte positions, or -1 at a word boundary.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        word_bytes = words.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b" ".join([b"", *word_bytes, b""]), np.uint8)
        self.lengths = np.fromiter(map(len, word_bytes), np.int64, len(word_bytes)) + 1
        self.word_lasts = np.cumsum(self.lengths) - 1

        # Traverse the trie from all byte positions at once. The trailing space stops matches at the word boundary.
        edges, positions = [], np.arange(len(data) - 1)
        nodes = np.zeros_like(positions)
        is_piece = np.isfinite(model.log_probs)
        while len(positions):
            nodes = model.steps.get_indexer(256 * nodes + data[positions]) + 1
            active = np.flatnonzero(nodes)
            positions = positions[active]
            nodes = nodes[active]
            matches = np.flatnonzero(is_piece[nodes])
            edges.append(
                (positions[matches] - len(edges), positions[matches], nodes[matches])
            )
            positions = positions + 1
        self.firsts, self.lasts, self.pieces = map(np.concatenate, zip(*edges))
        self.weights = model.log_probs[self.pieces]
        self.before = np.where(data[self.firsts] == ord(" "), -1, self.firsts - 1)
        self.after = np.where(data[self.lasts + 1] == ord(" "), -1, self.lasts + 1)

    def forward(self) -> np.ndarray:
        """Return, per byte, the log probability of all paths from the word start that end there, plus a 0 sentinel."""
        return self._sweep(self.before, self.lasts, run_positions(self.lengths))

    def backward(self) -> np.ndarray:
        """Return, per byte, the log probability of all paths from there to the word end, plus a 0 sentinel."""
        return self._sweep(
            self.after, self.firsts, run_positions(self.lengths[::-1])[::-1]
        )

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        # Reindex by depth so that each step's bytes and their incoming edges are contiguous slices.
        ranks = np.full(len(depths) + 1, -1)
        ranks[_stable_argsort(depths)] = np.arange(len(depths))
        order = _stable_argsort(ranks[targets])
        sources = ranks[sources[order]]
        weights = self.weights[order]
        edge_offsets = run_offsets(np.bincount(ranks[targets]))
        log_probs = np.zeros(len(ranks))
        for start, end in pairwise(run_offsets(np.bincount(depths)).tolist()):
            edge_slice = slice(edge_offsets[start], edge_offsets[end])
            path_log_probs = log_probs[sources[edge_slice]] + weights[edge_slice]
            log_probs[start:end] = np.logaddexp.reduceat(
                path_log_probs, edge_offsets[start:end] - edge_slice.start
            )
        return log_probs[ranks]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of keys below 2**31. Sorting packed key-index pairs is several times faster."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
