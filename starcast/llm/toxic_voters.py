"""Labeling functions (voters) that flag a text as toxic or abstain. They may be noisy: a label model weights them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.words import ALPHANUMERIC_WORD, BYTE_MASKS, Words

# Abusive words by category and language. Each lexicon is a voter.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile stupid dumb dumbass fool cretin halfwit dimwit",
    "worthlessness": "loser losers worthless pathetic useless clown lowlife jerk",
    "disgust": "disgusting scum scumbag trash garbage filth vermin vile",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch cunt dickhead",
    "german": "vollidiot trottel dummkopf arschloch abschaum wichser versager",
    "french": "connard connasse salaud salope abruti crétin imbécile ordure",
    "spanish": "idiota imbécil estúpido gilipollas pendejo cabrón escoria",
}
# RE2 patterns for abusive phrases. Each pattern is a voter.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? |so )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|piss off|screw you|nobody likes you|i hate you)\b",
    "threat": r"(?i)\b(?:kill yourself|go die|hope you die|(?:i will|i'll|gonna) (?:kill|hurt|beat) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"(?:\b[A-Z]{3,}!+ +){3}",
}
# A word's terms are the word itself and its prefixes of these byte lengths, which approximate its stem.
STEM_BYTES = (4, 5, 6, 7, 8)
# Terms learned from labels are distributed round-robin across this many voters.
LEARNED_VOTERS = 6
_DENSE_SHARE = 0.005
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return Words.of(normalized, ALPHANUMERIC_WORD, lower=False)


def extract_terms(
    words: Words, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions in ``word_indices``, terms) for whole words, then for each stem length."""
    yield np.arange(len(word_indices)), words.hashes[word_indices].view(np.int64)
    prefixes = words.heads[word_indices]
    lengths = words.lengths[word_indices]
    for n_bytes in STEM_BYTES:
        stem_indices = np.flatnonzero(lengths >= n_bytes)
        yield stem_indices, (prefixes[stem_indices] & BYTE_MASKS[n_bytes]).view(
            np.int64
        )


def find_terms(words: Words, terms: pd.Index) -> np.ndarray:
    """Return each word's highest matching index in ``terms``, or -1 if there is no match."""
    codes, unique_hashes = pd.factorize(words.hashes)
    representatives = np.zeros(len(unique_hashes), int)
    term_indices = np.full(len(unique_hashes), -1)
    representatives[codes] = np.arange(len(codes))
    for positions, extracted_terms in extract_terms(words, representatives):
        term_indices[positions] = np.maximum(
            term_indices[positions], terms.get_indexer(extracted_terms)
        )
    return term_indices[codes]


def word_terms(text: str) -> np.ndarray:
    """Return the distinct whole-word terms of a text, without stems."""
    return np.unique(tokenize_words(pa.array([text])).hashes.view(np.int64))


@dataclass(frozen=True)
class Voters:
    """Voters based on lexicons, regex patterns and ``learned`` terms (by term subset, hit count and hit density)."""

    lexicons: Mapping[str, str]
    patterns: Mapping[str, str]
    learned: pd.Index

    @property
    def names(self) -> list[str]:
        learned_names = (f"learned_{i}" for i in range(LEARNED_VOTERS))
        return [
            *self.lexicons,
            *self.patterns,
            *learned_names,
            "several_terms",
            "dense_terms",
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the vote matrix: one row per text and one column per voter, with 1 where the voter fires."""
        words = tokenize_words(texts)
        text_indices = words.owners
        terms = pd.Index(words.hashes.view(np.int64))

        def count_per_text(word_indices: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices[word_indices], minlength=len(texts))

        lexicon_hits = np.flatnonzero(
            terms.isin(word_terms(" ".join(self.lexicons.values())))
        )
        term_indices = find_terms(words, self.learned)
        learned_hits = np.flatnonzero(term_indices >= 0)
        votes = [
            *(
                count_per_text(
                    lexicon_hits[terms[lexicon_hits].isin(word_terms(lexicon))]
                )
                > 0
                for lexicon in self.lexicons.values()
            ),
            *(
                pc.match_substring_regex(texts, pattern).fill_null(False)
                for pattern in self.patterns.values()
            ),
            *(
                count_per_text(
                    learned_hits[term_indices[learned_hits] % LEARNED_VOTERS == i]
                )
                > 0
                for i in range(LEARNED_VOTERS)
            ),
            count_per_text(learned_hits) > 1,
            count_per_text(learned_hits) > _DENSE_SHARE * words.counts,
        ]
        return np.column_stack(votes).astype(np.int64)
