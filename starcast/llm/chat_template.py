"""Chat template for formatting, escaping, tokenizing and parsing conversation turns.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Within the text,
``<|`` is escaped by inserting a backslash between its two characters, and any existing ``<\\|`` gets
an extra one. This prevents special token injection and is reversible.
"""

import base64
import re
from pathlib import Path

import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    url_decode,
    url_encode,
    zip_with,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Very long character runs slow the tokenizer down and eventually overflow it, so they are encoded in chunks.
_LONG_RUN = re.compile(r"(\S{2000}|\s{2000})")


def load_tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Load a tokenizer from a file of base64 tokens and ranks. The two special tokens get the next free ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {
        token: max(ranks.values()) + offset
        for offset, token in enumerate((TURN_START, TURN_END), 1)
    }
    return tiktoken.Encoding(
        Path(path).stem,
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def escape_turn(role: Column, text: Column) -> Column:
    """Return a struct of the percent-encoded ``role`` and escaped ``text``. Nulls become empty strings."""
    return struct(
        url_encode(coalesce(role, lit(""))).alias("role"),
        regexp_replace(coalesce(text, lit("")), r"<(\\*)\|", r"<\\$1|").alias("text"),
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role, text`` of each turn."""
    turn_pattern = lit(
        rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n"
    )
    return zip_with(
        regexp_extract_all(formatted, turn_pattern, 1),
        regexp_extract_all(formatted, turn_pattern, 2),
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def encode_turn(
    tokenizer: tiktoken.Encoding, role: str, text: str, learn_to_stop: bool
) -> tuple[list, list]:
    """Tokenize a turn produced by ``escape_turn`` and return its token ids and loss mask."""
    header = [
        tokenizer.encode_single_token(TURN_START),
        *tokenizer.encode_ordinary(f"{role}\n"),
    ]
    body = [
        token
        for chunk in _LONG_RUN.split(text)
        for token in tokenizer.encode_ordinary(chunk)
    ]
    footer = [
        tokenizer.encode_single_token(TURN_END),
        tokenizer.encode_single_token("\n"),
    ]
    is_assistant = role == "assistant"
    return header + body + footer, [False] * len(header) + [is_assistant] * len(
        body
    ) + [is_assistant and learn_to_stop, False]
