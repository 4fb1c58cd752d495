"""Synthetic documents for the corpus tests."""

import random
import re

DOCUMENTS = "doc_id bigint, text string, source string"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "key",
    "row",
    "record",
    "size",
    "count",
    "copy",
    "node",
    "lines",
    "word",
    "bucket",
    "_hot",
    "a.b",
)


def random_text(seed, n_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c", None),
    (9004, "one", None),
    (9005, "ONE", "odd"),
    (9006, "Ünï çödé 😀 \x00 a\x1cb İ   ÉCOLE école", "😀"),
    (9007, "a row that comes twice, word for word", "odd"),
    (9007, "a row that comes twice, word for word", "odd"),
    (9007, "the same id with another text", "odd"),
    (None, "no id at all", "odd"),
    (None, None, None),
    (-5, random_text("long", 30_000), "odd"),
    (9008, "x" * 20_000, "￿"),
]


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    return re.findall(pattern, (text or "").translate(_LOWER) if lower else text or "")


def with_clashing_columns(df):
    return df.selectExpr(
        "*", "map(1, 2) AS a_map", *[f"'kept' AS `{name}`" for name in CLASHING_NAMES]
    )


def documents_frame(spark, rows):
    """Build a ``DOCUMENTS`` DataFrame with extra clashing columns. Bare texts get sequential ids."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS).coalesce(3))
