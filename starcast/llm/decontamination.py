"""Detect benchmark contamination in training documents using winnowing.

Both sides use the minimum k-gram hash of each sliding window as a fingerprint (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). A window shared by two texts yields the same fingerprint at the
same offset within it, so joining on fingerprints and extending each match in both directions finds
every shared window.

The corpus is scanned once and never shuffled: a Bloom filter of the benchmark fingerprints selects
candidate document fingerprints for the join, and each carries the context words needed to extend it.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from starcast.llm.bloom import BloomFilter
from starcast.llm.rows import text_key
from starcast.llm.settings import with_text_settings
from starcast.llm.words import (
    ALPHANUMERIC_WORD,
    Batches,
    Words,
    to_list_array,
    run_offsets,
    slice_batches,
)
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize

WINDOW = 10
GRAM = 5

# ``before`` and ``after`` hold the hashes of up to ``window - gram`` words on each side of the k-gram, nearest first.
_FINGERPRINT_SCHEMA = "fingerprint bigint, window int, position bigint, before array<bigint>, after array<bigint>"


@with_text_settings
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Find the overlaps between each row of ``docs (doc_id, text)`` and ``benchmark (item_id, text)``.

    Returns ``doc_id, key, n_words, spans, item_ids``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. A document word matches if it is part of ``window`` consecutive words
    shared with an item, or of a shorter item matched in full. ``spans`` are the maximal runs of matched
    words, as ``start, end`` (end-exclusive); ``item_ids`` are distinct and sorted; ``key`` is ``text_key``.

    Null and empty texts have no words and match nothing. Texts are searched without truncation.
    Duplicate rows and rows with a null id each get their own result. An item with a null id contributes
    to ``spans`` but not to ``item_ids``. Other columns are ignored, and either table may be empty.
    """
    if not 1 <= gram <= window:
        raise ValueError(f"need 1 <= gram <= window, not {gram} and {window}")
    items = benchmark.select("item_id", "text").mapInArrow(
        partial(_benchmark_fingerprints, window=window, gram=gram),
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}",
    )
    # Items generated from the same template share passages. Deduplicate so each passage is matched only once.
    items = materialize(
        items.withColumn(
            "passage", xxhash64("fingerprint", "before", size("before"), "after")
        )
    )
    passages = items.selectExpr(
        "fingerprint", "passage", "before AS item_before", "after AS item_after"
    ).distinct()
    windows = sorted(
        {window, *(row.window for row in items.select("window").distinct().collect())}
    )

    keyed_docs = docs.select(text_key(docs).alias("key"), "text")
    scanned_docs = keyed_docs.mapInArrow(
        partial(
            _document_fingerprints,
            windows=windows,
            gram=gram,
            wanted=BloomFilter.of(items.select("fingerprint")),
        ),
        f"key {keyed_docs.schema['key'].dataType.simpleString()}, n_words bigint, suspects array<struct<{_FINGERPRINT_SCHEMA}>>",
    )
    scanned_docs = materialize(
        scanned_docs.withColumn("row", monotonically_increasing_id())
    )

    candidates = skew_join(
        scanned_docs.select("row", inline("suspects")), (passages, "fingerprint")
    )
    candidate_spans = candidates.select(
        "row",
        "passage",
        "window",
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (
            col("position")
            + least("window", lit(gram))
            + _common_prefix_length("after", "item_after")
        ).alias("end"),
    )
    matches = materialize(candidate_spans.filter("end - start >= window"))
    overlaps = (
        skew_join(matches, (items.select("passage", "item_id").distinct(), "passage"))
        .groupBy("row")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
    )
    return scanned_docs.join(overlaps, "row", "left").select(
        "key.doc_id",
        "key",
        "n_words",
        coalesce(_merge_intervals(col("starts"), col("ends")), array()).alias("spans"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_overlaps`` reports an overlap. Other rows are unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, window, gram)
        .filter(size("spans") > 0)
        .select("key")
    )
    records = docs.select(text_key(docs).alias("key"), struct("*").alias("record"))
    return records.join(
        materialize(contaminated_keys.distinct()), "key", "left_anti"
    ).select("record.*")


def winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and fingerprint of each window's minimum-hash k-gram, taking the rightmost on ties."""
    gram = min(gram, window)
    hashes = words.grams(gram)
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int16)
    for offset in range(1, window - gram + 1):
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
        np.maximum(
            min_offsets[:-offset],
            (hashes[offset:] == min_hashes[:-offset]) * np.int16(offset),
            out=min_offsets[:-offset],
        )
    window_starts = np.flatnonzero(words.words_left >= window)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window_starts + min_offsets[window_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, (hashes[positions] + np.uint64(window)).view(np.int64)


def _build_fingerprint_structs(
    words: Words,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window: int,
    gram: int,
) -> tuple:
    """Return the index of each fingerprint's source text and the fingerprints as ``_FINGERPRINT_SCHEMA`` structs."""
    text_offsets = run_offsets(words.counts)
    text_indices = np.searchsorted(text_offsets, positions, "right") - 1
    context_offsets = np.arange(window - gram)

    def get_context_hashes(indices: np.ndarray) -> pa.Array:
        in_bounds = (indices >= text_offsets[text_indices, None]) & (
            indices < text_offsets[text_indices + 1, None]
        )
        return to_list_array(
            words.hashes[indices[in_bounds]].view(np.int64), in_bounds.sum(axis=1)
        )

    columns = {
        "fingerprint": fingerprints,
        "window": np.full(len(positions), window, np.int32),
        "position": positions - text_offsets[text_indices],
        "before": get_context_hashes(positions[:, None] - 1 - context_offsets),
        "after": get_context_hashes(positions[:, None] + gram + context_offsets),
    }
    return text_indices, pa.record_batch(columns).to_struct_array()


def _benchmark_fingerprints(batches: Batches, window: int, gram: int) -> Batches:
    for batch in slice_batches(batches):
        windows = np.minimum(Words.of(batch["text"], ALPHANUMERIC_WORD).counts, window)
        for item_window in np.unique(windows[windows > 0]).tolist():
            items = batch.filter(windows == item_window)
            words = Words.of(items["text"], ALPHANUMERIC_WORD)
            text_indices, structs = _build_fingerprint_structs(
                words, *winnow(words, item_window, gram), item_window, gram
            )
            yield pa.RecordBatch.from_struct_array(structs).add_column(
                0, "item_id", items["item_id"].take(text_indices)
            )


def _document_fingerprints(
    batches: Batches, windows: Sequence[int], gram: int, wanted: BloomFilter
) -> Batches:
    for batch in slice_batches(batches):
        words, chunks = Words.of(batch["text"], ALPHANUMERIC_WORD), []
        for window in windows:
            positions, fingerprints = winnow(words, window, gram)
            is_candidate = wanted.might_contain(fingerprints)
            chunks.append(
                _build_fingerprint_structs(
                    words,
                    positions[is_candidate],
                    fingerprints[is_candidate],
                    window,
                    gram,
                )
            )
        text_indices = np.concatenate([text_indices for text_indices, _ in chunks])
        structs = pa.concat_arrays([structs for _, structs in chunks]).take(
            np.argsort(text_indices, kind="stable")
        )
        candidates = to_list_array(
            structs, np.bincount(text_indices, minlength=len(batch))
        )
        yield pa.record_batch(
            {"key": batch["key"], "n_words": words.counts, "suspects": candidates}
        )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted arrays of their starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
