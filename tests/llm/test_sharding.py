from collections import Counter

import numpy as np
import pytest

from starcast.llm.sharding import _fisher_yates, shuffle_into_shards, write_shards
from starcast.sources.storage import StoragePath
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents_frame
from tests.support import collect_rows

ROWS = (
    [(number, f"text {number}", "web") for number in range(400)]
    + [(-1, "a hot row", "web")] * 200
    + EDGE_CASE_DOCUMENTS
)


def places(sharded_df):
    return sorted(
        collect_rows(sharded_df.select("shard", "slot", "doc_id", "text", "source")),
        key=lambda row: row[:2],
    )


@pytest.fixture(scope="module")
def shuffled(spark):
    return places(
        shuffle_into_shards(documents_frame(spark, ROWS), 7, bucket_bytes=10_000)
    )


def test_assigns_each_row_one_slot_in_balanced_shards(shuffled):
    assert Counter(row[2:] for row in shuffled) == Counter(ROWS)
    shard_sizes = Counter(row[0] for row in shuffled)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    assert [row[:2] for row in shuffled] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]


def test_randomizes_order_and_spreads_duplicates_across_shards(shuffled):
    doc_ids = [row[2] for row in shuffled if row[2] in range(400)]
    assert abs(np.corrcoef(doc_ids, range(400))[0, 1]) < 0.2
    assert max(Counter(row[0] for row in shuffled if row[2] == -1).values()) < 50


def test_order_depends_on_seed_not_input_order_or_partitioning(
    spark, shuffled, as_if_large
):
    docs_df = documents_frame(spark, ROWS[::-1]).repartition(5, "doc_id")
    assert places(shuffle_into_shards(docs_df, 7, bucket_bytes=10_000)) == shuffled
    assert (
        places(shuffle_into_shards(docs_df, 7, seed=1, bucket_bytes=10_000)) != shuffled
    )


def test_all_permutations_are_equally_likely():
    rng = np.random.default_rng(0)
    permutation_counts = Counter()
    for _ in range(6_000):
        items = np.arange(3)
        _fisher_yates(items, rng)
        permutation_counts[tuple(items)] += 1
    assert len(permutation_counts) == 6 and all(
        880 < count < 1_120 for count in permutation_counts.values()
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_write_shards_preserves_records_when_some_shards_are_empty(
    spark, tmp_path, n_rows
):
    docs_df = documents_frame(spark, ROWS[:n_rows]).selectExpr("*", "'stale' AS shard")
    written_df = write_shards(
        shuffle_into_shards(docs_df, 5), StoragePath(spark, str(tmp_path))
    )
    assert [row[:2] for row in places(written_df)] == [
        (shard, 0) for shard in range(n_rows)
    ]
    assert sorted(collect_rows(written_df.drop("shard", "slot"))) == collect_rows(
        docs_df.drop("shard")
    )
