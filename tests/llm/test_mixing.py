import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starcast.llm.hypergeometric import hypergeometric, split_quotas
from starcast.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents_frame,
    random_text,
    tokenize_words,
)
from tests.support import collect_rows

SOURCES = ["hot"] * 10 + ["a", "b", "b", "B", "é", "é", None]
ROWS = (
    [(n, random_text(n, 5 + n % 40), SOURCES[n % len(SOURCES)]) for n in range(800)]
    + EDGE_CASE_DOCUMENTS
    + [(1, "", "silent")]
)
RECIPE = MixConfig((5, 2, 1), block_words=100, min_shards=5)


def water_fill(sizes, weights, max_epochs):
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped = sizes.keys() - targets.keys()
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


def collect_mixed_rows(docs_df, config):
    mixed_df = mix_documents(docs_df, config).select(
        "shard", "slot", "record.doc_id", "record.text", "record.source"
    )
    return sorted(collect_rows(mixed_df), key=lambda row: row[:2])


@pytest.fixture(scope="module")
def mixed(spark):
    return collect_mixed_rows(documents_frame(spark, ROWS), RECIPE)


def test_source_word_counts_are_within_half_a_document_of_target(mixed):
    lengths_by_source = defaultdict(list)
    sampled_words = Counter()
    for _, text, source in ROWS:
        lengths_by_source[source].append(len(tokenize_words(text)))
    for *_, text, source in mixed:
        sampled_words[source] += len(tokenize_words(text))
    sorted_sources = sorted(
        lengths_by_source, key=lambda source: (source is None, source)
    )
    weights = {
        source: RECIPE.weights[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = water_fill(
        {source: sum(lengths) for source, lengths in lengths_by_source.items()},
        weights,
        3,
    )
    assert any(
        targets[source] == 3 * sum(lengths) > 0
        for source, lengths in lengths_by_source.items()
    )
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= max(lengths_by_source[source]) / 2


def test_documents_are_repeated_evenly_per_source_within_max_epochs(mixed):
    repeat_counts = Counter(row[2:] for row in mixed)
    assert all(count <= 3 * ROWS.count(row) for row, count in repeat_counts.items())
    for source in set(SOURCES):
        counts = [repeat_counts[row] for row in ROWS[:800] if row[2] == source]
        assert max(counts) - min(counts) <= 1


def test_shards_have_contiguous_slots_and_interleaved_sources(mixed):
    for shard in range(5):
        shard_rows = [row for row in mixed if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row[4] for row in shard_rows[:40]}) > 2


def test_mix_is_independent_of_partitioning(spark, mixed, as_if_large):
    assert (
        collect_mixed_rows(
            documents_frame(spark, ROWS[::-1]).repartition(7, "doc_id"), RECIPE
        )
        == mixed
    )


def test_named_weights_and_budget_are_applied_without_python_udfs(
    spark, tmp_path, capsys
):
    rows = [(n, "two words", ["a", None, "c"][n % 3]) for n in range(60)]
    documents_frame(spark, rows).write.parquet(f"{tmp_path}/d")
    plan = plan_mix(
        spark.read.parquet(f"{tmp_path}/d"),
        MixConfig({"a": 1, None: 2}, budget=0.5, min_shards=1),
    )
    assert dict(collect_rows(plan.documents.select("source_no", "target"))) == {
        1: 20.0,
        2: 0.0,
        3: 40.0,
    }
    assert dict(collect_rows(plan.draws.groupBy("source_no").sum("size"))) == {
        1: 20,
        3: 40,
    }
    plan.draws.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents_frame(spark, []), RECIPE).isEmpty()


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance(spark):
    quotas = {1: 60_000, 2: 30_000, 3: 7, 4: 0}
    quotas_df = spark.createDataFrame(list(quotas.items()), "source_no int, quota int")
    allocations = split_quotas(quotas_df, 300, seed=0).toPandas()
    for source_no, source_allocations in allocations.sort_values("shard").groupby(
        "source_no"
    ):
        assert [*source_allocations["first"], quotas[source_no]] == [
            0,
            *source_allocations["count"].cumsum(),
        ]
    assert set(allocations.groupby("shard")["count"].sum()) == {300, 301}
    assert allocations[allocations.source_no == 1]["count"].var() == pytest.approx(
        300 * 2 / 9, rel=0.25
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("bigint") for value in (20, 14, 9))
    histogram = dict(
        collect_rows(
            spark.range(20_000)
            .groupBy(hypergeometric(population, successes, draws, col("id")))
            .count()
        )
    )
    expected = [
        math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9) for k in range(10)
    ]
    assert (
        np.allclose(
            [histogram.get(k, 0) / 20_000 for k in range(10)], expected, atol=0.01
        )
        and min(histogram) == 3
    )
