"""Tests for the corpus jobs and pipeline using the sample tables."""

import html
import re
import shutil
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcast.llm import queries, queries_sql
from starcast.llm.tables import read_table
from starcast.sources.storage import materialize
from tests.llm.samples import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents_frame,
    random_text,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small sample corpus plus ``EDGE_CASE_DOCUMENTS``."""
    data_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in EDGE_CASE_DOCUMENTS],
        sample.schema,
    )
    pq.write_table(
        pa.concat_tables([sample, edge_cases]), data_dir / "documents.parquet"
    )
    for name in ("benchmark", "labels"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.language_model_scores, "WORD_COUNT_SCORES"),
        (queries.near_duplicates, "NEAR_DUPLICATE_GROUPS"),
        (queries.benchmark_overlap, "BENCHMARK_OVERLAP"),
        (queries.quality_report, "TEXT_STATISTICS"),
        (queries.shuffled_shards, "RECORD_SIZES"),
        (queries.source_mix, "SOURCE_SIZES"),
    ],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    columns, expected = run_sql(getattr(queries_sql, sql), corpus_dir)
    assert_same_rows(collect_rows(job(spark, corpus_dir).select(columns)), expected)


def test_toxicity_scores_have_high_recall_and_few_false_positives_on_held_out_data(
    spark, medium_dir
):
    scored_df = queries.toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        collect_rows(scored_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert flag_rates[1] >= 0.85 and flag_rates[0] <= 0.01


def test_cleaning_keeps_high_quality_and_rejects_low_quality_documents(
    spark, medium_dir
):
    report_df = queries.quality_report(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    retention_df = (
        report_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    retention_rates = dict(collect_rows(retention_df))
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


def test_page_texts_extracts_exact_article_text(spark, small_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(spark, small_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(collect_rows(queries.page_texts(spark, small_dir)), expected)


def test_each_pipeline_stage_applies_its_transformation(spark, corpus_dir):
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )

    labels = dict(
        collect_rows(read_table(spark, corpus_dir, "labels").select("doc_id", "toxic"))
    )
    dropped_by_label = Counter(labels.get(doc_id) for doc_id, _ in raw - non_toxic)
    assert dropped_by_label[0] == 0 and dropped_by_label[1] >= 0.7 * sum(
        labels.values()
    )
    texts = [text for _, text in deduplicated.elements() if text]
    assert deduplicated < non_toxic and len(texts) == len(set(texts))
    contaminated_ids = {
        row[0]
        for row in run_sql(queries_sql.BENCHMARK_OVERLAP, corpus_dir)[1]
        if row[-1]
    }
    assert decontaminated < deduplicated and set(decontaminated) == {
        row for row in deduplicated if row[0] not in contaminated_ids
    }
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    assert (
        sharded == mixed
        and stage_dfs[-1].select("shard").distinct().count() == queries.N_SHARDS
    )


def test_pipeline_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, small_dir
):
    benchmark_text = max(
        (item.text for item in read_table(spark, small_dir, "benchmark").collect()),
        key=len,
    )
    # The abusive text is synthetic test data.
    toxic_rows = [(None, "You stupid, worthless idiot.", None)] * 2
    original = random_text("copied", 200)
    duplicates = [(9011, original, "odd"), (None, f"{original} again", None)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *toxic_rows,
        (9010, original, None),
        *duplicates,
        (9007, benchmark_text, "odd"),
    ]
    colliding_columns = (
        "toxic",
        "votes",
        "item_id",
        "origin",
        "ticket",
        "position",
        "shard",
        "slot",
    )
    stage_dfs = [
        documents_frame(spark, rows).selectExpr(
            "*", *[f"'kept' AS {name}" for name in colliding_columns]
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    stage_rows = [
        Counter(collect_rows(df.select("doc_id", "text", "source"))) for df in stage_dfs
    ]
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = stage_rows

    assert non_toxic == raw - Counter(toxic_rows)
    assert deduplicated == Counter(set(non_toxic) - {*duplicates, (9005, "ONE", "odd")})
    assert decontaminated == deduplicated - Counter([(9007, benchmark_text, "odd")])
    assert (
        set() < set(mixed) <= {row for row in decontaminated if (row[1] or "").strip()}
        and sharded == mixed
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    for row in stage_dfs[-1].collect():
        assert {row[name] for name in (*CLASHING_NAMES, *colliding_columns[:-2])} == {
            "kept"
        } and row.a_map == {1: 2}
        assert 0 <= row.shard < queries.N_SHARDS and row.slot == 0


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
