"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Each result is materialized as Parquet in shared storage, so losing an
executor only reruns tasks of the current stage and never recomputes an earlier one.

Every stage processes texts without truncation and returns an empty result for empty input. Unused
columns pass through unchanged, including nulls, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import (
    decontamination,
    jaccard_join,
    mixing,
    queries,
    sharding,
    toxicity,
)
from starcast.llm.tables import read_table
from starcast.sources.storage import replace_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    The score depends only on the text, so identical texts get the same result, with or without an id.
    Null and empty texts score the same as any text with no toxic terms.
    """
    model = queries.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() < toxicity.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text are
    deduplicated. Otherwise, null texts and texts with no words never count as duplicates and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows and rows
    with a null id are each evaluated on their own text.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero or more times according to the source mixture.

    Null texts and texts with no words are never sampled. The null source sorts last. Duplicate rows and
    rows with a null id count as separate documents. Within a source, documents are ordered by a seeded hash.
    """
    return mixing.mix_documents(docs, queries.MIX_CONFIG).select("record.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents randomly and assign each a ``shard`` and ``slot``.

    All rows are kept, including those with nulls or empty text, and duplicates are shuffled independently.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    return sharding.shuffle_into_shards(docs, queries.N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table. Pass the result to ``sharding.write_shards`` to publish it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
