"""Corpus jobs that each apply one operator, with production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from starcast.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    lm_scoring,
    mixing,
    quality,
    sharding,
    toxicity,
)
from starcast.llm.rows import fold
from starcast.llm.subword_lattice import PieceModel
from starcast.llm.tables import read_table, tokenizer_file
from starcast.sources.storage import resolve_output_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"
NEAR_DUPLICATE_PARAMS = {"n": 4, "similarity": 0.85}
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
N_SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_HEADER_BYTES = 16
# Documents with fewer words or a higher percentage of repeated words are rejected regardless of cleaning.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, toxicity score and thresholded prediction."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _label_is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return toxicity.ToxicityModel.fit(docs, labels.filter(~_label_is_held_out()))


def _label_is_held_out() -> Column:
    return fold(3) == 1


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    model = PieceModel.from_sentencepiece(
        tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    )
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), model, held_out=fold(7) == 2
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum ID and size of its near-duplicate group."""
    groups = jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **NEAR_DUPLICATE_PARAMS
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def source_mix(
    spark: SparkSession, data_dir: str, recipe: mixing.MixConfig = MIX_CONFIG
) -> DataFrame:
    """Return each document's word count, source size and target, sampled word count, and shard and slot assignments."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), recipe)
    sampled = plan.draws.groupBy(mixing.DOCUMENT_KEY).agg(
        F.sum("size").alias("taken"),
        sort_array(collect_list(struct("shard", "slot"))).alias("places"),
    )
    return plan.documents.join(sampled, mixing.DOCUMENT_KEY, "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        coalesce("places.shard", array()).alias("shards"),
        coalesce("places.slot", array()).alias("slots"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matching item IDs, sorted as strings."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    n_overlap_words = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_overlap_words.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_overlap_words > 0).alias("contaminated"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards, and return the ``shard_manifest`` of the files."""
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    return shard_manifest(
        sharding.write_shards(sharded, resolve_output_folder(spark, out_dir))
    )


def shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return each record's shard, slot, size and checksum.

    Shards are balanced by row count (``rows``), so ``grown_shard``, the assignment after adding a shard, is null.
    """
    payload = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(payload).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(payload).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the length, repetition and line-cleaning filters."""
    cleaned = quality.clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    statistics = quality.text_statistics(col("text"))
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return cleaned.withColumns(statistics).select(
        "doc_id",
        *statistics,
        failed.alias("base_failed"),
        (col("kept") & ~failed).alias("kept"),
        "lost_share",
        length("clean_text").cast("bigint").alias("clean_chars"),
    )
