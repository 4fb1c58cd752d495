"""Detect the license of every file in a set of repositories using only DataFrame functions.

A *notice* is a block of lines containing legal wording: a header, a footer, or a section of a license file.
Notices and templates are represented as sparse TF-IDF vectors of unigrams and bigrams, and their cosine
similarity is computed by joining on the term. A file without a recognized notice inherits from the license
file in its nearest ancestor directory, found by joining on path prefixes.

File contents are scanned once. Only paths and notice terms are shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from starcast.llm.license_templates import TEMPLATES
from starcast.operators.reports import create_small_dataframe
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize

MIN_SIMILARITY = 0.45
# Reported for a license file that matches no template.
UNRECOGNIZED = "NOASSERTION"
# Templates are broadcast, so their total size is capped. The full SPDX list uses about a third of this limit.
MAX_TEMPLATE_CHARS = 16 << 20

LICENSE_FILE = r"(?i)^(?:(?:un|mit-)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_LEGAL_WORDING = (
    r"licen[cs]|copyright|rights reserved|permi(?:ssion|tted)|warrant|distribut|"
    r"public domain|creative commons|free software|proprietary|cc0"
)
# Legal lines at most this far apart are merged into one notice, along with the lines between them.
_NOTICE_GAP = 3
_COPYRIGHT_HOLDER = (
    r"(?:copyright\s*(?:\(c\)|©)?|©)\s*\d{4}(?:(?!all rights reserved)[^\n.]){0,120}"
)
_POSTAL_ADDRESS = r"\b\d{1,5} [^\n]{1,60}, [a-z]{2}\s+\d{5}(?:-\d{4})?,?\s+usa"
_NOTICE_KEY = ["row", "notice_no"]


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``license, similarity, evidence, stated`` to ``files (repo, path, text)`` and drop ``text``.

    ``evidence`` is the path of the file that declares the license: either the file itself or the license
    file it inherits from. Each notice is assigned the license of its most similar template, with ties
    broken by name. The same rule selects among multiple license files in a folder. ``stated`` lists all
    licenses a file declares; the first notice takes precedence, since later ones usually cover bundled
    code. An unrecognized license file still overrides its ancestors and propagates ``UNRECOGNIZED``.

    ``license``, ``similarity`` and ``evidence`` are null when there is no evidence. Null and empty texts
    declare no license, and texts are never truncated. A null repo is treated as a regular repo, and a
    null path belongs to the repo root. Duplicate rows each get a result. Other columns are preserved
    unless they share a name with one of the four output columns. Empty input yields empty output.
    """
    parts = array_remove(array_remove(split(coalesce("path", lit("-")), "/"), ""), ".")
    scanned = files.select(
        monotonically_increasing_id().alias("row"),
        struct("*").dropFields("text").alias("record"),
        struct(
            "repo", F.slice(parts, 1, greatest(size(parts) - 1, lit(0))).alias("parts")
        ).alias("folder"),
        coalesce(try_element_at(parts, lit(-1)).rlike(LICENSE_FILE), lit(False)).alias(
            "is_license_file"
        ),
        lower("text").alias("text"),
    )
    scanned = materialize(
        scanned.withColumn("notices", _extract_notices(col("text"))).drop("text")
    )

    similarities = _cosine_similarities(
        scanned.select(
            "row", posexplode("notices").alias("notice_no", "text")
        ).dropna(),
        templates,
    )
    best_match = F.min(struct(-col("similarity"), "license", "similarity")).alias(
        "match"
    )
    matches = (
        similarities.filter(col("similarity") >= min_similarity)
        .groupBy(_NOTICE_KEY)
        .agg(best_match)
    )
    declared = matches.groupBy("row").agg(
        # The header (notice 0) overlaps the next notice, so both get the same priority.
        F.min(struct(greatest("notice_no", lit(1)), "match"))["match"].alias("best"),
        sort_array(collect_set("match.license")).alias("stated"),
    )
    license_id = coalesce("best.license", when(col("is_license_file"), UNRECOGNIZED))
    own_license = struct(
        license_id.alias("license"),
        "best.similarity",
        col("record.path").alias("evidence"),
    )
    classified = (
        scanned.drop("notices")
        .join(declared, "row", "left")
        .withColumn("own", when(license_id.isNotNull(), own_license))
    )
    classified = materialize(classified.drop("best"))

    inherited = skew_join(
        classified.filter("own IS NULL").select("row", "folder"),
        (_folder_licenses(classified), "folder"),
    )
    resolved_license = coalesce("own", "inherited")
    record = col("record")
    for field in ("license", "similarity", "evidence"):
        record = record.withField(field, resolved_license[field])
    record = record.withField("stated", coalesce("stated", array()))
    return (
        classified.join(inherited, "row", "left")
        .select(record.alias("record"))
        .select("record.*")
    )


def _extract_notices(text: Column) -> Column:
    """Extract notices from lowercase text. Element 0 is a license file's header and title, or null for other files."""
    # The version often appears on its own line after the title.
    legal_line_pattern = (
        rf"^[^\n]*?(?:{_LEGAL_WORDING})[^\n]*+(?:\n[^\w\n]*+version \d[^\n]*+)?"
    )
    # The repetition limit bounds regex recursion depth. A longer block continues in the next notice.
    notice_pattern = rf"(?md){legal_line_pattern}(?:\n(?:[^\n]*+\n){{0,{_NOTICE_GAP - 1}}}?{legal_line_pattern}){{0,30}}"
    header = when(
        col("is_license_file"), regexp_extract(text, r"^(?:\s*+[^\n]++){0,5}", 0)
    )
    return array_prepend(regexp_extract_all(text, lit(notice_pattern), 0), header)


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, term, tf`` for the unigrams and bigrams in ``text``, ignoring copyright holders and addresses."""
    normalized = regexp_replace(
        lower("text"), f"{_COPYRIGHT_HOLDER}|{_POSTAL_ADDRESS}", ""
    )
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: concat(a, lit(" "), b)
    )
    terms = texts.select(*keys, words.alias("words")).select(
        *keys, explode(concat("words", bigrams)).alias("term")
    )
    return (
        terms.dropna(subset="term")
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, float]:
    """Return an inverted index of L2-normalized template vectors and the IDF for unseen terms.

    The index has columns ``term, idf, postings (template, license, weight)``.
    """
    variants = [
        (name, text)
        for name in templates
        for text in (*templates[name], f"SPDX-License-Identifier: {name}")
    ]
    if not 0 < sum(len(text) for _, text in variants) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"need some templates, of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = [(template_id, *variant) for template_id, variant in enumerate(variants)]
    templates_df = create_small_dataframe(
        spark, rows, "template int, license string, text string"
    )
    terms = _term_frequencies(templates_df, ["template", "license"])
    max_idf = 1 + math.log(1 + len(variants))
    terms = terms.withColumn(
        "idf", max_idf - log(1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    terms = terms.withColumn(
        "weight",
        weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
    )
    postings = collect_list(struct("template", "license", "weight")).alias("postings")
    return materialize(terms.groupBy("term", "idf").agg(postings)), max_idf


def _cosine_similarities(
    notices: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the cosine similarity of every notice and template pair that shares a term."""
    index, max_idf = _build_template_index(notices.sparkSession, templates)
    # Repartition by row once so that downstream aggregations and joins need no further shuffle.
    terms = _term_frequencies(notices.repartition("row"), _NOTICE_KEY).join(
        broadcast(index), "term", "left"
    )
    terms = terms.withColumn("value", col("tf") * coalesce("idf", lit(max_idf)))
    terms = terms.withColumn(
        "norm", sqrt(F.sum(col("value") ** 2).over(Window.partitionBy(*_NOTICE_KEY)))
    )
    term_weights = terms.select(
        *_NOTICE_KEY, (col("value") / col("norm")).alias("value"), inline("postings")
    )
    cosine = F.round(F.sum(col("value") * col("weight")), 9)
    return term_weights.groupBy(*_NOTICE_KEY, "template", "license").agg(
        cosine.alias("similarity")
    )


def _folder_licenses(classified: DataFrame) -> DataFrame:
    """Return ``folder, inherited`` for each folder containing files that has a license file in it or an ancestor."""
    best_license = F.min(struct(-zeroifnull("own.similarity"), "own"))["own"]
    licensed_folders = (
        classified.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(best_license.alias("own"))
    )
    folder_depths = (
        classified.select("folder")
        .distinct()
        .withColumn("depth", expr("explode(sequence(0, size(folder.parts)))"))
    )
    ancestor = col("folder").withField(
        "parts", F.slice("folder.parts", 1, col("depth"))
    )
    candidates = skew_join(
        folder_depths.withColumn("ancestor", ancestor),
        (materialize(licensed_folders), "ancestor"),
    )
    return materialize(
        candidates.groupBy("folder").agg(max_by("own", "depth").alias("inherited"))
    )
