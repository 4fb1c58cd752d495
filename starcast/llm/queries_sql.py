"""DuckDB queries for the corpus job output columns that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(texts: str, n: str) -> str:
    """Build a query returning ``row, n, start, passage`` for every word n-gram in a ``row, words`` table."""
    return f"""
    SELECT row, n, start, list(word) OVER (PARTITION BY row, n ORDER BY start
                                           ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS passage
    FROM (SELECT row, {n} AS n, unnest(range(len(words))) AS start, unnest(words) AS word FROM {texts})
    QUALIFY len(passage) = n"""


WORD_COUNT_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, list_append(regexp_extract_all({_LOWER}, {_WORD}), '') AS tokens,
           -- The CRC-32 of the id's digits, bit by bit.
           coalesce(xor(4294967295, list_reduce(
               flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
               lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295
           )) % 7 = 2, false) AS held_out
    FROM documents
), tokens AS (
    SELECT row, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) FILTER (NOT held_out) AS c, sum(c) OVER () AS n, count(*) FILTER (c > 0) OVER () AS v
    FROM tokens GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known, any_value(n)::BIGINT AS train_tokens,
       sum(log10((c + 1) / (n + v + 1))) AS base_score
FROM tokens JOIN counts USING (token) GROUP BY row, doc_id, held_out
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents
), held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row) AS size
    FROM (SELECT DISTINCT row, passage AS shingle FROM ({_ngrams_sql("texts", "least(len(words), 4)")}))
), links AS MATERIALIZED (
    SELECT a.row AS a, b.row AS b FROM held a JOIN held b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row, row AS other FROM texts UNION SELECT row, b FROM reached JOIN links ON a = other
), components AS (
    SELECT reached.row, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN texts ON texts.row = other GROUP BY reached.row
)
SELECT doc_id, (SELECT count(*) FROM held WHERE held.row = texts.row) AS n_shingles, component_id, component_size
FROM texts JOIN components USING (row)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORD}) AS words
    FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS row, item_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORD}) AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), windows AS (
    SELECT item_id, passage FROM ({_ngrams_sql("items", "width")}) JOIN items USING (row)
), passages AS ({_ngrams_sql("texts, (SELECT DISTINCT width FROM items)", "width")}
), hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::TEXT))) AS ids
    FROM (SELECT row, item_id, unnest(range(start, start + n)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row)
"""

TEXT_STATISTICS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, {_WORD}) AS words,
           [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), windows AS ({_ngrams_sql("texts", "5")}
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, passage) > 1), range(5) AS steps(step) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row)
"""

RECORD_SIZES = "SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents"

SOURCE_SIZES = f"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), {_WORD})) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
