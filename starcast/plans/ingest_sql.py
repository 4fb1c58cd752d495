"""Reference SQL for the ``ingest`` jobs."""

CLASSIFIED_CSV_LINES = r"""
split_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           line = arg_min(line, line_no) OVER (PARTITION BY kind, file_name) AS is_header
    FROM csv_lines WHERE kind IN ('train', 'val', 'pairs')),
classified AS (
    SELECT kind, file_name, line_no, line, fields[1] AS user_id, fields[2] AS business_id,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(fields[3]) AS DOUBLE) END AS stars,
           CASE WHEN is_header THEN 'header'
                WHEN len(fields) < if(kind = 'pairs', 2, 3) THEN 'short'
                WHEN user_id = '' OR business_id = '' THEN 'empty_id'
                WHEN kind <> 'pairs' AND isfinite(stars) IS NOT TRUE THEN 'bad_stars'
                ELSE 'accepted' END AS outcome
    FROM split_lines)"""

READ_RATINGS_CSV = f"""WITH {CLASSIFIED_CSV_LINES}
SELECT kind AS subset, file_name, user_id, business_id, stars
FROM classified WHERE outcome = 'accepted' AND kind <> 'pairs'"""

READ_PAIRS_CSV = f"""WITH {CLASSIFIED_CSV_LINES}
SELECT file_name, user_id, business_id FROM classified WHERE outcome = 'accepted' AND kind = 'pairs'"""

DROP_HEADER_ROWS = f"""WITH {CLASSIFIED_CSV_LINES}
SELECT kind, file_name, line_no, line FROM classified WHERE outcome <> 'header'"""

CSV_FILE_REPORT = f"""WITH {CLASSIFIED_CSV_LINES}
SELECT kind, file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'header') AS n_header,
       count(*) FILTER (outcome = 'short') AS n_short,
       count(*) FILTER (outcome = 'empty_id') AS n_empty_id,
       count(*) FILTER (outcome = 'bad_stars') AS n_bad_stars,
       count(*) FILTER (outcome = 'accepted') AS n_accepted
FROM classified GROUP BY ALL"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "JSON": "'OBJECT'",
}


def _records_cte(kind: str, key: str, **fields: str) -> str:
    """Build the ``records`` CTE, which parses the valid JSON lines of one kind into typed columns."""
    fields = {key: "VARCHAR", **fields}
    select_list = ", ".join(
        f"try_cast(doc ->> '{name}' AS {sql_type.replace('JSON', 'VARCHAR')}) AS {name}"
        for name, sql_type in fields.items()
    )
    type_checks = " AND ".join(
        f"coalesce(json_type(doc, '$.{name}'), 'NULL') IN ('NULL', {_JSON_TYPES[sql_type]})"
        for name, sql_type in fields.items()
    )
    return f"""
records AS (
    SELECT file_name, line_no, {select_list}
    FROM (SELECT *, try_cast(line AS JSON) AS doc FROM json_lines WHERE kind = '{kind}')
    WHERE json_type(doc) = 'OBJECT' AND (doc ->> '{key}') <> '' AND {type_checks})"""


def _merged_cte(table: str, key: str) -> str:
    """Build the ``merged`` CTE, which upserts ``records`` into a profile table."""
    return f"""
merged AS (
    SELECT *, 'kept' AS outcome FROM {table} WHERE {key} NOT IN (SELECT {key} FROM records)
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, line_no),
           if({key} IN (SELECT {key} FROM {table}), 'replaced', 'inserted') AS outcome
    FROM records QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) = 1)"""


_USER_RECORDS = _records_cte(
    "user",
    "user_id",
    review_count="BIGINT",
    average_stars="DOUBLE",
    fans="BIGINT",
    useful="BIGINT",
    funny="BIGINT",
    cool="BIGINT",
    compliment_hot="BIGINT",
    elite="VARCHAR",
    friends="VARCHAR",
)
_BUSINESS_RECORDS = _records_cte(
    "business",
    "business_id",
    review_count="BIGINT",
    latitude="DOUBLE",
    longitude="DOUBLE",
    stars="DOUBLE",
    is_open="BIGINT",
    attributes="JSON",
    categories="VARCHAR",
)
_PHOTO_RECORDS = _records_cte(
    "photo", "business_id", photo_id="VARCHAR", label="VARCHAR"
)

ATTRIBUTES_OBJECT = (
    "if(json_type(try_cast(attributes AS JSON)) = 'OBJECT', attributes, NULL)"
)
CARD_VALUE = f"if({ATTRIBUTES_OBJECT} IS NULL, 'False', {ATTRIBUTES_OBJECT} ->> 'BusinessAcceptsCreditCards')"
_BUSINESS_SUMMARY = f"""business_id, review_count, latitude, longitude, stars, is_open, categories,
    coalesce(len(json_keys({ATTRIBUTES_OBJECT})), 0)::INT AS n_attributes, {CARD_VALUE} AS card_value"""

READ_USERS_JSON = (
    f"WITH {_USER_RECORDS} SELECT * EXCLUDE (file_name, line_no) FROM records"
)

READ_BUSINESSES_JSON = (
    f"WITH {_BUSINESS_RECORDS} SELECT {_BUSINESS_SUMMARY} FROM records"
)

READ_PHOTOS_JSON = (
    f"WITH {_PHOTO_RECORDS} SELECT * EXCLUDE (file_name, line_no) FROM records"
)

UPSERT_USER_PROFILES = f"WITH {_USER_RECORDS}, {_merged_cte('user_profiles', 'user_id')} SELECT * FROM merged"

MERGED_BUSINESSES = (
    f"{_BUSINESS_RECORDS}, {_merged_cte('business_profiles', 'business_id')}"
)

UPSERT_BUSINESS_PROFILES = (
    f"WITH {MERGED_BUSINESSES} SELECT {_BUSINESS_SUMMARY}, outcome FROM merged"
)
