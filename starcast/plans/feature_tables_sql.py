"""Reference SQL for the ``feature_tables`` jobs."""

from starcast.plans.ingest_sql import CARD_VALUE
from starcast.plans.inputs_sql import USABLE_INPUTS

MODEL_FEATURES = (
    "review_count_user, average_stars, fans, useful, elite, review_count_bus, latitude, longitude, "
    "bus_stars, is_open, if_credit_card, photo_ct, cat_0, cat_1, cat_2, cat_3, cat_4"
)

_INDICATORS = ", ".join(
    f"(list_contains(tokens, names[{index + 1}]) IS TRUE)::INT AS cat_{index}"
    for index in range(5)
)


def feature_tables(
    users: str = "user_profiles",
    businesses: str = "business_profiles",
    photos: str = "photos",
    vocabulary: str = "category_counts",
) -> str:
    """Build the CTEs that derive ``training_rows`` and ``scoring_rows`` from the given profile tables."""
    return f"""{USABLE_INPUTS},
tokenized AS (SELECT *, string_split(categories, ', ') AS tokens FROM {businesses}),
category_counts AS (SELECT category, count(*) AS n FROM tokenized, unnest(tokens) AS t(category) GROUP BY ALL),
vocabulary AS (FROM {vocabulary} ORDER BY n DESC, category LIMIT 5),
photo_counts AS (
    SELECT business_id, count(*) AS photo_ct FROM {photos}
    WHERE business_id IS NOT NULL AND label IN ('food', 'drink', 'inside', 'outside') GROUP BY ALL),
user_features AS (
    SELECT user_id, review_count AS review_count_user, average_stars, fans, useful,
           (elite IS NOT NULL)::INT AS elite, funny, cool, compliment_hot,
           if(friends NOT IN ('', 'None'), len(string_split(friends, ', ')), 0)::INT AS friends_count
    FROM {users}),
business_features AS (
    SELECT business_id, review_count AS review_count_bus, latitude, longitude, stars AS bus_stars, is_open,
           (({CARD_VALUE} = 'True') IS TRUE)::INT AS if_credit_card,
           coalesce(photo_ct, 0) AS photo_ct, {_INDICATORS},
           if(categories IS NULL, 'noCategory',
              coalesce(array_to_string([t FOR t IN tokens IF list_contains(names, t)], ','), '')) AS category
    FROM (SELECT *, (SELECT list(category ORDER BY category) FROM vocabulary) AS names FROM tokenized)
    LEFT JOIN photo_counts USING (business_id)),
training_rows AS (FROM ratings JOIN user_features USING (user_id) JOIN business_features USING (business_id)),
scoring_rows AS (FROM requests JOIN user_features USING (user_id) JOIN business_features USING (business_id))"""


FEATURE_TABLES = feature_tables()

USER_FEATURES = f"WITH {FEATURE_TABLES} SELECT * FROM user_features"

BUSINESS_FEATURES = f"WITH {FEATURE_TABLES} SELECT * FROM business_features"

PHOTO_COUNTS = f"WITH {FEATURE_TABLES} SELECT * FROM photo_counts"

CATEGORY_COUNTS = f"""WITH {FEATURE_TABLES}
SELECT *, category IN (SELECT category FROM vocabulary) AS in_vocabulary FROM category_counts"""

LABEL_ENCODE_CATEGORIES = """
SELECT business_id, dense_rank() OVER (ORDER BY categories NULLS LAST) - 1 AS category_code
FROM business_profiles"""

TRAINING_FEATURES = f"""WITH {FEATURE_TABLES}
SELECT subset, line_no, user_id, business_id, stars AS label, {MODEL_FEATURES} FROM training_rows"""

SCORING_FEATURES = f"""WITH {FEATURE_TABLES}
SELECT line_no, user_id, business_id, {MODEL_FEATURES} FROM scoring_rows"""

_FILLED = ", ".join(
    f"if(isfinite({feature}::DOUBLE), {feature}, "
    f"(SELECT coalesce(avg({feature}), 0) FROM training_rows WHERE isfinite({feature}::DOUBLE)))"
    for feature in MODEL_FEATURES.split(", ")
)

ASSEMBLE_FEATURES = f"""WITH {FEATURE_TABLES}
SELECT subset, line_no, stars AS label, [{_FILLED}] AS features
FROM (FROM training_rows UNION ALL BY NAME SELECT 'score' AS subset, * FROM scoring_rows)"""
