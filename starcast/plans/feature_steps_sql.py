"""Reference SQL for the ``feature_steps`` jobs."""

from starcast.plans.feature_tables_sql import FEATURE_TABLES
from starcast.plans.ingest_sql import CARD_VALUE

_USER_FEATURES = "review_count_user, average_stars, fans, useful, elite"

PROJECT_USER_FEATURES = (
    f"WITH {FEATURE_TABLES} SELECT user_id, {_USER_FEATURES} FROM user_features"
)

EXTRA_USER_FEATURES = f"""WITH {FEATURE_TABLES}
SELECT user_id, funny, cool, compliment_hot, friends_count FROM user_features"""

ELITE_FLAG = (
    "SELECT user_id, elite, (elite IS NOT NULL)::INT AS elite_flag FROM user_profiles"
)

FRIENDS_COUNT = (
    f"WITH {FEATURE_TABLES} SELECT user_id, friends_count FROM user_features"
)

PROJECT_BUSINESS_FEATURES = (
    f"WITH {FEATURE_TABLES} SELECT * EXCLUDE (photo_ct) FROM business_features"
)

ATTRIBUTE_LOOKUP = f"SELECT business_id, {CARD_VALUE} AS value FROM business_profiles"

CREDIT_CARD_FLAG = (
    f"WITH {FEATURE_TABLES} SELECT business_id, if_credit_card FROM business_features"
)

FILTER_HAS_CATEGORIES = (
    "SELECT business_id, categories FROM business_profiles WHERE categories IS NOT NULL"
)

EXPLODE_CATEGORIES = "SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM business_profiles"

TOP_CATEGORIES = f"WITH {FEATURE_TABLES} SELECT * FROM vocabulary"

KEEP_TOP_CATEGORIES = (
    f"WITH {FEATURE_TABLES} SELECT business_id, category FROM business_features"
)

MULTI_HOT_CATEGORIES = (
    f"WITH {FEATURE_TABLES} SELECT business_id, COLUMNS('cat_') FROM business_features"
)

FILTER_PHOTO_LABELS = (
    "SELECT * FROM photos WHERE label IN ('food', 'drink', 'inside', 'outside')"
)

JOIN_PHOTO_COUNTS = f"""WITH {FEATURE_TABLES}
SELECT business_id, photo_ct FROM business_profiles LEFT JOIN photo_counts USING (business_id)"""

FILL_PHOTO_COUNT = (
    f"WITH {FEATURE_TABLES} SELECT business_id, photo_ct FROM business_features"
)

JOIN_USER_FEATURES = f"""WITH {FEATURE_TABLES}
SELECT user_id, subset, line_no, business_id, stars AS label, {_USER_FEATURES}
FROM ratings JOIN user_features USING (user_id)"""

JOIN_BUSINESS_FEATURES = f"""WITH {FEATURE_TABLES}
SELECT business_id, subset, line_no, user_id, stars AS label, b.* EXCLUDE (business_id, category)
FROM ratings JOIN business_features b USING (business_id)"""
