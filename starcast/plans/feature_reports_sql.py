"""Reference SQL for the ``feature_reports`` jobs that return exact results."""

from starcast.plans.feature_tables_sql import FEATURE_TABLES, MODEL_FEATURES
from starcast.plans.ingest_sql import ATTRIBUTES_OBJECT

_SCREENED = (
    "review_count_user, average_stars, fans, useful, funny, cool, compliment_hot, friends_count, "
    "review_count_bus, latitude, longitude, bus_stars, is_open, photo_ct"
)


def _finite_values_sql(feature: str, table: str) -> str:
    return f"(SELECT *, if(isfinite({feature}::DOUBLE), {feature}, NULL) AS x FROM {table})"


def _summary_stats_sql(feature: str, table: str) -> str:
    return f"(SELECT count(*) - count(x) AS missing, avg(x) AS mean, stddev_pop(x) AS std FROM {_finite_values_sql(feature, table)})"


FEATURE_DRIFT = f"WITH {FEATURE_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, t.missing AS train_missing, s.missing AS score_missing,
           t.mean AS train_mean, s.mean AS score_mean, t.std AS train_std, s.std AS score_std,
           (s.mean - t.mean) / nullif(t.std, 0) AS shift
    FROM {_summary_stats_sql(feature, "training_rows")} t POSITIONAL JOIN {_summary_stats_sql(feature, "scoring_rows")} s"""
    for feature in MODEL_FEATURES.split(", ")
)

FEATURE_SCREENING = f"WITH {FEATURE_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(x) AS n, nullif(corr(x, stars), 'NaN'::DOUBLE) AS correlation
    FROM {_finite_values_sql(feature, "training_rows")} WHERE subset = 'train'"""
    for feature in _SCREENED.split(", ")
)

CATEGORY_RATING_STATS = f"""WITH {FEATURE_TABLES}
SELECT category, count(DISTINCT business_id) AS n_businesses, count(stars) AS n_ratings, avg(stars) AS mean_stars
FROM (SELECT DISTINCT business_id, unnest(tokens) AS category FROM tokenized)
LEFT JOIN train USING (business_id) GROUP BY ALL"""

ATTRIBUTE_RATING_STATS = f"""WITH {FEATURE_TABLES},
stated AS (
    SELECT business_id, entry.key AS attribute, (entry.value ->> '$') IS NOT DISTINCT FROM 'True' AS is_true
    FROM (SELECT business_id, {ATTRIBUTES_OBJECT} AS doc FROM business_profiles), json_each(doc) AS entry),
per_attribute AS (
    SELECT attribute, count(*) AS n_stated, count(*) FILTER (is_true) AS n_true FROM stated GROUP BY ALL)
SELECT attribute, n_stated, n_true,
       avg(stars) FILTER (is_true) AS mean_true, avg(stars) FILTER (is_true IS NOT TRUE) AS mean_other
FROM per_attribute
LEFT JOIN (FROM train SEMI JOIN business_profiles USING (business_id)) ON true
LEFT JOIN stated USING (attribute, business_id) GROUP BY ALL"""
