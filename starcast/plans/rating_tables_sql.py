"""SQL equivalents of the ``rating_tables`` jobs."""

from starcast.plans.inputs_sql import USABLE_INPUTS

UNION_RATINGS = f"WITH {USABLE_INPUTS} SELECT subset, line_no, user_id, business_id, stars FROM ratings"

DISTINCT_USERS = f"WITH {USABLE_INPUTS} SELECT DISTINCT user_id FROM ratings"

DISTINCT_BUSINESSES = f"WITH {USABLE_INPUTS} SELECT DISTINCT business_id FROM ratings"

USER_MEAN_RATING = f"""WITH {USABLE_INPUTS}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses, avg(stars) AS user_mean
FROM ratings GROUP BY ALL"""

BUSINESS_MEAN_RATING = f"""WITH {USABLE_INPUTS}
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(stars) AS business_mean
FROM ratings GROUP BY ALL"""

USERS_BY_BUSINESS = f"""WITH {USABLE_INPUTS},
placed AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS n_ratings,
           (row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 AS block_no
    FROM ratings)
SELECT business_id, block_no, n_ratings, list(user_id ORDER BY user_id) AS user_ids FROM placed GROUP BY ALL"""

BUSINESSES_BY_USER = f"""WITH {USABLE_INPUTS}
SELECT user_id, count(*) AS n_ratings, list(business_id ORDER BY business_id) AS business_ids
FROM ratings GROUP BY ALL"""

RATING_MATRIX = f"""WITH {USABLE_INPUTS}
SELECT business_id, user_id, stars, subset, count(*) OVER (PARTITION BY business_id, user_id) AS n_ratings
FROM ratings
QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY subset DESC, line_no DESC) = 1"""

TRAIN_VAL_OVERLAP = f"""WITH {USABLE_INPUTS},
t AS (SELECT user_id, business_id, count(*) AS n, arg_max(stars, line_no) AS stars FROM train GROUP BY ALL),
v AS (SELECT user_id, business_id, count(*) AS n, arg_max(stars, line_no) AS stars FROM val GROUP BY ALL)
SELECT user_id, business_id, t.n AS n_train, v.n AS n_val, t.stars AS train_stars, v.stars AS val_stars
FROM t JOIN v USING (user_id, business_id)"""

COLD_START_FLAGS = f"""WITH {USABLE_INPUTS}
SELECT line_no, user_id, business_id,
       EXISTS (FROM ratings r WHERE r.user_id = p.user_id) AS user_known,
       EXISTS (FROM ratings r WHERE r.business_id = p.business_id) AS business_known,
       EXISTS (FROM user_profiles u WHERE u.user_id = p.user_id) AS has_user_profile,
       EXISTS (FROM business_profiles b WHERE b.business_id = p.business_id) AS has_business_profile,
       EXISTS (FROM ratings r WHERE r.user_id = p.user_id AND r.business_id = p.business_id) AS already_rated
FROM score_pairs p"""

INPUT_INTEGRITY_REPORT = """
WITH stacked AS (
    SELECT 'ratings_train' AS table_name, user_id, business_id, stars FROM ratings_train
    UNION ALL SELECT 'ratings_val', user_id, business_id, stars FROM ratings_val
    UNION ALL SELECT 'score_pairs', user_id, business_id, 0 FROM score_pairs),
checked AS (
    SELECT *, (user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)) IS TRUE AS ok,
           user_id IN (SELECT user_id FROM user_profiles) AS has_user,
           business_id IN (SELECT business_id FROM business_profiles) AS has_business
    FROM stacked)
SELECT table_name, count(ok) AS n_rows, count(*) FILTER (NOT ok) AS n_invalid,
       count(DISTINCT user_id) FILTER (ok) AS n_users,
       count(DISTINCT business_id) FILTER (ok) AS n_businesses,
       count(DISTINCT (user_id, business_id)) FILTER (ok) AS n_pairs,
       count(*) FILTER (ok AND NOT has_user) AS n_no_user_profile,
       count(*) FILTER (ok AND NOT has_business) AS n_no_business_profile,
       count(*) FILTER (ok AND has_user AND has_business) AS n_with_profiles
FROM unnest(['ratings_train', 'ratings_val', 'score_pairs']) AS t(table_name)
LEFT JOIN checked USING (table_name) GROUP BY ALL"""
