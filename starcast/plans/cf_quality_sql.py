"""Reference SQL for the ``cf_quality`` jobs."""

from starcast.plans.inputs_sql import USABLE_INPUTS
from starcast.plans.item_cf_sql import RECOMMENDATIONS, neighborhood_ctes

_HELD_OUT = f"{USABLE_INPUTS}, {neighborhood_ctes('train', 'val')}"
_RMSE = "sqrt(avg((score - stars) ** 2)) AS rmse"

CF_HOLDOUT_RMSE = f"""WITH {_HELD_OUT}
SELECT b.branch, count(score) AS n, {_RMSE}, avg(abs(score - stars)) AS mae
FROM unnest(['cold_user', 'cold_item', 'no_neighbor', 'neighbors', 'all']) AS b(branch)
LEFT JOIN scored s ON b.branch IN (s.branch, 'all') GROUP BY ALL"""

CF_ERROR_DISTRIBUTION = f"""WITH {_HELD_OUT}
SELECT bucket::INT AS error_bucket, count(score) AS n
FROM range(5) AS b(bucket) LEFT JOIN scored ON bucket = least(floor(round(abs(score - stars), 9)), 4)
GROUP BY ALL"""

CF_ERROR_BY_HISTORY = f"""WITH {_HELD_OUT}
SELECT list_max([b FOR b IN [0, 1, 5, 20, 100] IF b <= coalesce(user_ratings, 0)]) AS user_band,
       list_max([b FOR b IN [0, 1, 5, 20, 100] IF b <= coalesce(business_ratings, 0)]) AS business_band,
       count(*) AS n, {_RMSE}, avg(score - stars) AS mean_error
FROM scored GROUP BY 1, 2"""

CF_RANKING_QUALITY = f"""WITH {USABLE_INPUTS},
truth AS (SELECT user_id, business_id, arg_max(stars, line_no) AS stars FROM val GROUP BY ALL),
{neighborhood_ctes("train", "truth")},
placed AS (
    SELECT user_id, stars,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS best_place
    FROM scored)
SELECT user_id, count(*) AS n_businesses, sum(stars / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / nullif(sum(stars / log2(best_place + 1)) FILTER (best_place <= 10), 0) AS ndcg
FROM placed GROUP BY user_id HAVING count(*) >= 2"""

LEAKAGE_COMPARISON = f"WITH {USABLE_INPUTS} " + " UNION ALL ".join(
    f"""FROM (WITH {neighborhood_ctes(training_table, "val")}
    SELECT '{mode}' AS training_mode, count(*) AS n,
           (SELECT count(*) FROM val SEMI JOIN cells USING (user_id, business_id)) AS n_seen, {_RMSE}
    FROM scored)"""
    for mode, training_table in (("held_out", "train"), ("val_in_train", "ratings"))
)

CF_CROSS_VALIDATION = f"""WITH {USABLE_INPUTS},
folded AS (SELECT *, ntile(5) OVER (ORDER BY line_no) - 1 AS fold FROM train)
""" + " UNION ALL ".join(
    f"""FROM (WITH {neighborhood_ctes(f"(FROM folded WHERE fold <> {fold})", f"(FROM folded WHERE fold = {fold})")}
    SELECT {fold} AS fold, count(*) AS n, {_RMSE} FROM scored)"""
    for fold in range(5)
)

NEIGHBOR_COUNT_SWEEP = f"WITH {USABLE_INPUTS} " + " UNION ALL ".join(
    f"""FROM (WITH {neighborhood_ctes("train", "val", k=k)}
    SELECT {k} AS k, count(*) AS n, count(*) FILTER (n_candidates > {k}) AS n_cut, {_RMSE} FROM scored)"""
    for k in (1, 2, 5, 10, 14, 20, 50)
)

CF_WEIGHT_SWEEP = f"""WITH {_HELD_OUT},
weights AS (
    SELECT a::INT AS w_neighbor, b::INT AS w_user, (10 - a - b)::INT AS w_business
    FROM range(11) AS t(a), range(11) AS u(b) WHERE a + b <= 10),
mixed AS (
    SELECT weights.*, stars,
           if(branch = 'neighbors',
              (w_neighbor * neighbor_mean + w_user * user_mean + w_business * business_mean) / 10, score) AS score
    FROM weights LEFT JOIN scored ON true)
SELECT w_neighbor, w_user, w_business, count(score) AS n, {_RMSE} FROM mixed GROUP BY ALL"""

BASELINE_RMSE = f"WITH {USABLE_INPUTS} " + " UNION ALL ".join(
    f"""SELECT '{predictor}' AS predictor, count(*) AS n,
           count(*) FILTER (isfinite(guess) IS NOT TRUE) AS n_fallback,
           sqrt(avg((if(isfinite(guess), guess, 3.7e0) - stars) ** 2)) AS rmse
    FROM (SELECT stars, ({prediction_sql}) AS guess FROM val v)"""
    for predictor, prediction_sql in {
        "constant": "3.7e0",
        "global_mean": "SELECT avg(stars) FROM train",
        "user_mean": "SELECT avg(stars) FROM train WHERE user_id = v.user_id",
        "business_mean": "SELECT avg(stars) FROM train WHERE business_id = v.business_id",
        "user_profile": "SELECT average_stars FROM user_profiles WHERE user_id = v.user_id",
        "business_profile": "SELECT stars FROM business_profiles WHERE business_id = v.business_id",
    }.items()
)

RECOMMENDATION_HIT_RATE = f"""WITH {_HELD_OUT}, {RECOMMENDATIONS},
targets AS (
    SELECT user_id, business_id, 1 AS hit FROM val ANTI JOIN cells USING (user_id, business_id)
    GROUP BY ALL HAVING arg_max(stars, line_no) >= 4),
users AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY ALL),
listed AS (
    SELECT 'neighbors' AS recommender, user_id, business_id FROM recommended SEMI JOIN users USING (user_id)
    UNION ALL
    SELECT 'popular', user_id, business_id
    FROM (FROM users, (SELECT business_id, count(*) AS raters FROM cells GROUP BY ALL))
    ANTI JOIN cells USING (user_id, business_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, business_id) <= 10),
per_user AS (
    SELECT recommender, user_id, n_targets, count(business_id) AS n_listed, count(hit) AS hits
    FROM (FROM users, unnest(['neighbors', 'popular']) AS r(recommender))
    LEFT JOIN listed USING (recommender, user_id) LEFT JOIN targets USING (user_id, business_id) GROUP BY ALL)
SELECT r.recommender, count(user_id) AS n_users, count(*) FILTER (n_listed > 0) AS n_served,
       (SELECT count(DISTINCT business_id) FROM listed WHERE listed.recommender = r.recommender) AS n_businesses,
       coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(sign(hits)) AS hit_rate, avg(hits / n_targets) AS mean_recall
FROM unnest(['neighbors', 'popular']) AS r(recommender) LEFT JOIN per_user USING (recommender)
GROUP BY r.recommender"""
