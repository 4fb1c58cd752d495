"""Batch SQL equivalents of the ``feed`` jobs, computing their final results over the entire feed."""

from starcast.plans.inputs_sql import USABLE_INPUTS
from starcast.plans.item_cf_sql import neighborhood_ctes

_FEED = f"""{USABLE_INPUTS},
feed AS (
    SELECT DISTINCT *, (rated_at AT TIME ZONE 'UTC')::DATE AS rated_on FROM rating_feed
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars))"""

STREAM_INGEST_RATINGS = f"""WITH {_FEED}
SELECT rating_id, user_id, business_id, stars, rated_at, rated_on,
       received_at > rated_at + INTERVAL 24 HOUR AS is_late
FROM feed"""

STREAM_UPSERT_RATINGS = f"""WITH {_FEED}
SELECT business_id, user_id, stars, subset, rating_id
FROM (FROM ratings UNION ALL BY NAME SELECT 'feed' AS subset, * FROM feed)
QUALIFY row_number() OVER (PARTITION BY business_id, user_id
                           ORDER BY rated_at DESC NULLS LAST, rating_id DESC, subset DESC, line_no DESC) = 1"""

STREAM_MEAN_RATINGS = f"""WITH {_FEED},
counted AS (FROM ratings UNION ALL BY NAME FROM feed)
SELECT entity, entity_id, count(*) AS n_ratings, count(rating_id) AS n_new, avg(stars) AS mean_stars
FROM (SELECT 'user' AS entity, user_id AS entity_id, * FROM counted
      UNION ALL SELECT 'business', business_id, * FROM counted)
GROUP BY ALL"""

STREAM_DAILY_ERROR = f"""WITH {_FEED}, {neighborhood_ctes("ratings", "feed")}
SELECT rated_on, count(*) AS n, count(*) FILTER (branch LIKE 'cold%') AS n_cold,
       sqrt(avg((score - stars) ** 2)) AS rmse, avg(abs(score - stars)) AS mae
FROM scored GROUP BY ALL"""
