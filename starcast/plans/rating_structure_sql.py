"""SQL equivalents of the ``rating_structure`` jobs that have exact results."""

from starcast.plans.inputs_sql import USABLE_INPUTS

_SWEEPS = ",".join(
    f"""
businesses_{iteration} AS (
    SELECT business_id, count(*) AS n_ratings, sum(excess - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id),
users_{iteration} AS (
    SELECT user_id, count(*) AS n_ratings, sum(excess - bias) / (count(*) + 5) AS bias
    FROM centred JOIN businesses_{iteration} USING (business_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

BIAS_BASELINE = f"""WITH {USABLE_INPUTS},
centred AS (SELECT user_id, business_id, stars - (SELECT avg(stars) FROM ratings) AS excess FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0e0 AS bias FROM ratings), {_SWEEPS}
SELECT entity, entity_id, n_ratings, (SELECT avg(stars) FROM ratings) AS global_mean, bias
FROM (SELECT 'user', * FROM users_10 UNION ALL SELECT 'business', * FROM businesses_10) AS t(entity, entity_id)"""

RATING_GRAPH_COMPONENTS = f"""WITH RECURSIVE {USABLE_INPUTS},
links AS (
    SELECT 'u' || user_id AS node, 'b' || business_id AS other FROM ratings
    UNION SELECT 'b' || business_id, 'u' || user_id FROM ratings),
reached(node, component) USING KEY (node) AS (
    SELECT DISTINCT 'b' || business_id, business_id FROM ratings
    UNION ALL
    SELECT other, min(r.component) FROM reached r JOIN links USING (node)
    LEFT JOIN recurring.reached known ON known.node = other
    WHERE known.component IS NULL OR r.component < known.component GROUP BY other)
SELECT if(node[1] = 'u', 'user', 'business') AS entity, node[2:] AS entity_id, component,
       count(*) FILTER (node[1] = 'u') OVER (PARTITION BY component) AS n_users,
       count(*) FILTER (node[1] = 'b') OVER (PARTITION BY component) AS n_businesses
FROM reached"""
