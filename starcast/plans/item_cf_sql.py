"""SQL equivalents of the ``item_cf`` jobs."""

from starcast.plans.ingest_sql import CLASSIFIED_CSV_LINES
from starcast.plans.inputs_sql import USABLE_INPUTS


def neighborhood_ctes(
    train_table: str,
    wanted: str = "requests",
    order: str = "subset, line_no",
    k: int = 14,
) -> str:
    """Build CTEs that fit item-based CF on ``train_table`` and score the rows of ``wanted`` as ``scored``."""
    return f"""
cells AS (SELECT user_id, business_id, arg_max(stars, ({order})) AS stars FROM {train_table} GROUP BY ALL),
common AS (
    SELECT a.business_id, b.business_id AS neighbor_id, user_id, a.stars AS x, b.stars AS y
    FROM cells a JOIN cells b USING (user_id) WHERE a.business_id <> b.business_id),
moments AS (
    SELECT business_id, neighbor_id, count(*) AS n_common, count(*) * sum(x * y) - sum(x) * sum(y) AS c,
           (count(*) * sum(x * x) - sum(x) ** 2) * (count(*) * sum(y * y) - sum(y) ** 2) AS v
    FROM common GROUP BY business_id, neighbor_id),
similarities AS (
    SELECT business_id, neighbor_id, n_common, if(v > 0, sign(c) * sqrt(c * c / v), 0) AS similarity
    FROM moments),
candidates AS (
    SELECT p.user_id, p.business_id, s.neighbor_id, s.similarity, c.stars,
           row_number() OVER (PARTITION BY p.user_id, p.business_id
                              ORDER BY s.similarity DESC, s.neighbor_id)::INT AS neighbor_rank
    FROM (SELECT DISTINCT user_id, business_id FROM {wanted}) p
    JOIN cells c ON c.user_id = p.user_id
    JOIN similarities s ON s.business_id = p.business_id AND s.neighbor_id = c.business_id
    WHERE s.similarity > 0),
neighbor_means AS (
    SELECT user_id, business_id, count(*) AS n_candidates,
           sum(similarity * stars) FILTER (neighbor_rank <= {k})
               / sum(similarity) FILTER (neighbor_rank <= {k}) AS neighbor_mean
    FROM candidates GROUP BY ALL),
scored AS (
    SELECT *,
           CASE WHEN user_mean IS NULL THEN 'cold_user' WHEN business_mean IS NULL THEN 'cold_item'
                WHEN neighbor_mean IS NULL THEN 'no_neighbor' ELSE 'neighbors' END AS branch,
           CASE branch WHEN 'cold_item' THEN user_mean
                       WHEN 'neighbors' THEN 0.2e0 * neighbor_mean + 0.4e0 * user_mean + 0.4e0 * business_mean
                       ELSE 3.7e0 END AS score
    FROM {wanted}
    LEFT JOIN (SELECT user_id, count(*) AS user_ratings, avg(stars) AS user_mean
               FROM {train_table} GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT business_id, count(*) AS business_ratings, avg(stars) AS business_mean
               FROM {train_table} GROUP BY ALL) USING (business_id)
    LEFT JOIN neighbor_means USING (user_id, business_id))"""


SCORED_REQUESTS = f"{USABLE_INPUTS}, {neighborhood_ctes('ratings')}"

RECOMMENDATIONS = """
lists AS (
    SELECT business_id,
           row_number() OVER (PARTITION BY business_id
                              ORDER BY similarity DESC, n_common DESC, neighbor_id)::INT AS neighbor_rank,
           neighbor_id, n_common, similarity
    FROM similarities WHERE similarity > 0 QUALIFY neighbor_rank <= 14),
votes AS (
    SELECT user_id, neighbor_id AS business_id, count(*) AS n_sources, sum(similarity * stars) AS score
    FROM cells JOIN lists USING (business_id) GROUP BY user_id, neighbor_id),
recommended AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id)::INT AS list_rank,
           business_id, n_sources, score
    FROM votes ANTI JOIN cells USING (user_id, business_id) QUALIFY list_rank <= 10)"""

_RECOMMENDATION_CTES = f"{SCORED_REQUESTS}, {RECOMMENDATIONS}"

ITEM_CF_PREDICT = f"""WITH {SCORED_REQUESTS}
SELECT line_no, user_id, business_id, branch, score AS item_based_prediction FROM scored"""

ITEM_CF_PREDICTIONS_CSV = f"WITH {SCORED_REQUESTS} SELECT user_id, business_id, score AS prediction FROM scored"

ITEM_CF_PREDICT_FROM_FILES = f"""WITH {CLASSIFIED_CSV_LINES},
ratings AS (FROM classified WHERE outcome = 'accepted' AND kind <> 'pairs'),
requests AS (FROM classified WHERE outcome = 'accepted' AND kind = 'pairs'),
{neighborhood_ctes("ratings", order="kind, file_name, line_no")}
SELECT user_id, business_id, score AS prediction FROM scored"""

CF_SCORE = f"""WITH {SCORED_REQUESTS}
SELECT line_no, user_id, business_id, neighbor_mean, user_mean, business_mean, score AS item_based_prediction
FROM scored"""

PEARSON_SIMILARITY = f"""WITH {SCORED_REQUESTS}
SELECT business_id AS business_a, neighbor_id AS business_b, n_common, similarity
FROM similarities WHERE business_id < neighbor_id"""

FILTER_POSITIVE_NEIGHBORS = (
    f"WITH {SCORED_REQUESTS} SELECT * FROM similarities WHERE similarity > 0"
)

NEIGHBOR_CANDIDATES = (
    f"WITH {SCORED_REQUESTS} SELECT * EXCLUDE (neighbor_rank) FROM candidates"
)

TOP_NEIGHBORS = f"""WITH {SCORED_REQUESTS}
SELECT user_id, business_id, neighbor_rank, neighbor_id, similarity, stars,
       similarity / sum(similarity) OVER (PARTITION BY user_id, business_id) AS weight
FROM candidates WHERE neighbor_rank <= 14"""

WEIGHTED_NEIGHBOR_RATING = (
    f"WITH {SCORED_REQUESTS} SELECT * EXCLUDE (n_candidates) FROM neighbor_means"
)

SIMILAR_BUSINESSES = f"WITH {_RECOMMENDATION_CTES} SELECT * FROM lists"

CO_RATINGS = f"""WITH {_RECOMMENDATION_CTES}
SELECT business_id AS business_a, neighbor_id AS business_b, user_id, x AS stars_a, y AS stars_b
FROM common c SEMI JOIN lists l
    ON c.business_id = least(l.business_id, l.neighbor_id)
   AND c.neighbor_id = greatest(l.business_id, l.neighbor_id)"""

RECOMMEND_BUSINESSES = f"WITH {_RECOMMENDATION_CTES} SELECT * FROM recommended"
