"""SQL equivalents of the ``refresh`` jobs, using a full recompute before and after the batch."""

from starcast.plans.feature_tables_sql import (
    MODEL_FEATURES,
    TRAINING_FEATURES,
    feature_tables,
)
from starcast.plans.ingest_sql import (
    MERGED_BUSINESSES,
    READ_PHOTOS_JSON,
    UPSERT_USER_PROFILES,
)
from starcast.plans.inputs_sql import USABLE_INPUTS
from starcast.plans.item_cf_sql import neighborhood_ctes

REFRESH_SIMILARITY = f"""WITH {USABLE_INPUTS},
old_cells AS (WITH {neighborhood_ctes("train")} FROM cells),
old_similarities AS (WITH {neighborhood_ctes("train")} FROM similarities),
{neighborhood_ctes("ratings")},
touched AS (
    SELECT DISTINCT least(business_id, neighbor_id) AS business_id,
                    greatest(common.business_id, neighbor_id) AS neighbor_id
    FROM common SEMI JOIN (FROM cells EXCEPT FROM old_cells) USING (user_id, business_id))
SELECT business_id AS business_a, neighbor_id AS business_b, s.n_common, s.similarity,
       o.similarity AS old_similarity
FROM touched JOIN similarities s USING (business_id, neighbor_id)
LEFT JOIN old_similarities o USING (business_id, neighbor_id)"""

REFRESH_PREDICTIONS = f"""WITH {USABLE_INPUTS},
old_scores AS (WITH {neighborhood_ctes("train")} SELECT line_no, score AS old_prediction FROM scored),
{neighborhood_ctes("ratings")}
SELECT line_no, user_id, business_id, old_prediction, score AS prediction
FROM scored JOIN old_scores USING (line_no) WHERE abs(score - old_prediction) > 1e-6"""

REFRESH_FEATURES = f"""WITH old_rows AS ({TRAINING_FEATURES}),
old_vocabulary AS (WITH {feature_tables()} FROM vocabulary),
new_users AS ({UPSERT_USER_PROFILES}),
new_businesses AS (WITH {MERGED_BUSINESSES} FROM merged),
new_photos AS (FROM photos UNION ALL BY NAME ({READ_PHOTOS_JSON})),
{feature_tables("new_users", "new_businesses", "new_photos", "old_vocabulary")}
SELECT *, if((subset, line_no) IN (SELECT (subset, line_no) FROM old_rows), 'changed', 'inserted') AS outcome
FROM (SELECT subset, line_no, user_id, business_id, stars AS label, {MODEL_FEATURES} FROM training_rows
      EXCEPT FROM old_rows)"""
