"""Shared SQL common table expressions (CTEs) that filter the inputs to valid rows."""

USABLE_INPUTS = """
ratings AS (
    SELECT * FROM (
        SELECT 'train' AS subset, * FROM ratings_train UNION ALL SELECT 'val', * FROM ratings_val)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)),
train AS (SELECT * FROM ratings WHERE subset = 'train'),
val AS (SELECT * FROM ratings WHERE subset = 'val'),
requests AS (SELECT * FROM score_pairs WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"""
