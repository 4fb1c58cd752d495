"""Reference SQL for the exact final results of ``scoring``."""

from starcast.plans.item_cf_sql import SCORED_REQUESTS

STREAM_CF_SCORING = f"WITH {SCORED_REQUESTS} SELECT line_no, user_id, business_id, score AS prediction FROM scored"
