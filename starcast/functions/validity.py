"""Validation rules for ratings, requests and feature values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def finite_sql(col_name: str) -> str:
    """Return SQL that casts the column to double, replacing NaN and infinite values with null."""
    return f"if({_is_finite_sql(col_name)}, double(`{col_name}`), NULL)"


def finite_or_null(col_name: str) -> Column:
    return expr(finite_sql(col_name))


def is_valid_row(with_stars: bool) -> Column:
    """Return a filter for rows with no ``reject_reason``, in a form that allows predicate pushdown."""
    return expr(" AND ".join(_validation_rules(with_stars).values()))


def reject_reason(with_stars: bool) -> Column:
    """Return the rejection reason for a rating (``with_stars``) or request, or null if it is valid."""
    cases = [
        f"WHEN NOT ({predicate}) THEN '{reason}'"
        for reason, predicate in _validation_rules(with_stars).items()
    ]
    return expr(f"CASE {' '.join(cases)} END")


def _validation_rules(with_stars: bool) -> dict[str, str]:
    """Map each rejection reason to the SQL predicate that a valid row must satisfy."""
    id_rules = {
        "null_user_id": "user_id IS NOT NULL",
        "null_business_id": "business_id IS NOT NULL",
    }
    stars_rules = {
        "null_stars": "stars IS NOT NULL",
        "non_finite_stars": _is_finite_sql("stars"),
    }
    return {**id_rules, **stars_rules} if with_stars else id_rules


def _is_finite_sql(col_name: str) -> str:
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    return f"`{col_name}` > double('-inf') AND `{col_name}` < double('inf')"
