"""Pearson correlation from sufficient statistics that can be added and subtracted in any order."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, rint

SUM_COLUMNS = ("n_common", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")

# Relative tolerance below which a difference of sums is treated as floating-point error.
_EPSILON = 1e-12
_SIMILARITY_ROUNDING_SCALE = 1e11


def pearson_terms(stars_a: Column, stars_b: Column) -> dict[str, Column]:
    """Return one co-rater's contribution to each of ``SUM_COLUMNS``."""
    terms = (
        lit(1),
        stars_a,
        stars_b,
        stars_a * stars_a,
        stars_b * stars_b,
        stars_a * stars_b,
    )
    return dict(zip(SUM_COLUMNS, terms))


def pearson_from_sums() -> Column:
    """Compute the Pearson correlation in [-1, 1], or exactly 0 if either variance or the covariance is zero.

    For whole- and half-star ratings, every step before the division is exact, so equal correlations
    produce the same double. ``F.corr`` does not guarantee this and is undefined for zero variance.
    """
    covariance = "(n_common * sum_ab - sum_a * sum_b)"
    variance_a, variance_b = (
        f"(n_common * sum_{side}{side} - sum_{side} * sum_{side})" for side in "ab"
    )
    return expr(f"""
        CASE WHEN {variance_a} > {_EPSILON} * n_common * sum_aa
              AND {variance_b} > {_EPSILON} * n_common * sum_bb
              AND abs({covariance}) > {_EPSILON} * n_common * sqrt(sum_aa * sum_bb)
              AND {variance_a} * {variance_b} > 0 AND {variance_a} * {variance_b} < double('inf')
             THEN sign({covariance}) * sqrt(least({covariance} * {covariance} / ({variance_a} * {variance_b}), 1))
             ELSE 0 END""")


def similarity_desc() -> Column:
    """Sort by ``similarity`` descending, rounded to ignore floating-point error from ratings such as 4.1."""
    return rint(col("similarity") * _SIMILARITY_ROUNDING_SCALE).desc()
