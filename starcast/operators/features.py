"""Model features, computed once per user and per business and then joined to ratings or requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit

from starcast.functions.profile_fields import (
    parse_attributes,
    split_categories,
    credit_card_flag,
    elite_flag,
    friends_count,
    keep_top_categories,
    multi_hot_categories,
)
from starcast.operators.ordering import add_row_index
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize

# Photo labels to count, the number of category indicators, and the feature columns in model order.
PHOTO_LABELS = ("food", "drink", "inside", "outside")
VOCABULARY_SIZE = 5
USER_FEATURES = ("review_count_user", "average_stars", "fans", "useful", "elite")
NUMERIC_PROFILE_FEATURES = (
    "review_count_bus",
    "latitude",
    "longitude",
    "bus_stars",
    "is_open",
)
CATEGORY_FEATURES = tuple(f"cat_{i}" for i in range(VOCABULARY_SIZE))
BUSINESS_FEATURES = (
    *NUMERIC_PROFILE_FEATURES,
    "if_credit_card",
    "photo_ct",
    *CATEGORY_FEATURES,
)
FEATURES = (*USER_FEATURES, *BUSINESS_FEATURES)
EXTRA_USER_FEATURES = ("funny", "cool", "compliment_hot", "friends_count")


@dataclass(frozen=True)
class Profiles:
    """User and business profiles (one row per id) and business photos."""

    users: DataFrame
    businesses: DataFrame
    photos: DataFrame


@dataclass(frozen=True)
class FeatureConfig:
    """Feature options: the number of category indicators, photo labels to count and ``EXTRA_USER_FEATURES`` to add."""

    n_categories: int = VOCABULARY_SIZE
    photo_labels: Sequence[str] = PHOTO_LABELS
    user_extras: Sequence[str] = ()


def filter_has_categories(businesses: DataFrame) -> DataFrame:
    return businesses.filter(col("categories").isNotNull())


def explode_categories(businesses: DataFrame) -> DataFrame:
    """Explode the ``categories`` string into ``business_id, category`` rows, keeping duplicates."""
    category = explode(split_categories(col("categories")))
    return filter_has_categories(businesses).select(
        "business_id", category.alias("category")
    )


def category_counts(businesses: DataFrame) -> DataFrame:
    return explode_categories(businesses).groupBy("category").agg(count("*").alias("n"))


def top_categories(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent categories from ``category_counts``, breaking ties by ascending name."""
    return counts.orderBy(desc("n"), "category").limit(size)


def fit_vocabulary(businesses: DataFrame, size: int = VOCABULARY_SIZE) -> list[str]:
    """Return the most frequent category names sorted by code point, which matches UTF-8 byte order."""
    return sorted(
        row.category
        for row in top_categories(category_counts(businesses), size).collect()
    )


def filter_photo_labels(
    photos: DataFrame, labels: Sequence[str] = PHOTO_LABELS
) -> DataFrame:
    return photos.filter(col("label").isin(*labels))


def photo_counts(photos: DataFrame, labels: Sequence[str] = PHOTO_LABELS) -> DataFrame:
    """Count photos with one of ``labels`` per business, including duplicates. Returns ``business_id, photo_ct``."""
    filtered = filter_photo_labels(photos, labels).filter(
        col("business_id").isNotNull()
    )
    return filtered.groupBy("business_id").agg(count("*").alias("photo_ct"))


def join_photo_counts(businesses: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join ``photo_ct`` onto a table with one row per business. It is null if no photos were counted."""
    return businesses.join(counts, "business_id", "left")


def fill_photo_count(df: DataFrame) -> DataFrame:
    return df.fillna({"photo_ct": 0})


def project_user_features(
    users: DataFrame, extra_features: Sequence[str] = ()
) -> DataFrame:
    """Select ``user_id``, the ``USER_FEATURES`` and any ``EXTRA_USER_FEATURES`` listed in ``extra_features``."""
    derived_cols = {
        "review_count_user": col("review_count"),
        "elite": elite_flag(col("elite")),
        "friends_count": friends_count(col("friends")),
    }
    return users.withColumns(derived_cols).select(
        "user_id", *USER_FEATURES, *extra_features
    )


def project_business_features(
    businesses: DataFrame,
    vocabulary: Sequence[str],
    n_categories: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Select the features derived from the business profile alone, plus the human-readable ``category`` string."""
    categories = col("categories")
    renamed = businesses.withColumnsRenamed(
        {"review_count": "review_count_bus", "stars": "bus_stars"}
    )
    return renamed.select(
        "business_id",
        *NUMERIC_PROFILE_FEATURES,
        credit_card_flag(parse_attributes(col("attributes"))).alias("if_credit_card"),
        *multi_hot_categories(categories, vocabulary, n_categories),
        keep_top_categories(categories, vocabulary).alias("category"),
    )


def business_features(
    businesses: DataFrame,
    photos: DataFrame,
    vocabulary: Sequence[str],
    choice: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return ``business_id``, the business features in model order, and ``category``."""
    projected = project_business_features(businesses, vocabulary, choice.n_categories)
    enriched = fill_photo_count(
        join_photo_counts(projected, photo_counts(photos, choice.photo_labels))
    )
    indicators = [name for name in projected.columns if name.startswith("cat_")]
    return enriched.select(
        "business_id",
        *NUMERIC_PROFILE_FEATURES,
        "if_credit_card",
        "photo_ct",
        *indicators,
        "category",
    )


def fit_category_codes(businesses: DataFrame) -> tuple[DataFrame, int]:
    """Assign a code to each distinct ``categories`` string, in byte order.

    Returns the ``categories, category_code`` lookup table and its row count.
    """
    distinct_categories = (
        filter_has_categories(businesses).select("categories").distinct()
    )
    return add_row_index(distinct_categories, ["categories"], "category_code")


def label_encode_categories(
    businesses: DataFrame, codes: DataFrame, unknown_code: int
) -> DataFrame:
    """Return ``business_id, category_code``, using ``unknown_code`` for null or unseen ``categories`` strings."""
    encoded = skew_join(
        businesses.select("business_id", "categories"),
        (codes, "categories"),
        how="left",
    )
    return encoded.select(
        "business_id",
        coalesce("category_code", lit(unknown_code)).alias("category_code"),
    )


@dataclass(frozen=True)
class FeatureTables:
    """User and business feature tables built with one vocabulary and shared by training and scoring."""

    vocabulary: list[str]
    users: DataFrame
    businesses: DataFrame
    choice: FeatureConfig = FeatureConfig()

    @classmethod
    def build(
        cls,
        profiles: Profiles,
        vocabulary: Sequence[str] | None = None,
        choice: FeatureConfig = FeatureConfig(),
    ) -> FeatureTables:
        """Build the feature tables, fitting a vocabulary if none is given.

        To score with a saved model, pass its ``vocabulary`` and feature config (``choice``).
        """
        if vocabulary is None:
            vocabulary = fit_vocabulary(profiles.businesses, choice.n_categories)
        users = project_user_features(profiles.users, choice.user_extras)
        businesses = business_features(
            profiles.businesses, profiles.photos, vocabulary, choice
        )
        return cls(
            list(vocabulary), users, materialize(businesses.drop("category")), choice
        )

    @property
    def features(self) -> list[str]:
        return [
            *self.users.drop("user_id").columns,
            *self.businesses.drop("business_id").columns,
        ]

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the features onto ratings or requests, dropping rows that lack a user or business profile."""
        joined = skew_join(
            df, (self.users, "user_id"), (self.businesses, "business_id")
        )
        return joined.select(*df.columns, *self.features)
