"""Individual feature engineering steps, exposed as jobs for tracing a feature back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions import profile_fields
from starcast.operators import features
from starcast.operators.skew import skew_join
from starcast.plans.feature_tables import to_labelled_rows
from starcast.plans.inputs import Inputs


def project_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user features that the model trains on."""
    return features.project_user_features(_profiles(spark, data_dir).users)


def extra_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the optional user features available to experiments."""
    user_features_df = features.project_user_features(
        _profiles(spark, data_dir).users, features.EXTRA_USER_FEATURES
    )
    return user_features_df.select("user_id", *features.EXTRA_USER_FEATURES)


def elite_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw ``elite`` value and the flag derived from it."""
    flag = profile_fields.elite_flag(col("elite"))
    return _profiles(spark, data_dir).users.select(
        "user_id", "elite", flag.alias("elite_flag")
    )


def friends_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each user's friends list."""
    count = profile_fields.friends_count(col("friends"))
    return _profiles(spark, data_dir).users.select(
        "user_id", count.alias("friends_count")
    )


def project_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the business features that do not depend on photos."""
    businesses_df = _profiles(spark, data_dir).businesses
    return features.project_business_features(
        businesses_df, features.fit_vocabulary(businesses_df)
    )


def attribute_lookup(
    spark: SparkSession, data_dir: str, key: str = profile_fields.CARD_ATTRIBUTE
) -> DataFrame:
    """Extract the attribute ``key`` for each business as a string."""
    value = profile_fields.get_attribute(
        profile_fields.parse_attributes(col("attributes")), key
    )
    return _profiles(spark, data_dir).businesses.select(
        "business_id", value.alias("value")
    )


def credit_card_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each business is listed as accepting credit cards."""
    flag = profile_fields.credit_card_flag(
        profile_fields.parse_attributes(col("attributes"))
    )
    return _profiles(spark, data_dir).businesses.select(
        "business_id", flag.alias("if_credit_card")
    )


def filter_has_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses with non-null categories, which are used to fit the vocabulary."""
    return features.filter_has_categories(_profiles(spark, data_dir).businesses).select(
        "business_id", "categories"
    )


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's ``categories`` string into one row per entry."""
    return features.explode_categories(_profiles(spark, data_dir).businesses)


def top_categories(
    spark: SparkSession, data_dir: str, size: int = features.VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent categories (the vocabulary) with their counts."""
    return features.top_categories(
        features.category_counts(_profiles(spark, data_dir).businesses), size
    )


def keep_top_categories(
    spark: SparkSession, data_dir: str, size: int = features.VOCABULARY_SIZE
) -> DataFrame:
    """Filter each business's categories to those in the vocabulary."""
    businesses_df = _profiles(spark, data_dir).businesses
    filtered_categories = profile_fields.keep_top_categories(
        col("categories"), features.fit_vocabulary(businesses_df, size)
    )
    return businesses_df.select("business_id", filtered_categories.alias("category"))


def multi_hot_categories(
    spark: SparkSession, data_dir: str, size: int = features.VOCABULARY_SIZE
) -> DataFrame:
    """Multi-hot encode each business's categories."""
    businesses_df = _profiles(spark, data_dir).businesses
    flags = profile_fields.multi_hot_categories(
        col("categories"), features.fit_vocabulary(businesses_df, size), size
    )
    return businesses_df.select("business_id", *flags)


def filter_photo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos whose labels count towards ``photo_ct``."""
    return features.filter_photo_labels(_profiles(spark, data_dir).photos)


def join_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join businesses to their photo counts, leaving null where there are no qualifying photos."""
    profiles = _profiles(spark, data_dir)
    return features.join_photo_counts(
        profiles.businesses.select("business_id"),
        features.photo_counts(profiles.photos),
    )


def fill_photo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's photo count with nulls filled with 0, as used by the model."""
    return features.fill_photo_count(join_photo_counts(spark, data_dir))


def join_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to user features, dropping ratings without a user profile."""
    inputs = Inputs(spark, data_dir)
    return skew_join(
        to_labelled_rows(inputs.ratings()),
        (features.project_user_features(inputs.profiles().users), "user_id"),
    )


def join_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to business features, dropping ratings without a business profile."""
    inputs = Inputs(spark, data_dir)
    tables = features.FeatureTables.build(inputs.profiles())
    return skew_join(
        to_labelled_rows(inputs.ratings()), (tables.businesses, "business_id")
    )


def _profiles(spark: SparkSession, data_dir: str) -> features.Profiles:
    return Inputs(spark, data_dir).profiles()
