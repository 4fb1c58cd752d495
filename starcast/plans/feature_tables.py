"""Jobs that build the training and scoring feature tables and their component tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.operators import features, vectors
from starcast.operators.features import FEATURES, FeatureTables
from starcast.operators.ratings import PAIR
from starcast.plans.inputs import Inputs
from starcast.sources.sinks import publish_table
from starcast.sources.storage import materialize, resolve_output_folder


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's model features, followed by the optional features."""
    return features.project_user_features(
        Inputs(spark, data_dir).table("user_profiles"), features.EXTRA_USER_FEATURES
    )


def business_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the business features and the vocabulary used to encode their categories."""
    profiles = Inputs(spark, data_dir).profiles()
    vocabulary = features.fit_vocabulary(profiles.businesses)
    features_df = features.business_features(
        profiles.businesses, profiles.photos, vocabulary
    )
    return publish_table(features_df, out_dir, vocabulary=vocabulary)


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's photos labelled food, drink, inside or outside."""
    return features.photo_counts(Inputs(spark, data_dir).table("photos"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category and flag those in the model's vocabulary."""
    businesses_df = Inputs(spark, data_dir).table("business_profiles")
    in_vocabulary = col("category").isin(features.fit_vocabulary(businesses_df))
    return features.category_counts(businesses_df).withColumn(
        "in_vocabulary", in_vocabulary
    )


def label_encode_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode each business's full ``categories`` string and publish the mapping for scoring."""
    businesses_df = Inputs(spark, data_dir).table("business_profiles")
    codes_df, n_codes = features.fit_category_codes(businesses_df)
    return features.label_encode_categories(
        businesses_df, publish_table(codes_df, out_dir, other_code=n_codes), n_codes
    )


def training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish labelled features for every rating that has both a user and a business profile.

    ``coverage.json`` reports how many ratings lack a profile.
    """
    inputs = Inputs(spark, data_dir)
    return _publish_features(
        to_labelled_rows(inputs.ratings()),
        FeatureTables.build(inputs.profiles()),
        out_dir,
    )


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: list[str] | None = None,
) -> DataFrame:
    """Publish the model features for the requests, fitting a vocabulary if none is given.

    ``coverage.json`` reports how many requests lack a profile.
    """
    inputs = Inputs(spark, data_dir)
    return _publish_features(
        inputs.requests(), FeatureTables.build(inputs.profiles(), vocabulary), out_dir
    )


def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble training and scoring feature vectors, and publish the training means used for imputation."""
    inputs = Inputs(spark, data_dir)
    tables = FeatureTables.build(inputs.profiles())
    ratings_df = to_labelled_rows(inputs.ratings())
    rows = ratings_df.unionByName(
        inputs.requests().withColumn("subset", lit("score")), allowMissingColumns=True
    )
    features_df = materialize(tables.attach(rows).drop(*PAIR))
    fill_values = vectors.fit_fill_values(
        features_df.filter("subset <> 'score'"), FEATURES
    )
    with resolve_output_folder(spark, out_dir).new_version() as staging_dir:
        (staging_dir / "fill_values.json").write_json(fill_values)
        (staging_dir / "vocabulary.json").write_json(tables.vocabulary)
    return features_df.select(
        "subset", "line_no", "label", vectors.assemble_features(fill_values)
    )


def to_labelled_rows(ratings_df: DataFrame) -> DataFrame:
    return ratings_df.select("subset", "line_no", *PAIR, col("stars").alias("label"))


def _publish_features(
    rows: DataFrame, tables: FeatureTables, out_dir: str | None
) -> DataFrame:
    output = resolve_output_folder(rows.sparkSession, out_dir)
    with output.new_version() as staging_dir:
        features_df = (staging_dir / "table").write_table(tables.attach(rows))
        n_rows = rows.count()
        (staging_dir / "coverage.json").write_json(
            {"n_rows": n_rows, "n_without_profile": n_rows - features_df.count()}
        )
        (staging_dir / "vocabulary.json").write_json(tables.vocabulary)
    return (output.latest() / "table").read_table(features_df.schema)
