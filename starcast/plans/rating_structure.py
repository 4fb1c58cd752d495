"""Jobs that derive biases, latent factors and connected components from ratings alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.models.biases import SHRINKAGE, BIAS_ITERATIONS, fit_biases
from starcast.models.factors import FactorModel, FactorSetting
from starcast.operators.components import rating_components
from starcast.operators.numbering import IdMapping
from starcast.operators.ratings import PAIR, rating_totals, union_entities
from starcast.plans.inputs import Inputs
from starcast.sources.storage import materialize


def bias_baseline(
    spark: SparkSession,
    data_dir: str,
    sweeps: int = BIAS_ITERATIONS,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Fit user and business biases as offsets from the global mean rating."""
    ratings_df = Inputs(spark, data_dir).ratings().select(*PAIR, "stars")
    user_mapping, business_mapping = (IdMapping.of(ratings_df, key) for key in PAIR)
    biases = fit_biases(
        materialize(
            rating_totals(
                user_mapping.encode(business_mapping.encode(ratings_df)), *PAIR
            )
        ),
        sweeps,
        shrinkage,
    )
    global_mean = lit(biases.global_mean).cast("double").alias("global_mean")
    biases_df = union_entities(
        user_mapping.decode(biases.users), business_mapping.decode(biases.businesses)
    )
    return biases_df.select("entity", "entity_id", "n_ratings", global_mean, "bias")


def factor_model_predict(
    spark: SparkSession, data_dir: str, setting: FactorSetting = FactorSetting()
) -> DataFrame:
    """Fit a latent factor model on the training set and score the validation set. Profiles are not required."""
    inputs = Inputs(spark, data_dir)
    return FactorModel.fit(inputs.ratings("train"), setting).predict(inputs.held_out())


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-business graph. No collaborative signal crosses components."""
    return rating_components(Inputs(spark, data_dir).ratings())
