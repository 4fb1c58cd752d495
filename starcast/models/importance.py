"""Permutation importance: the increase in a fitted model's error when one feature is permuted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from starcast.models.boosted_trees import MODEL_SCORE, RatingModel
from starcast.operators.evaluation import rmse
from starcast.session import task_count
from starcast.sources.storage import materialize

UNPERMUTED = ""
_RANGES_PER_TASK = 16


def with_donors(df: DataFrame, features: list[str]) -> DataFrame:
    """Add a ``donor`` struct column containing the features of another row.

    Rows are ordered by their ``row_key`` hash and each gets the next row's features, wrapping around
    at the end. This gives a deterministic pseudorandom permutation of all rows.
    """
    df = materialize(df)
    feature_struct = struct(*features)
    n_tasks = task_count(df.sparkSession, df.count(), least=2_000, most=500_000)
    # Bucket into even, ordered ranges by the hash's leading bits. Only a range's last row needs a donor outside it.
    bucketed = df.withColumn(
        "range", shiftright("row_key", 64 - (_RANGES_PER_TASK * n_tasks).bit_length())
    )
    heads = bucketed.groupBy("range").agg(
        min_by(feature_struct, "row_key").alias("head")
    )
    window = Window.orderBy("range")
    next_heads = heads.withColumn(
        "head", coalesce(lead("head").over(window), first("head").over(window))
    )
    donor = lead(feature_struct).over(Window.partitionBy("range").orderBy("row_key"))
    joined = (
        bucketed.repartition(n_tasks, "range")
        .withColumn("donor", donor)
        .join(broadcast(next_heads), "range")
    )
    return joined.select(*df.columns, coalesce("donor", "head").alias("donor"))


def permutation_errors(model: RatingModel, df: DataFrame) -> DataFrame:
    """Return ``feature, n, rmse`` with each feature permuted in turn, plus an ``UNPERMUTED`` baseline row."""
    features = list(model.fill_values)
    exploded = with_donors(df, features).withColumn(
        "feature", explode(lit([UNPERMUTED, *features]))
    )
    permuted = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in features
    }
    scored = model.predict(exploded.withColumns(permuted))
    return scored.groupBy("feature").agg(
        count("*").alias("n"), rmse(MODEL_SCORE).alias("rmse")
    )
