"""Predict whether each customer will buy again within a given number of months."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.periods import shift_months
from tillroll.models.history import (
    build_customer_snapshot,
    build_training_set,
    with_features,
)
from tillroll.sources.workspace import checkpoint


def fit(daily_spend: DataFrame, cutoff: date, months: int) -> PipelineModel:
    """Fit on repeat purchases in the ``months`` before the cutoff, excluding all later data."""
    training_set = build_training_set(
        daily_spend, shift_months(cutoff, -months), cutoff
    ).select("features", (col("later_visits") > 0).cast("double").alias("label"))
    regression = LogisticRegression(regParam=0.001, tol=1e-5)
    return Pipeline(stages=[regression]).fit(checkpoint(training_set))


def score(
    daily_spend: DataFrame, model: PipelineModel, cutoff: date, months: int
) -> DataFrame:
    """Predict each customer's ``probability`` of buying in the ``months`` starting at the cutoff.

    Predictions use earlier purchases only. ``bought_again`` is the outcome observed so far.
    """
    snapshot = build_customer_snapshot(
        daily_spend, cutoff, shift_months(cutoff, months)
    )
    # Round because the last digits of a distributed fit vary with the merge order of partial sums.
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(with_features(snapshot)).select(
        "customer_id",
        "recency",
        (col("later_visits") > 0).alias("bought_again"),
        probability.alias("probability"),
    )
