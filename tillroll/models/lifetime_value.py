"""Forecast each customer's spend over the next twelve months.

The forecast is expected visits times spend per visit. Visits come from a Poisson regression that
adjusts the customer's historical purchase rate for churn signals. Spend per visit is the customer's
average, shrunk towards the median when they have few visits. Customers without a dated sale get the
average spend, over the last twelve months, of customers who had no sale before that period.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from tillroll.functions.periods import shift_months
from tillroll.models.history import (
    build_customer_snapshot,
    build_training_set,
    with_features,
)
from tillroll.models.storage import load_metrics, load_model, save_model
from tillroll.operators.ranking import with_tiles
from tillroll.sources.workspace import checkpoint

HORIZON_MONTHS = 12

# Smoothing weight of the median spend per visit, as an equivalent number of visits.
_PRIOR_VISITS = 1

# Added to every tenure, so that a single purchase yesterday does not imply a daily purchase rate.
_PRIOR_DAYS = 180


@dataclass(frozen=True)
class SpendModel:
    """A visit count regression, the median spend per visit and the annual new-customer spend."""

    visits: PipelineModel
    typical_visit: float
    newcomer_spend: float

    def save(self, spark: SparkSession, path: str) -> "SpendModel":
        """Save this model as the current version at ``path`` and return the reloaded model."""
        metrics = {
            "typical_visit": self.typical_visit,
            "newcomer_spend": self.newcomer_spend,
        }
        save_model(spark, self.visits, path, **metrics)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpendModel":
        """Load the latest model saved at ``path``."""
        return cls(load_model(spark, path), **load_metrics(spark, path))


def fit(daily_spend: DataFrame, customers: DataFrame, run_date: date) -> SpendModel:
    """Fit on the twelve months before ``run_date``. ``customers`` has one row per customer."""
    year_before = shift_months(run_date, -HORIZON_MONTHS)
    training_set = _with_purchase_rate(
        build_training_set(daily_spend, year_before, run_date)
    )
    # Without weights, a few accounts that buy every day would dominate the fit.
    weight = 1 / (1 + exp("log_pace"))
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="later_visits",
        offsetCol="log_pace",
        weightCol="weight",
        regParam=0.001,
        tol=1e-4,
    )
    columns = ["features", "later_visits", "log_pace", weight.alias("weight")]
    visits_model = Pipeline(stages=[regression]).fit(
        checkpoint(training_set.select(*columns))
    )

    histories = customers.join(
        build_customer_snapshot(daily_spend, run_date, run_date), "customer_id", "left"
    )
    is_new_customer = coalesce(
        col("tenure") <= (run_date - year_before).days, lit(True)
    )
    median_visit_spend, new_customer_spend = histories.agg(
        percentile_approx(col("spend") / col("visits"), 0.5),
        avg(when(is_new_customer, coalesce("spend", lit(0.0)))),
    ).first()
    return SpendModel(
        visits_model, median_visit_spend or 0.0, max(new_customer_spend or 0.0, 0.0)
    )


def predict(
    daily_spend: DataFrame, customers: DataFrame, model: SpendModel, run_date: date
) -> DataFrame:
    """Return each customer's purchase metrics as of ``run_date`` and their ``predicted_spend``.

    Without purchase history, ``visits`` is 0 and ``expected_visits`` is null. ``later_spend`` is a
    past buyer's actual spend in the forecast period, as far as data is available. The forecast does
    not depend on it, and is never negative.
    """
    snapshot = build_customer_snapshot(
        daily_spend, run_date, shift_months(run_date, HORIZON_MONTHS)
    )
    smoothed_spend = col("spend") + _PRIOR_VISITS * model.typical_visit
    spend_per_visit = greatest(
        smoothed_spend / (col("visits") + _PRIOR_VISITS), lit(0.0)
    )
    forecasts = model.visits.transform(
        _with_purchase_rate(with_features(snapshot))
    ).select(
        "customer_id",
        "recency",
        "visits",
        "spend",
        F.round("prediction", 4).alias("expected_visits"),
        F.round(col("prediction") * spend_per_visit, 2).alias("predicted_spend"),
        "later_spend",
    )
    cold_start_defaults = {
        "visits": 0,
        "spend": 0,
        "predicted_spend": round(model.newcomer_spend, 2),
    }
    return customers.join(forecasts, "customer_id", "left").fillna(cold_start_defaults)


def build_calibration_table(forecasts: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compare past buyers' predicted and actual spend by quantile, highest predictions first."""
    buyers = forecasts.filter(col("visits") > 0)
    ranked = with_tiles(
        buyers, {"decile": -col("predicted_spend")}, "customer_id", num_buckets
    )
    absolute_error = F.abs(col("predicted_spend") - col("later_spend"))
    return (
        ranked.groupBy("decile")
        .agg(
            count("*").alias("customers"),
            F.round(F.sum("predicted_spend"), 2).alias("predicted_spend"),
            F.round(F.sum("later_spend"), 2).alias("actual_spend"),
            F.round(avg(absolute_error), 2).alias("mean_absolute_error"),
        )
        .orderBy("decile")
    )


def _with_purchase_rate(customers: DataFrame) -> DataFrame:
    visits_per_year = 365 * col("visits") / (col("tenure") + _PRIOR_DAYS)
    return customers.withColumn("log_pace", log(visits_per_year))
