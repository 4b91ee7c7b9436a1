"""Point-in-time customer features and outcome labels.

The customer models are trained on features as of an earlier date, with labels from the period that
followed, and are then applied to current features.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, lit, log, log1p, when

from tillroll.customers.metrics import get_sale_lines
from tillroll.functions.money import sum_or_zero


def purchase_days(lines: DataFrame) -> DataFrame:
    """Aggregate ``spend`` by customer and ``order_date``.

    Lines without a customer or a date are dropped. One row per day limits downstream skew, even
    for a walk-in account.
    """
    return (
        get_sale_lines(lines)
        .filter(col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("sales").alias("spend"))
    )


def build_customer_snapshot(
    daily_spend: DataFrame, as_of: date, until: date
) -> DataFrame:
    """Return one row per customer with a purchase before ``as_of``.

    ``recency`` and ``tenure`` are the days since their last and first purchase, ``visits`` counts
    their purchase days and ``spend`` is their total spend. ``later_visits`` and ``later_spend`` are
    the outcomes from ``as_of`` (inclusive) to ``until`` (exclusive).
    """
    is_past = col("order_date") < as_of
    past_order_date = when(is_past, col("order_date"))
    return (
        daily_spend.filter(col("order_date") < until)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(past_order_date)).alias("recency"),
            datediff(lit(as_of), F.min(past_order_date)).alias("tenure"),
            count_if(is_past).alias("visits"),
            sum_or_zero(when(is_past, col("spend"))).cast("double").alias("spend"),
            count_if(~is_past).alias("later_visits"),
            sum_or_zero(when(~is_past, col("spend")))
            .cast("double")
            .alias("later_spend"),
        )
        .filter(col("visits") > 0)
    )


def build_training_set(daily_spend: DataFrame, as_of: date, until: date) -> DataFrame:
    """Return the output of :func:`build_customer_snapshot` with features and a weak prior.

    The prior is two synthetic customers with identical features, only one of whom buys again. Like
    pseudocounts in Laplace smoothing, they keep the fit well defined when all real customers have
    the same outcome or the history is too short to contain any. Their effect is negligible on a
    real customer base.
    """
    prior_rows = daily_spend.sparkSession.range(0, 2, numPartitions=1).select(
        lit(90).alias("recency"),
        lit(365).alias("tenure"),
        lit(2).alias("visits"),
        col("id").alias("later_visits"),
    )
    return with_features(
        build_customer_snapshot(daily_spend, as_of, until).unionByName(
            prior_rows, allowMissingColumns=True
        )
    )


def with_features(customers: DataFrame) -> DataFrame:
    """Add a ``features`` vector derived from each customer's recency, tenure and visit count."""
    recency = col("recency")
    tenure = col("tenure")
    visits = col("visits")
    # Visits expected since the last purchase at the customer's own rate: inactivity is a stronger
    # churn signal for a weekly buyer than for a yearly one.
    missed_visits = recency * visits / (tenure - recency + 90)
    features = [
        log(recency),
        log(tenure),
        log(visits),
        recency / tenure,
        log1p(missed_visits),
    ]
    return customers.withColumn("features", array_to_vector(array(*features)))
