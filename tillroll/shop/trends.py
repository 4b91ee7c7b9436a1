"""Seasonality and trend analysis of monthly sales by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    month,
    sequence,
)

from tillroll.functions.money import ratio
from tillroll.functions.periods import format_month, month_number, month_start
from tillroll.operators.series import fill_gaps
from tillroll.shop.sales import category_sales
from tillroll.sources.workspace import checkpoint


def category_seasonality(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a seasonal index of units sold per category and calendar month (1 is average).

    Uses the classical ratio-to-moving-average method. The trend is a centered 13-month moving
    average with half-weighted endpoints, which removes seasonality and preserves growth. The index
    is the mean ratio of units to trend over the ``years_used`` in which that ratio is defined.
    """
    sales = _monthly_sales(items, products)
    first_period = sales.agg(F.min("period")).scalar()
    last_period = sales.agg(F.max("period")).scalar()
    window = Window.partitionBy("category").orderBy("period")
    endpoint_sum = lag("units", 6).over(window) + lead("units", 6).over(window)
    interior_sum = F.sum("units").over(window.rowsBetween(-5, 5))
    return (
        fill_gaps(
            sales.drop("revenue"), ["category"], "period", first_period, last_period
        )
        .withColumn("ratio", ratio(24 * col("units"), endpoint_sum + 2 * interior_sum))
        .filter(col("ratio").isNotNull())
        .groupBy("category", month(month_start("period")).alias("month_id"))
        .agg(count("*").alias("years_used"), avg("ratio").alias("seasonal_index"))
    )


def category_revenue_forecast(
    items: DataFrame, products: DataFrame, horizon: int = 3
) -> DataFrame:
    """Forecast revenue per category for ``horizon`` months using a least-squares linear trend.

    A category's series runs from its first priced sale to the shop's latest month, with missing
    months treated as 0. Zeros contribute nothing to the closed-form sums, so no gap filling is
    needed, and the slope's numerator is exact.
    """
    sales = _monthly_sales(items.filter(col("sale_price").isNotNull()), products)
    sums = sales.groupBy("category").agg(
        F.min("period").alias("first"),
        F.sum("revenue").alias("sum_y"),
        F.sum(col("period") * col("revenue")).alias("sum_xy"),
    )
    first, last = col("first"), col("last")
    num_months = last - first + 1
    co_moment = 2 * col("sum_xy") - (first + last) * col("sum_y")
    slope = coalesce(ratio(6 * co_moment, F.pow(num_months, 3) - num_months), lit(0.0))
    forecast = ratio(col("sum_y"), num_months) + slope * (
        col("period") - (first + last) / 2
    )
    return (
        sums.withColumn("last", sales.agg(F.max("period")).scalar())
        .withColumn("period", explode(sequence(last + 1, last + horizon, lit(1))))
        .select(
            "category",
            format_month("period").alias("month"),
            forecast.alias("forecast"),
            slope.alias("slope"),
            num_months.alias("months_fitted"),
        )
    )


def _monthly_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    dated_items = items.filter(col("created_at").isNotNull())
    return checkpoint(category_sales(dated_items, products, month_number("created_at")))
