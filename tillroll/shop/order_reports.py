"""Monthly order volume and order value reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillroll.functions.money import rounded_ratio, sum_or_zero
from tillroll.functions.periods import format_month, month_number
from tillroll.operators.joins import lookup_join
from tillroll.operators.outliers import iqr_outliers
from tillroll.operators.time_ranges import filter_created_between
from tillroll.shop.sales import order_totals, order_values, orders_with_values
from tillroll.sources.workspace import checkpoint


def monthly_users_orders(
    orders: DataFrame,
    status: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Count distinct buyers and orders per month, optionally filtered by status and date range.

    Rows are filtered independently, so an order counts if any of its rows has the status. Without
    a date range, rows with a null timestamp are grouped under a null month.
    """
    filtered_orders = filter_created_between(orders, start, end)
    if status is not None:
        filtered_orders = filtered_orders.filter(col("status") == status)
    return _aggregate_by_month(
        filtered_orders,
        total_user=count_distinct("user_id"),
        total_order=count_distinct("order_id"),
    )


def monthly_order_value(
    items: DataFrame,
    orders: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return distinct buyers and the mean of ``sale_price * num_of_item`` per order month.

    The mean is over all joined pairs of item and order row, so large orders carry more weight; see
    :func:`monthly_value_per_order` for plain revenue per order. Orders without items are excluded.
    """
    dated_orders = filter_created_between(orders, start, end).filter(
        col("created_at").isNotNull()
    )
    weighted_price_sum = F.sum(col("order_value") * col("num_of_item"))
    match_count = F.sum(when(col("num_of_item").isNotNull(), col("priced_items")))
    return _aggregate_by_month(
        lookup_join(dated_orders, order_totals(items), "order_id"),
        distinct_users=count_distinct("user_id"),
        average_order_value=rounded_ratio(weighted_price_sum, match_count),
    )


def monthly_value_per_order(
    items: DataFrame,
    orders: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return monthly buyers, orders, revenue and revenue per order, for orders that have items."""
    dated_orders = filter_created_between(orders, start, end).filter(
        col("created_at").isNotNull()
    )
    return _aggregate_by_month(
        orders_with_values(dated_orders, items, "inner"),
        distinct_users=count_distinct("user_id"),
        order_count=count("*"),
        revenue=sum_or_zero("order_value"),
        average_order_value=rounded_ratio(sum_or_zero("order_value"), count("*")),
    )


def order_value_outliers(items: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return orders whose value lies outside the exact IQR fences of all order values."""
    return iqr_outliers(checkpoint(order_values(items)), "order_value", iqr_multiplier)


def _aggregate_by_month(df: DataFrame, **metrics: Column) -> DataFrame:
    return (
        df.groupBy(month_number("created_at").alias("month"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(format_month("month").alias("month_year"), *metrics)
        .orderBy("month_year")
    )
