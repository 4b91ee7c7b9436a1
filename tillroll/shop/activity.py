"""Monthly and daily active buyer metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from tillroll.functions.periods import format_month, month_number
from tillroll.operators.series import fill_gaps
from tillroll.shop.cohorts import active_months
from tillroll.shop.sales import purchases


def monthly_buyer_lifecycle(orders: DataFrame) -> DataFrame:
    """Count new, retained, returning and lost (churned) buyers per month.

    Retained buyers also purchased in the previous month; lost buyers purchased in the previous
    month but not in the current one.
    """
    month = col("month")
    user_window = Window.partitionBy("user_id").orderBy("month")
    prev_month = lag(month).over(user_window)
    next_month = lead(month).over(user_window)
    active_status = when(prev_month.isNull(), "new").when(
        prev_month == month - 1, "retained"
    )
    user_months = active_months(orders).select(
        month,
        active_status.otherwise("returning").alias("arrival"),
        when(~next_month.eqNullSafe(month + 1), "lost").alias("departure"),
    )
    events = user_months.select(
        inline(
            array(
                struct(month.alias("month_year"), col("arrival").alias("kind")),
                struct((month + 1).alias("month_year"), col("departure").alias("kind")),
            )
        )
    )
    latest_month = purchases(orders).agg(month_number(F.max("created_at"))).scalar()
    statuses = ("new", "retained", "returning", "lost")
    return (
        events.filter(col("kind").isNotNull() & (col("month_year") <= latest_month))
        .groupBy("month_year")
        .agg(
            count_if(col("kind") != "lost").alias("active_users"),
            *[
                count_if(col("kind") == status).alias(f"{status}_users")
                for status in statuses
            ],
        )
        .withColumn("month_year", format_month("month_year"))
    )


def trailing_active_buyers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute exact daily distinct buyer counts over each rolling window in ``window_days``.

    A purchase starts an active interval that ends when the window expires or the buyer purchases
    again. A buyer's intervals never overlap, so the daily count is a running sum of +1 at each
    interval start and -1 at each end. This avoids exploding orders into one row per covered day.
    """
    purchase_days = purchases(orders).select(
        "user_id", unix_date(to_date("created_at")).alias("day")
    )
    first_day = purchase_days.agg(F.min("day")).scalar()
    last_day = purchase_days.agg(F.max("day")).scalar()
    day, buyers = col("day"), col("buyers")
    next_purchase_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    intervals = (
        purchase_days.distinct()
        .withColumn("length", least(next_purchase_day - day, lit(max(window_days))))
        .groupBy(day, "length")
        .agg(count("*").alias("buyers"))
        .withColumn("span", explode(lit(list(window_days))))
    )

    def build_event(event_day: Column, delta: Column) -> Column:
        return struct(event_day.alias("day"), delta.alias("change"))

    events = array(
        build_event(day, buyers), build_event(day + least("length", "span"), -buyers)
    )
    daily_deltas = (
        intervals.select("span", inline(events))
        .groupBy("span", day)
        .agg(F.sum("change").alias("change"))
        .filter(day <= last_day)
    )
    return (
        fill_gaps(daily_deltas, ["span"], "day", first_day, last_day)
        .withColumn(
            "buyers", F.sum("change").over(Window.partitionBy("span").orderBy(day))
        )
        .groupBy(date_from_unix_date(day).alias("report_day"))
        .agg(
            *[
                F.sum(when(col("span") == n, buyers)).alias(f"buyers_{n}d")
                for n in window_days
            ]
        )
    )
