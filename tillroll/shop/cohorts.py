"""Cohort analysis. A cohort is the set of users whose first order falls in the same month.

``month_index`` counts calendar months, starting at 1 for the cohort month. Orders are reduced to
one row per user and month (or day) before any window function runs, so each user's partition is
bounded by the number of periods rather than the number of orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    first,
    lag,
    min_by,
    percentile,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
    year,
)

from tillroll.functions.money import format_percent, ratio, sum_or_zero
from tillroll.functions.periods import format_month, month_number, month_start
from tillroll.operators.joins import HotKeyDetector, lookup_join
from tillroll.shop.sales import catalogue, purchases, orders_with_values
from tillroll.sources.workspace import checkpoint

# Number of calendar months in the retention matrix, including the cohort month.
TRACKED_MONTHS = 4


def active_months(orders: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``month`` pairs that have an order."""
    return (
        purchases(orders)
        .select("user_id", month_number("created_at").alias("month"))
        .distinct()
    )


def with_cohort(user_months: DataFrame) -> DataFrame:
    """Add each user's ``cohort`` (their first active month) and the row's ``month_index``."""
    return user_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    ).withColumn("month_index", col("month") - col("cohort") + 1)


def cohort_cells(user_months: DataFrame, months: int | None = None) -> DataFrame:
    """Count active users as ``cnt`` per ``cohort`` and ``month_index``, up to index ``months``."""
    cohort_months = with_cohort(user_months)
    if months is not None:
        cohort_months = cohort_months.filter(col("month_index") <= months)
    return cohort_months.groupBy("cohort", "month_index").agg(count("*").alias("cnt"))


def cohort_matrix(cells: DataFrame, months: int) -> DataFrame:
    """Pivot cells to one row per ``cohort_date`` with count columns ``i1``, ``i2`` and so on."""
    counts = [
        sum_or_zero(when(col("month_index") == index, col("cnt"))).alias(f"i{index}")
        for index in range(1, months + 1)
    ]
    return cells.groupBy(format_month("cohort").alias("cohort_date")).agg(*counts)


def cohort_counts(orders: DataFrame, months: int = TRACKED_MONTHS) -> DataFrame:
    """Count each cohort's active users in each of its first ``months`` calendar months."""
    return cohort_matrix(cohort_cells(active_months(orders), months), months).orderBy(
        "cohort_date"
    )


def cohort_retention(orders: DataFrame, months: int = TRACKED_MONTHS) -> DataFrame:
    """Return :func:`cohort_counts` as percentages of cohort size. Future months show 0%."""
    counts = cohort_counts(orders, months)
    rates = [
        format_percent(col(name), col("i1")).alias(name) for name in counts.columns[1:]
    ]
    return counts.select("cohort_date", *rates)


def cohort_activity(orders: DataFrame, months: int | None = None) -> DataFrame:
    """Return retention in long format, with one row per cohort and month that has active users."""
    # Every user is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("cnt").over(Window.partitionBy("cohort"))
    return cohort_cells(active_months(orders), months).select(
        format_month("cohort").alias("cohort_date"),
        "month_index",
        "cnt",
        cohort_size.alias("cohort_size"),
        (col("cnt") / cohort_size).alias("share"),
    )


def cohort_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return revenue per cohort and month index, with cumulative revenue per user."""
    user_months = (
        orders_with_values(purchases(orders), items)
        .groupBy("user_id", month_number("created_at").alias("month"))
        .agg(F.sum("order_value").alias("revenue"))
    )
    cells = (
        with_cohort(user_months)
        .groupBy("cohort", "month_index")
        .agg(count("*").alias("users"), sum_or_zero("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort")
    return cells.select(
        format_month("cohort").alias("cohort_date"),
        "month_index",
        F.max("users").over(cohort_window).alias("cohort_size"),
        "revenue",
        F.sum("revenue")
        .over(cohort_window.orderBy("month_index"))
        .alias("cumulative_revenue"),
    ).withColumn("value_per_user", ratio(col("cumulative_revenue"), col("cohort_size")))


def cohort_retention_by_first_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    months: int = TRACKED_MONTHS,
) -> DataFrame:
    """Return retention counts by first-order year and acquisition category.

    The acquisition category is that of the highest-priced catalogue item in the user's first order,
    or null if there is none. Ties are broken by lowest order id and lowest product id.
    """
    sorted_months = sort_array(collect_set(month_number("created_at")))
    first_orders = checkpoint(
        purchases(orders)
        .groupBy("user_id")
        .agg(
            F.min(struct("created_at", "order_id")).order_id.alias("order_id"),
            F.slice(sorted_months, 1, months).alias("months"),
        )
    )
    line_items = items.select("order_id", "product_id", "sale_price")
    detector = HotKeyDetector(line_items, "order_id", "product_id")
    first_order_ids = first_orders.select("order_id").distinct()
    first_order_items = lookup_join(
        line_items, first_order_ids, "order_id", "left_semi", detector
    )
    price_desc_key = struct(
        col("sale_price").isNull(), -col("sale_price"), "product_id"
    )
    first_categories = (
        lookup_join(
            first_order_items,
            catalogue(products, "category"),
            "product_id",
            probe=detector,
        )
        .groupBy("order_id")
        .agg(min_by("category", price_desc_key).alias("first_category"))
    )
    buyers = lookup_join(first_orders, first_categories, "order_id", "left")
    buyers = buyers.withColumn("cohort", array_min("months"))
    retention_counts = [
        count_if(array_contains("months", col("cohort") + index - 1)).alias(f"i{index}")
        for index in range(2, months + 1)
    ]
    return buyers.groupBy(
        year(month_start("cohort")).alias("cohort_year"), "first_category"
    ).agg(count("*").alias("cohort_size"), *retention_counts)


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Return each cohort's repeat buyer count and statistics on the days between purchase dates.

    Gaps are whole days, so the date range bounds the distinct values that ``percentile`` buffers.
    """
    user_days = (
        purchases(orders)
        .select("user_id", to_date("created_at").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    visits = user_days.select(
        month_number(first("day").over(user_window)).alias("cohort"),
        row_number().over(user_window).alias("visit"),
        datediff("day", lag("day").over(user_window)).alias("gap"),
    )
    is_second_visit = col("visit") == 2
    return (
        visits.groupBy(col("cohort").alias("cohort_date"))
        .agg(
            count_if(col("visit") == 1).alias("cohort_size"),
            count_if(is_second_visit).alias("repeat_users"),
            percentile(when(is_second_visit, col("gap")), 0.5).alias(
                "median_first_gap"
            ),
            avg("gap").alias("mean_gap"),
            percentile("gap", 0.9).alias("p90_gap"),
        )
        .withColumn("cohort_date", format_month("cohort_date"))
    )
