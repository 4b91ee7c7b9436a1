"""Revenue, profit, growth and price reports by product category."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    first,
    lag,
    lead,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from tillroll.functions.money import format_percent, ratio, rounded_ratio, sum_or_zero
from tillroll.functions.periods import format_month, month_start, trailing_months
from tillroll.operators.distribution import box_plot_stats, value_counts, zscore_bounds
from tillroll.operators.joins import lookup_join
from tillroll.operators.outliers import is_outside
from tillroll.operators.series import fill_gaps
from tillroll.operators.time_ranges import filter_created_between
from tillroll.shop.sales import monthly_category_totals, category_sales, with_product
from tillroll.sources.workspace import checkpoint, checkpoint_with_stats

Growth = Literal["lead", "lag"]


def daily_category_revenue(
    items: DataFrame, products: DataFrame, report_date: date, months: int
) -> DataFrame:
    """Return revenue per day and category with sales, for the months through ``report_date``."""
    return (
        _recent_daily_sales(items, products, report_date, months)
        .select(
            date_from_unix_date("period").cast("string").alias("dates"),
            col("category").alias("product_categories"),
            "revenue",
        )
        .orderBy("dates")
    )


def category_revenue_to_date(
    items: DataFrame, products: DataFrame, report_date: date, months: int
) -> DataFrame:
    """Return daily and cumulative revenue per category for every day of the trailing months."""
    start, _ = trailing_months(report_date, months)
    daily_sales = fill_gaps(
        _recent_daily_sales(items, products, report_date, months),
        by=["category"],
        period="period",
        first=unix_date(lit(start)),
        last=unix_date(lit(report_date)),
    )
    revenue = coalesce("revenue", lit(0))
    cumulative_window = Window.partitionBy("category").orderBy("period")
    return daily_sales.select(
        date_from_unix_date("period").alias("sale_day"),
        "category",
        revenue.alias("revenue"),
        F.sum(revenue).over(cumulative_window).alias("revenue_to_date"),
    )


def category_monthly_metrics(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    weighted: bool = True,
    growth: Growth = "lead",
) -> DataFrame:
    """Build the dashboard dataset: revenue (``tpv``), orders (``tpo``), cost, growth and profit.

    Returns one row per order month and category, counting every joined pair of item and order row.
    If ``weighted``, prices and costs are multiplied by the order row's stated item count. Growth is
    a string such as ``-12.5%``: ``lead`` measures it from the current row to the category's next,
    and ``lag`` from its previous row to the current one, even if the months are not consecutive.
    """
    if growth not in ("lead", "lag"):
        raise ValueError(f"growth must be 'lead' or 'lag', not {growth!r}")
    category_window = Window.partitionBy("category").orderBy("month")

    def format_growth(col_name: str) -> Column:
        if growth == "lead":
            earlier = col(col_name)
            later = lead(col_name).over(category_window)
        else:
            earlier = lag(col_name).over(category_window)
            later = col(col_name)
        return format_percent(later - earlier, earlier)

    profit = col("revenue") - col("cost")
    weight = col("stated_items" if weighted else "order_rows")
    return monthly_category_totals(items, products, orders, weight).select(
        format_month("month").alias("month"),
        date_format(month_start("month"), "yyyy").alias("year"),
        col("category").alias("product_category"),
        col("revenue").alias("tpv"),
        col("orders").alias("tpo"),
        col("cost").alias("total_cost"),
        format_growth("revenue").alias("revenue_growth"),
        format_growth("orders").alias("order_growth"),
        profit.alias("total_profit"),
        rounded_ratio(profit, col("cost")).alias("profit_to_cost_ratio"),
    )


def category_month_over_month(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return unweighted monthly category metrics with month-over-month and year-over-year growth.

    Growth is a percentage, and is null if the category has no row for the exact comparison month.
    """
    category_window = Window.partitionBy("category").orderBy("month")

    def compute_growth(col_name: str, lag_months: int) -> Column:
        earlier = first(col_name).over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(100 * (col(col_name) - earlier), earlier)

    dated_orders = orders.filter(col("created_at").isNotNull())
    return (
        monthly_category_totals(items, products, dated_orders, lit(1))
        .select(
            "month",
            "category",
            "revenue",
            col("cost").alias("total_cost"),
            (col("revenue") - col("cost")).alias("profit"),
            col("orders").alias("order_count"),
            compute_growth("revenue", 1).alias("revenue_growth"),
            compute_growth("orders", 1).alias("order_growth"),
            compute_growth("revenue", 12).alias("revenue_growth_yearly"),
        )
        .withColumn("month", format_month("month"))
    )


def category_price_outliers(
    items: DataFrame,
    products: DataFrame,
    iqr_multiplier: float = 1.5,
    z_threshold: float = 2,
) -> DataFrame:
    """Return sale price statistics per category, with IQR and z-score outlier counts."""
    prices = items.select("product_id", "sale_price").filter(
        col("sale_price").isNotNull()
    )
    # Wrap the category in a struct to make the joins below null-safe.
    category_prices = with_product(prices, products, "category").withColumn(
        "group", struct("category")
    )
    counts = checkpoint(value_counts(category_prices, "sale_price", ["group"]))
    price_stats = checkpoint_with_stats(
        box_plot_stats(counts, iqr_multiplier, ["group"]).join(
            zscore_bounds(counts, z_threshold, ["group"]), "group"
        )
    )

    def count_prices_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("frequency")))

    return (
        lookup_join(counts, price_stats, "group")
        .groupBy("group.category")
        .agg(
            F.sum("frequency").alias("item_count"),
            *[first(name).alias(name) for name in ("q1", "median", "q3")],
            first("mean").alias("mean_price"),
            first("stddev").alias("stddev_price"),
            count_prices_where(col("value") < col("min_value")).alias("below_fence"),
            count_prices_where(col("value") > col("max_value")).alias("above_fence"),
            count_prices_where(is_outside("value", col("low"), col("high"))).alias(
                "z_outliers"
            ),
        )
    )


def _recent_daily_sales(
    items: DataFrame, products: DataFrame, report_date: date, months: int
) -> DataFrame:
    """Return category sales for the trailing months, with days since the epoch as ``period``."""
    recent_items = filter_created_between(items, *trailing_months(report_date, months))
    return category_sales(recent_items, products, unix_date(to_date("created_at")))
