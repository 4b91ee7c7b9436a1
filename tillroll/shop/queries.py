"""Entry points that run the shop's reports on the tables in a data directory.

Each function reads its tables, calls the operator of the same name and casts money to doubles.
Those that write output take an ``output_dir``, by default a new folder in the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import PERIOD_END, PERIOD_START, REPORT_DATE, REPORT_MONTHS
from tillroll.functions.money import decimals_as_doubles
from tillroll.shop import (
    activity,
    audit,
    baskets,
    category_reports,
    cohorts,
    growth_drivers,
    order_reports,
    product_reports,
    sales_table,
    sketches,
    trends,
    user_reports,
)
from tillroll.sources.catalog import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    read_table,
    read_tables,
)
from tillroll.sources.saved import SavedTables, save_table
from tillroll.sources.workspace import cached, resolve_output_dir


def monthly_users_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers and orders per month, across all statuses."""
    return order_reports.monthly_users_orders(read_table(spark, data_dir, ORDERS))


def monthly_completed_orders(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Count distinct buyers and completed orders per month of the reporting period."""
    orders = read_table(spark, data_dir, ORDERS)
    return order_reports.monthly_users_orders(orders, "Complete", start, end)


def monthly_order_value(
    spark: SparkSession, data_dir: str, end: date = PERIOD_END
) -> DataFrame:
    """Return distinct buyers and item-weighted average order value per month."""
    items, orders = read_tables(spark, data_dir, ITEMS, ORDERS)
    return decimals_as_doubles(
        order_reports.monthly_order_value(items, orders, end=end)
    )


def monthly_value_per_order(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return buyers, orders and revenue per order for each month of the reporting period."""
    items, orders = read_tables(spark, data_dir, ITEMS, ORDERS)
    return decimals_as_doubles(
        order_reports.monthly_value_per_order(items, orders, start, end)
    )


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose value lies outside the exact IQR fences."""
    items = read_table(spark, data_dir, ITEMS)
    return decimals_as_doubles(order_reports.order_value_outliers(items))


def age_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the youngest and oldest users of each gender."""
    return user_reports.age_extremes(read_table(spark, data_dir, USERS))


def age_extreme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the youngest and oldest users of each gender."""
    return user_reports.age_extreme_counts(read_table(spark, data_dir, USERS))


def top_categories_by_gender_age(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top categories by revenue for each gender and ten-year age band."""
    tables = read_tables(spark, data_dir, USERS, ORDERS, ITEMS, PRODUCTS)
    return decimals_as_doubles(user_reports.top_categories_by_gender_age(*tables, top))


def lapsed_users(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Return registered users without a recent order, for a win-back campaign."""
    users, orders = read_tables(spark, data_dir, USERS, ORDERS)
    return user_reports.lapsed_users(users, orders, report_date, months)


def monthly_product_profit_rank(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the least profitable products of each month."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    return decimals_as_doubles(
        product_reports.monthly_product_profit_rank(items, products, top)
    )


def monthly_top_profit_products(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the most profitable products of each month."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    ranked = product_reports.monthly_product_profit_rank(
        items, products, top, descending=True
    )
    return decimals_as_doubles(ranked)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    return decimals_as_doubles(product_reports.product_abc_classes(items, products))


def product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs frequently bought together, with confidence and lift."""
    return baskets.product_pairs(read_table(spark, data_dir, ITEMS), min_baskets)


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Return all sets of categories that frequently occur in the same order."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    return baskets.frequent_category_sets(items, products, min_support)


def daily_category_revenue(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Return revenue per day and category over the months up to the report date."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    report = category_reports.daily_category_revenue(
        items, products, report_date, months
    )
    return decimals_as_doubles(report)


def category_revenue_to_date(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Return cumulative revenue per category for every day of the months up to the report date."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    report = category_reports.category_revenue_to_date(
        items, products, report_date, months
    )
    return decimals_as_doubles(report)


def category_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weighted: bool = True,
    growth: category_reports.Growth = "lead",
) -> DataFrame:
    """Save and return the dashboard dataset of revenue, orders, cost, growth and profit."""
    tables = read_tables(spark, data_dir, ITEMS, PRODUCTS, ORDERS)
    dataset = category_reports.category_monthly_metrics(*tables, weighted, growth)
    return save_table(
        decimals_as_doubles(dataset), resolve_output_dir(spark, output_dir)
    )


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted monthly revenue and profit per category, with monthly and yearly growth."""
    tables = read_tables(spark, data_dir, ITEMS, PRODUCTS, ORDERS)
    return decimals_as_doubles(category_reports.category_month_over_month(*tables))


def category_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly category revenue change into volume, mix, price, new and lost products."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    return decimals_as_doubles(growth_drivers.category_growth_drivers(items, products))


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale price statistics per category, with IQR and z-score outlier counts."""
    items, products = read_tables(spark, data_dir, ITEMS, PRODUCTS)
    return decimals_as_doubles(
        category_reports.category_price_outliers(items, products)
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seasonal index of units sold for each category and calendar month."""
    return trends.category_seasonality(*read_tables(spark, data_dir, ITEMS, PRODUCTS))


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each category's monthly revenue from its linear trend."""
    return trends.category_revenue_forecast(
        *read_tables(spark, data_dir, ITEMS, PRODUCTS), horizon
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, months: int = cohorts.TRACKED_MONTHS
) -> DataFrame:
    """Return each monthly cohort's retention rates over its first ``months`` calendar months."""
    return cohorts.cohort_retention(read_table(spark, data_dir, ORDERS), months)


def cohort_counts(
    spark: SparkSession, data_dir: str, months: int = cohorts.TRACKED_MONTHS
) -> DataFrame:
    """Return the retention matrix as user counts, showing the sample size behind each rate."""
    return cohorts.cohort_counts(read_table(spark, data_dir, ORDERS), months)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per cohort and month index."""
    return cohorts.cohort_activity(read_table(spark, data_dir, ORDERS))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per cohort and month index, with cumulative revenue per user."""
    orders, items = read_tables(spark, data_dir, ORDERS, ITEMS)
    return decimals_as_doubles(cohorts.cohort_revenue(orders, items))


def cohort_retention_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four-month retention by the buyer's acquisition category."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    return cohorts.cohort_retention_by_first_category(*tables)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's repeat buyer count and statistics on the days between purchases."""
    return cohorts.repeat_purchase_gaps(read_table(spark, data_dir, ORDERS))


def monthly_buyer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned buyers per month."""
    return activity.monthly_buyer_lifecycle(read_table(spark, data_dir, ORDERS))


def trailing_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct buyer counts over the trailing 1, 7, 30 and 90 days, for every day."""
    return activity.trailing_active_buyers(read_table(spark, data_dir, ORDERS))


def shop_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the clean sales table and a ``quarantine`` of invalid items, and return their union."""
    tables = SavedTables(spark, resolve_output_dir(spark, output_dir))
    inputs = read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS, USERS)
    with cached(sales_table.sales_rows(*inputs)) as sales:
        is_accepted = sales.outcome == sales_table.ACCEPTED
        tables.replace(sales.filter(is_accepted))
        tables.replace(sales.filter(~is_accepted), "quarantine")
    tables.commit()
    return tables.read().unionByName(tables.read("quarantine"))


def shop_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, unmatched keys and missing values in the shop's tables."""
    return audit.shop_integrity_audit(
        *read_tables(spark, data_dir, USERS, PRODUCTS, ORDERS, ITEMS)
    )


def order_item_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stated item count differs from their actual item count."""
    return audit.order_item_count_mismatches(
        *read_tables(spark, data_dir, ORDERS, ITEMS)
    )


def monthly_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dashboard revenue with item revenue for each month."""
    tables = read_tables(spark, data_dir, ITEMS, PRODUCTS, ORDERS)
    return decimals_as_doubles(audit.monthly_revenue_reconciliation(*tables))


def approx_buyer_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches, and estimate buyers and orders per month, year and all time."""
    monthly = sketches.monthly_buyer_sketches(read_table(spark, data_dir, ORDERS))
    return sketches.roll_up_buyer_sketches(
        save_table(monthly, resolve_output_dir(spark, output_dir))
    )


def approx_order_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, 99th percentile and IQR fences of order value."""
    return sketches.approx_order_value_fences(read_table(spark, data_dir, ITEMS))


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return each year's best-selling products, with approximate unit counts."""
    return sketches.approx_best_sellers(read_table(spark, data_dir, ITEMS), min_share)
