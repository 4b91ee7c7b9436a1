"""End-to-end shop analysis pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from tillroll.defaults import PERIOD_END, REPORT_DATE, REPORT_MONTHS
from tillroll.plans.outputs import Output, Run
from tillroll.shop.category_reports import (
    category_monthly_metrics,
    daily_category_revenue,
)
from tillroll.shop.cohorts import cohort_retention
from tillroll.shop.order_reports import monthly_order_value, monthly_users_orders
from tillroll.shop.product_reports import monthly_product_profit_rank
from tillroll.shop.user_reports import age_extreme_counts
from tillroll.sources.catalog import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    validate_schemas,
    read_tables,
)

REQUIRED_COLUMNS = {
    USERS: ("gender", "age"),
    PRODUCTS: ("id", "name", "category", "cost"),
    ORDERS: ("order_id", "user_id", "created_at", "num_of_item"),
    ITEMS: ("order_id", "product_id", "created_at", "sale_price"),
}


def shop_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    end: date = PERIOD_END,
) -> DataFrame:
    """Validate the shop schemas, save the seven standard reports and return their control totals.

    Each report is written atomically to its own subdirectory of ``output_dir``.
    A rerun builds only the missing reports, or rebuilds all of them if an input file has changed.
    """
    validate_schemas(spark, data_dir, REQUIRED_COLUMNS)
    run = Run.over(spark, data_dir, REQUIRED_COLUMNS, output_dir)
    users, products, orders, items = read_tables(
        spark, data_dir, USERS, PRODUCTS, ORDERS, ITEMS
    )
    reports = [
        Output(
            "monthly_users_orders",
            lambda: monthly_users_orders(orders),
            col("total_order"),
        ),
        Output(
            "monthly_order_value",
            lambda: monthly_order_value(items, orders, end=end),
            col("average_order_value"),
            settings=f"end {end}",
        ),
        Output(
            "age_extreme_counts", lambda: age_extreme_counts(users), col("user_count")
        ),
        Output(
            "monthly_product_profit_rank",
            lambda: monthly_product_profit_rank(items, products),
            col("sales"),
        ),
        Output(
            "daily_category_revenue",
            lambda: daily_category_revenue(items, products, report_date, REPORT_MONTHS),
            col("revenue"),
            settings=f"report date {report_date}",
        ),
        Output(
            "category_monthly_metrics",
            lambda: category_monthly_metrics(items, products, orders),
            col("tpv"),
        ),
        Output(
            "cohort_retention",
            lambda: cohort_retention(orders),
            replace("i2", lit("%")),
        ),
    ]
    run.save(*reports)
    return run.control_totals(*reports)
