"""Per-customer RFM metrics: recency ``r`` (days), frequency ``f`` (orders), monetary value ``m``.

Recency is measured relative to the run date, which defaults to today.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_date,
    datediff,
    lit,
    to_date,
)

from tillroll.functions.money import sum_or_zero, to_money
from tillroll.shop.sales import purchases, orders_with_values


def get_sale_lines(ledger_df: DataFrame) -> DataFrame:
    """Return ledger lines with a non-null ``customer_id``, with ``sales`` exact to the cent."""
    valid_df = ledger_df.filter(col("customer_id").isNotNull())
    return valid_df.withColumn("sales", to_money(col("sales")))


def compute_ledger_metrics(
    ledger_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute RFM metrics for every customer in the ledger.

    ``r`` is null for a customer with no order dates, and ``m`` for one with no sales amounts.
    Spark counts distinct orders by first grouping on customer and order, which distributes a
    skewed key, such as a walk-in account, across all tasks.
    """
    return (
        get_sale_lines(ledger_df)
        .groupBy("customer_id")
        .agg(
            _days_since(F.max("order_date"), run_date).alias("r"),
            count_distinct("order_id").alias("f"),
            F.sum("sales").alias("m"),
        )
    )


def compute_complete_metrics(
    ledger_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute ledger RFM metrics, dropping customers with null recency or monetary value."""
    return compute_ledger_metrics(ledger_df, run_date).dropna(subset=["r", "m"])


def rfm_metrics(
    customers_df: DataFrame, ledger_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute RFM metrics for every customer in ``customers_df`` who has sales.

    Duplicate customer rows multiply ``m``, matching the fan-out of a direct join: a customer who
    appears twice has twice the monetary value. Both sides are aggregated to one row per customer
    before the join.
    """
    customer_counts_df = customers_df.groupBy("customer_id").agg(
        count("*").alias("listings")
    )
    return (
        compute_ledger_metrics(ledger_df, run_date)
        .join(customer_counts_df, "customer_id")
        .select("customer_id", "r", "f", (col("m") * col("listings")).alias("m"))
    )


def compute_shop_user_metrics(
    orders_df: DataFrame, items_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute RFM metrics for online shop buyers. Orders without items count as zero-value."""
    return (
        orders_with_values(purchases(orders_df), items_df)
        .groupBy("user_id")
        .agg(
            _days_since(F.max("created_at"), run_date).alias("r"),
            count("*").alias("f"),
            sum_or_zero("order_value").alias("m"),
        )
    )


def _days_since(timestamp: Column, run_date: date | None) -> Column:
    return datediff(
        current_date() if run_date is None else lit(run_date), to_date(timestamp)
    )
