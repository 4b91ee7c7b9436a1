"""Joins of order items to products and orders, shared by the shop reports.

The reports are defined in terms of plain joins, where every match counts: a duplicated order row
doubles its items. These functions produce the same results without the join fan-out. They
pre-aggregate before joining, so that neither a best-selling product nor an order id duplicated on
both sides can inflate a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.periods import month_number
from tillroll.operators.joins import HotKeyDetector, lookup_join, partition_unless_hot
from tillroll.operators.partitions import task_count


def catalogue(products: DataFrame, *columns: str) -> DataFrame:
    """Select the given product columns, keyed by ``product_id``."""
    return products.select(col("id").alias("product_id"), *columns)


def with_product(items: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Add the given product columns to items, dropping items with no matching product."""
    return lookup_join(items, catalogue(products, *columns), "product_id")


def purchases(orders: DataFrame) -> DataFrame:
    """Return order rows with a non-null ``user_id`` and ``created_at``, regardless of status."""
    return orders.filter(col("user_id").isNotNull() & col("created_at").isNotNull())


def product_sales(
    items: DataFrame,
    products: DataFrame,
    period: Column,
    *columns: str,
    tasks: int | None = None
) -> DataFrame:
    """Aggregate ``units`` and ``revenue`` per ``period`` and catalogue product.

    The result includes the given product columns. If ``tasks`` is set, the aggregated rows, which
    have no hot product keys, are repartitioned into that many partitions.
    """
    sales = items.groupBy(period.alias("period"), "product_id").agg(
        count("*").alias("units"), F.sum("sale_price").alias("revenue")
    )
    if tasks is not None:
        sales = sales.repartition(tasks, "product_id")
    return sales.join(catalogue(products, *columns), "product_id")


def category_sales(items: DataFrame, products: DataFrame, period: Column) -> DataFrame:
    """Aggregate ``units`` and ``revenue`` per ``period`` and ``category``."""
    return (
        product_sales(items, products, period, "category")
        .groupBy("period", "category")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate ``order_value`` (null if unpriced) and ``priced_items`` per ``order_id``."""
    return (
        items.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("sale_price").alias("order_value"),
            count("sale_price").alias("priced_items"),
        )
    )


def order_values(items: DataFrame) -> DataFrame:
    """Return the ``order_value`` of each ``order_id`` with at least one priced item."""
    return order_totals(items.filter(col("sale_price").isNotNull())).drop(
        "priced_items"
    )


def orders_with_values(
    orders: DataFrame, items: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each distinct ``(order_id, user_id, created_at)`` with its ``order_value``.

    Duplicate order rows count once. ``how="inner"`` excludes orders without items.
    """
    order_rows = orders.select("order_id", "user_id", "created_at")
    # Deduplicate after the join to reuse its shuffle.
    return lookup_join(
        order_rows, order_totals(items).drop("priced_items"), "order_id", how
    ).distinct()


def order_categories(
    items: DataFrame, products: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Sum the ``revenue`` and ``cost`` of catalogue items per ``order_id`` and ``category``."""
    order_lines = items.select("order_id", "product_id", "sale_price").dropna(
        subset="order_id"
    )
    detector = HotKeyDetector(order_lines, "product_id", "order_id")
    return (
        lookup_join(
            order_lines,
            catalogue(products, "category", "cost"),
            "product_id",
            probe=detector,
        )
        .transform(partition_unless_hot, "order_id", detector, tasks)
        .groupBy("order_id", "category")
        .agg(F.sum("sale_price").alias("revenue"), F.sum("cost").alias("cost"))
    )


def order_months(orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Count ``order_rows`` and sum ``stated_items`` per ``order_id`` and ``month``."""
    return (
        partition_unless_hot(orders, "order_id", tasks=tasks)
        .groupBy("order_id", month_number("created_at").alias("month"))
        .agg(count("*").alias("order_rows"), F.sum("num_of_item").alias("stated_items"))
    )


def monthly_category_totals(
    items: DataFrame, products: DataFrame, orders: DataFrame, weight: Column
) -> DataFrame:
    """Aggregate ``revenue``, ``cost`` and distinct ``orders`` per order ``month`` and ``category``.

    Each item is weighted by ``weight`` in every month in which its order has a row. The weight
    expression may reference the columns of :func:`order_months`.
    """
    tasks = task_count(items, orders)
    return (
        order_categories(items, products, tasks)
        .join(order_months(orders, tasks), "order_id")
        .groupBy("month", "category")
        .agg(
            F.sum(col("revenue") * weight).alias("revenue"),
            F.sum(col("cost") * weight).alias("cost"),
            count("*").alias("orders"),
        )
    )
