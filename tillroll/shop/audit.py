"""Data quality checks for issues in the shop's tables that silently distort its reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.periods import format_month, month_number
from tillroll.operators.joins import HotKeyDetector, partition_unless_hot
from tillroll.operators.partitions import task_count
from tillroll.shop.sales import order_months, order_totals, product_sales, with_product


def shop_integrity_audit(
    users: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Run twelve checks that count rows with duplicate keys, unmatched keys or missing values.

    Each check name is prefixed with the table whose rows it counts. Null keys count as unmatched.
    Referential integrity is checked on per-key counts rather than with row-level joins.
    """
    by_order = _key_counts(
        orders=orders.select("order_id"), items=items.select("order_id")
    )
    by_user = _key_counts(orders=orders.select("user_id"), users=users.select("id"))
    by_product = _key_counts(
        items=items.select("product_id"), products=products.select("id")
    )
    by_item = _key_counts(items=items.select("id"))
    null_time_check = _condition_check(col("created_at").isNull())
    check_results = [
        _run_checks(
            by_order,
            orders_repeated_id=_duplicate_key_check("orders"),
            orders_without_items=_unmatched_key_check("orders", "items"),
            items_unknown_order=_unmatched_key_check("items", "orders"),
        ),
        _run_checks(
            by_user, orders_unknown_user=_unmatched_key_check("orders", "users")
        ),
        _run_checks(
            by_product,
            items_unknown_product=_unmatched_key_check("items", "products"),
            products_never_sold=_unmatched_key_check("products", "items"),
        ),
        _run_checks(by_item, items_repeated_id=_duplicate_key_check("items")),
        _run_checks(orders, orders_null_time=null_time_check),
        _run_checks(
            items,
            items_null_time=null_time_check,
            items_null_price=_condition_check(col("sale_price").isNull()),
        ),
        _run_checks(
            products,
            products_null_cost=_condition_check(col("cost").isNull()),
            products_blank_category=_condition_check(
                coalesce("category", lit("")) == ""
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def order_item_count_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose stated item count differs from their actual number of distinct items.

    ``problem`` is ``no_order``, ``not_stated``, ``items_missing`` or ``items_extra``. If an order
    has multiple rows, the maximum stated count is used.
    """
    num_tasks = task_count(items, orders)
    expected_counts = (
        partition_unless_hot(orders, "order_id", tasks=num_tasks)
        .groupBy("order_id")
        .agg(F.max("num_of_item").alias("stated_items"), lit(True).alias("ordered"))
    )
    actual_counts = (
        items.filter(col("order_id").isNotNull())
        .transform(partition_unless_hot, "order_id", tasks=num_tasks)
        .groupBy("order_id")
        .agg(count_distinct("id").alias("found_items"))
    )
    mismatch_reason = (
        when(col("ordered").isNull(), "no_order")
        .when(col("stated_items").isNull(), "not_stated")
        .when(col("found_items") < col("stated_items"), "items_missing")
        .when(col("found_items") > col("stated_items"), "items_extra")
    )
    return (
        expected_counts.join(actual_counts, "order_id", "full")
        .fillna({"found_items": 0})
        .select(
            "order_id", "stated_items", "found_items", mismatch_reason.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def monthly_revenue_reconciliation(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue between the item reports and the dashboard, step by step.

    ``by_item_time`` is the revenue of catalogue items by item month. ``by_order_time`` attributes
    it to the order month, ``with_repeats`` counts it again for each duplicate order row, and
    ``weighted`` multiplies it by the stated item count, as the dashboard does.
    """
    by_item = product_sales(items, products, month_number("created_at")).select(
        col("period").alias("month"), col("revenue").alias("by_item_time")
    )
    line_items = items.select("order_id", "product_id", "sale_price").dropna(
        subset="order_id"
    )
    detector = HotKeyDetector(line_items, "order_id")
    num_tasks = task_count(items, orders)
    matched_items = partition_unless_hot(
        with_product(line_items, products), "order_id", detector, num_tasks
    )
    order_value = col("order_value")
    by_order = (
        order_totals(matched_items)
        .join(order_months(orders, num_tasks), "order_id")
        .select(
            "month",
            order_value.alias("by_order_time"),
            (order_value * col("order_rows")).alias("with_repeats"),
            (order_value * col("stated_items")).alias("weighted"),
        )
    )
    combined = by_item.unionByName(by_order, allowMissingColumns=True)
    return (
        combined.groupBy("month")
        .agg(*[sum_or_zero(name).alias(name) for name in combined.columns[1:]])
        .withColumn("month", format_month("month"))
    )


# A check is a pair of aggregate expressions: (failing row count, total row count).
_Check = tuple[Column, Column]


def _key_counts(**key_dfs: DataFrame) -> DataFrame:
    """Count rows per ``key``, including null, in each of the named single-column DataFrames."""
    tagged_dfs = [
        df.toDF("key").withColumn("table", lit(name)) for name, df in key_dfs.items()
    ]
    counts = [count_if(col("table") == name).alias(name) for name in key_dfs]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy("key").agg(*counts)


def _condition_check(condition: Column) -> _Check:
    return count_if(condition), count("*")


def _duplicate_key_check(table: str) -> _Check:
    return sum_or_zero(greatest(col(table) - 1, lit(0))), sum_or_zero(table)


def _unmatched_key_check(table: str, other_table: str) -> _Check:
    is_unmatched = col("key").isNull() | (col(other_table) == 0)
    return sum_or_zero(when(is_unmatched, col(table))), sum_or_zero(table)


def _run_checks(df: DataFrame, **checks: _Check) -> DataFrame:
    """Evaluate the checks in a single pass and return one row per check."""
    results = [
        struct(
            lit(name).alias("check_name"),
            failing.alias("failing_rows"),
            total.alias("total_rows"),
        )
        for name, (failing, total) in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
