"""Dashboard revenue, order count and cost per month and category, partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillroll.functions.periods import format_month, month_number
from tillroll.incremental.loads import Batch
from tillroll.operators.joins import lookup_join
from tillroll.operators.totals import sum_by_key, negate_measures
from tillroll.shop.sales import monthly_category_totals
from tillroll.sources.catalog import ITEMS, ORDERS
from tillroll.sources.saved import SavedTables, distinct_values
from tillroll.sources.workspace import cached

_KEY_COLUMNS = ("month", "product_category")
_METRIC_COLUMNS = ("tpv", "tpo", "total_cost")

# Snapshot of the products used to compute the stored metrics.
_CATALOGUE = "catalogue"


def refresh_category_metrics(
    tables: SavedTables, batch: Batch, products: DataFrame
) -> None:
    """Merge a batch of items and orders, overwriting only the affected month partitions.

    Months with orders for products added, updated or deleted since the last batch are recomputed.
    """
    products = products.select("id", "category", "cost")
    if _CATALOGUE not in tables:
        tables.replace(products, _CATALOGUE)
        initial_metrics = _compute_metrics(
            batch.new(ITEMS), products, batch.new(ORDERS)
        )
        tables.replace(initial_metrics.hint("rebalance", "month"), partition_by="month")
        return
    product_snapshot = tables.read(_CATALOGUE)
    _merge_new_rows(tables, batch, product_snapshot)
    row_counts = (
        product_snapshot.unionByName(products).groupBy(*products.columns).count()
    )
    changed_products = row_counts.filter(col("count") == 1).select(
        col("id").alias("product_id")
    )
    if not changed_products.isEmpty():
        _recompute_affected_months(changed_products, tables, batch, products)
        tables.replace(products, _CATALOGUE)


def with_merge_outcome(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    previous = before.select(
        struct(*_KEY_COLUMNS).alias("key"), struct(*_METRIC_COLUMNS).alias("figures")
    )
    # Comparing structs gives null-safe equality for both the join key and the metrics.
    outcome = (
        when(col("key").isNull(), "inserted")
        .when(col("figures") == struct(*_METRIC_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, struct(*_KEY_COLUMNS) == col("key"), "left")
    return joined.select(*_KEY_COLUMNS, *_METRIC_COLUMNS, outcome.alias("outcome"))


def _merge_new_rows(tables: SavedTables, batch: Batch, products: DataFrame) -> None:
    """Apply metric deltas for orders that have a new order row or item row.

    All metrics are additive over orders, so only these orders matter. Their metrics are computed
    with and without the new rows, and the difference is added to the table. This also handles
    items that arrive long before or after their order.
    """

    def get_order_rows(order_ids: DataFrame, source: str, *columns: str) -> DataFrame:
        existing = batch.earlier(source).select(
            "order_id", *columns, lit(False).alias("is_new")
        )
        incoming = batch.new(source).select(
            "order_id", *columns, lit(True).alias("is_new")
        )
        return lookup_join(existing, order_ids, "order_id", "left_semi").unionByName(
            incoming
        )

    incoming_ids = (
        batch.new(ITEMS).select("order_id").union(batch.new(ORDERS).select("order_id"))
    )
    with (
        cached(incoming_ids.distinct()) as changed_ids,
        cached(get_order_rows(changed_ids, ITEMS, "product_id", "sale_price")) as items,
        cached(
            get_order_rows(changed_ids, ORDERS, "created_at", "num_of_item")
        ) as orders,
    ):
        before = _compute_metrics(
            items.filter("NOT is_new"), products, orders.filter("NOT is_new")
        )
        deltas = sum_by_key(
            _KEY_COLUMNS,
            _compute_metrics(items, products, orders),
            negate_measures(_KEY_COLUMNS, before),
        )
        with cached(deltas) as deltas:
            months = distinct_values(deltas, "month")
            stored_metrics = tables.read_partitions("month", months)
            tables.replace_partitions(
                sum_by_key(_KEY_COLUMNS, stored_metrics, deltas), "month", months
            )


def _recompute_affected_months(
    changed_products: DataFrame, tables: SavedTables, batch: Batch, products: DataFrame
) -> None:
    """Fully recompute each month partition in which a changed product was ordered."""
    items, orders = (
        batch.earlier(source).unionByName(batch.new(source))
        for source in (ITEMS, ORDERS)
    )
    month = format_month(month_number("created_at"))
    order_ids = (
        lookup_join(items, changed_products, "product_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    order_months = lookup_join(orders, order_ids, "order_id", "left_semi").select(
        month.alias("month")
    )
    months = distinct_values(order_months, "month")
    orders_in_months = orders.filter(
        when(month.isNull(), None in months).otherwise(month.isin(months))
    )
    tables.replace_partitions(
        _compute_metrics(items, products, orders_in_months), "month", months
    )


def _compute_metrics(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    return monthly_category_totals(items, products, orders, col("stated_items")).select(
        format_month("month").alias("month"),
        col("category").alias("product_category"),
        col("revenue").alias("tpv"),
        col("orders").alias("tpo"),
        col("cost").alias("total_cost"),
    )
