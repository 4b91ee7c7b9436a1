"""The clean sales table: deduplicated items joined to their latest order, buyer and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillroll.operators.joins import HotKeyDetector, lookup_join
from tillroll.shop.sales import catalogue

ACCEPTED = "accepted"


def sales_rows(
    items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per item id, with an ``outcome`` of ``accepted`` or a rejection reason.

    The first matching reason is used: ``unknown_order``, ``unknown_product``, ``undated`` or
    ``unpriced``. Rows are not rejected for an unknown user, their status or a negative price.
    """
    latest_items = _latest(
        items, "id", "order_id", "product_id", "created_at", "sale_price"
    )
    latest_orders = _latest(orders, "order_id", "status", "created_at", "user_id")
    buyers = users.select(col("id").alias("user_id"), "gender", "age")
    # Join buyers to orders first, since there are several times as many items as orders.
    enriched_orders = (
        lookup_join(
            latest_orders, buyers, "user_id", "left", HotKeyDetector(orders, "user_id")
        )
        .withColumnRenamed("created_at", "ordered_at")
        .withColumn("has_order", lit(True))
    )
    product_lookup = catalogue(products, "category", "cost").withColumn(
        "has_product", lit(True)
    )
    detector = HotKeyDetector(items, "order_id", "product_id")
    items_with_orders = lookup_join(
        latest_items, enriched_orders, "order_id", "left", detector
    )
    outcome = (
        when(col("has_order").isNull(), "unknown_order")
        .when(col("has_product").isNull(), "unknown_product")
        .when(col("ordered_at").isNull(), "undated")
        .when(col("sale_price").isNull(), "unpriced")
        .otherwise(ACCEPTED)
    )
    return lookup_join(
        items_with_orders, product_lookup, "product_id", "left", detector
    ).select(
        col("id").alias("item_id"),
        *"order_id product_id user_id status ordered_at gender age category".split(),
        "sale_price",
        "cost",
        (col("sale_price") - col("cost")).alias("profit"),
        outcome.alias("outcome"),
    )


def _latest(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest row per key by ``loaded_at``.

    Ties are broken by the greatest values of ``columns``, with nulls sorting lowest.
    """
    latest_records = df.groupBy(key).agg(
        F.max(struct("loaded_at", *columns)).alias("winner")
    )
    return latest_records.select(key, *[f"winner.{column}" for column in columns])
