"""Deduplicated table with one row per order, so that re-sent orders do not inflate reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillroll.incremental.keyed import KeyedTable
from tillroll.sources.catalog import ORDERS, SCHEMAS
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import cached

# Deduplication keeps the row per order that sorts highest by these columns. Nulls sort lowest.
_PRECEDENCE_COLUMNS = ("loaded_at", "status", "created_at", "user_id", "num_of_item")

# The latest record for each order, with the order's first load timestamp.
CURRENT_ORDERS = KeyedTable("order_id")


def upsert_orders(tables: SavedTables, batch: DataFrame) -> None:
    """Upsert a batch of orders by ``order_id``. Batches may arrive out of order."""
    with cached(
        _get_latest_orders(batch.withColumn("first_loaded_at", col("loaded_at")))
    ) as incoming:
        existing = CURRENT_ORDERS.rows_for(tables, incoming)
        CURRENT_ORDERS.put(tables, _get_latest_orders(existing.unionByName(incoming)))


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_id")
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select("order_id", "winner.*", "first_loaded_at")
        .select(*SCHEMAS[ORDERS], "first_loaded_at")
    )
