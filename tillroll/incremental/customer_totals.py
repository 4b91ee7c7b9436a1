"""Last order date, order count and spend per customer, used as inputs to RFM scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.customers.metrics import get_sale_lines
from tillroll.incremental.keyed import KeyedTable
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import cached

TOTALS = KeyedTable("customer_id")

_ORDER_KEY = ["customer_id", "order_id"]
_COUNTED_ORDERS = KeyedTable("order_id", "counted_orders")


def merge_customer_totals(tables: SavedTables, lines: DataFrame) -> None:
    """Upsert customer totals from a batch of ledger lines.

    An order's lines may span several batches, so a separate append-only table tracks the orders
    already counted to avoid double counting.
    """
    orders = (
        get_sale_lines(lines)
        .groupBy(*_ORDER_KEY)
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.sum("sales").alias("m"),
            count("*").alias("lines"),
        )
    )
    with cached(orders) as batch, cached(
        _find_uncounted_orders(tables, batch.select(*_ORDER_KEY))
    ) as new_orders:
        deltas = batch.withColumn("f", lit(0)).unionByName(
            new_orders.withColumn("f", lit(1)), allowMissingColumns=True
        )
        deltas = deltas.drop("order_id")
        TOTALS.put(
            tables,
            _aggregate_totals(TOTALS.rows_for(tables, deltas).unionByName(deltas)),
        )
        _COUNTED_ORDERS.add(tables, new_orders)


def with_outcome(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each customer as ``inserted``, ``updated`` or ``unchanged``.

    Any new line marks an existing customer as updated, even if no metric changes.
    """
    previous = before.select("customer_id", col("lines").alias("lines_before"))
    outcome = (
        when(col("lines_before").isNull(), "inserted")
        .when(col("lines") > col("lines_before"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(previous, "customer_id", "left")
    return joined.select(
        "customer_id", "last_order_date", "f", "m", outcome.alias("outcome")
    )


def _find_uncounted_orders(tables: SavedTables, orders: DataFrame) -> DataFrame:
    orders = orders.dropna()
    return orders.join(
        _COUNTED_ORDERS.rows_for(tables, orders), _ORDER_KEY, "left_anti"
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"),
        *[F.sum(name).alias(name) for name in ("f", "m", "lines")],
    )
