"""Order status history with validity intervals (SCD Type 2).

A late-arriving load can split an interval or merge two. A separate table therefore stores each
order's status at every load, and is used to rebuild the history of the orders in each batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from tillroll.incremental.keyed import KeyedTable
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import cached

HISTORY = KeyedTable("order_id")

_LOADS = KeyedTable("order_id", "loads")


def merge_status_history(tables: SavedTables, batch: DataFrame) -> None:
    """Rebuild the status history of the orders in a batch. Batches may arrive out of order."""
    with cached(_get_status_per_load(batch)) as incoming:
        loads = _get_status_per_load(
            _LOADS.rows_for(tables, incoming).unionByName(incoming)
        )
        HISTORY.put(tables, _versions(loads))
        _LOADS.add(tables, incoming)


def _get_status_per_load(orders: DataFrame) -> DataFrame:
    """Deduplicate to one row per order and load, keeping the maximum status.

    This bounds an order's row count by the number of loads, however often it was re-sent.
    """
    return orders.groupBy("order_id", "loaded_at").agg(F.max("status").alias("status"))


def _versions(loads: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_id").orderBy("loaded_at")
    # Wrap in a struct so that null statuses compare equal but differ from a missing previous row.
    status = struct("status")
    is_new_version = ~status.eqNullSafe(lag(status).over(order_window))
    valid_to = lead("loaded_at").over(order_window)
    return (
        loads.withColumn("opens", is_new_version)
        .filter("opens")
        .select(
            "order_id",
            row_number().over(order_window).alias("version_no"),
            "status",
            col("loaded_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
