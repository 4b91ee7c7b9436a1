"""Join the item and order streams, regardless of arrival order.

Either side may arrive months after the other, so state can never be evicted. A stream-stream join
would hold both tables in its state store and send all items of a hot order ID to one task. Instead,
previously seen rows are stored as Parquet, partitioned by week. Each batch reads only the
partitions that can contain matches and filters them to its own order IDs. The subsequent joins are
broadcast when the batch is small, and salted when a key is skewed on either side.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from tillroll.functions.periods import week_number
from tillroll.operators.joins import salted_join, lookup_join
from tillroll.sources.saved import SavedTables, distinct_values
from tillroll.sources.workspace import cached
from tillroll.streaming.job import Reader, StreamJob

# An item matches an order row if its event time is within these inclusive bounds of the order's.
MAX_TIME_BEFORE_ORDER = timedelta(hours=1)
MAX_TIME_AFTER_ORDER = timedelta(hours=72)

_SEEN_TABLE = "seen"
_MATCHES_SCHEMA = (
    "item_id bigint, order_id bigint, user_id bigint, ordered_at timestamp_ntz, "
    "item_at timestamp_ntz, sale_price decimal(18,2)"
)


def match_items_to_orders(
    job: StreamJob, orders: DataFrame, items: DataFrame
) -> Reader:
    """Join items to order rows on order ID within the time bounds, and append every match."""
    order_rows = orders.select(
        "order_id", "created_at", "user_id", lit(True).alias("is_order")
    )
    item_rows = items.select(
        "order_id",
        "created_at",
        col("id").alias("item_id"),
        "sale_price",
        lit(False).alias("is_order"),
    )
    # Union the streams so that both sides share one checkpoint and one batch ID.
    events = (
        order_rows.unionByName(item_rows, allowMissingColumns=True)
        .dropna(subset=["order_id", "created_at"])
        .withColumn("week", week_number("created_at"))
    )
    open_tables = job.merge(events, "matches", _merge_batch)
    return lambda: open_tables().read(or_empty=_MATCHES_SCHEMA)


def _merge_batch(tables: SavedTables, arrivals: DataFrame) -> None:
    """Emit each match in the batch in which the second of its two rows arrives."""
    event_time = col("created_at")
    is_order = col("is_order")
    earliest = when(is_order, event_time - MAX_TIME_BEFORE_ORDER).otherwise(
        event_time - MAX_TIME_AFTER_ORDER
    )
    latest = when(is_order, event_time + MAX_TIME_AFTER_ORDER).otherwise(
        event_time + MAX_TIME_BEFORE_ORDER
    )
    candidate_weeks = explode(sequence(week_number(earliest), week_number(latest)))
    with cached(arrivals) as batch:
        weeks = distinct_values(batch.select(candidate_weeks.alias("week")), "week")
        candidates = tables.read_partitions(
            "week", weeks, _SEEN_TABLE, or_empty=batch.schema
        )
        batch_order_ids = batch.select("order_id").distinct()
        with cached(
            lookup_join(candidates, batch_order_ids, "order_id", "left_semi")
        ) as existing:
            new_item_matches = _match_items_to_orders(
                items_from=batch, orders_from=existing.unionByName(batch)
            )
            new_order_matches = _match_items_to_orders(
                items_from=existing, orders_from=batch
            )
            tables.append(new_item_matches.unionByName(new_order_matches))
        tables.append(batch, _SEEN_TABLE, "week")


def _match_items_to_orders(items_from: DataFrame, orders_from: DataFrame) -> DataFrame:
    ordered_at = col("ordered_at")
    item_at = col("item_at")
    earliest = ordered_at - MAX_TIME_BEFORE_ORDER
    latest = ordered_at + MAX_TIME_AFTER_ORDER
    # Include the week in the join key to limit fan-out for heavily duplicated order IDs.
    orders = (
        orders_from.filter("is_order")
        .select("order_id", "user_id", col("created_at").alias("ordered_at"))
        .withColumn(
            "week", explode(sequence(week_number(earliest), week_number(latest)))
        )
    )
    items = items_from.filter(~col("is_order")).select(
        "order_id", "week", "item_id", "sale_price", col("created_at").alias("item_at")
    )
    return (
        salted_join(items, orders, ["order_id", "week"])
        .filter(item_at.between(earliest, latest))
        .select("item_id", "order_id", "user_id", "ordered_at", "item_at", "sale_price")
    )
