"""Streaming jobs on the shop's orders and items.

Each function starts its queries in a :class:`StreamJob` and returns a function that reads the
current result.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, to_date, when

from tillroll.functions.money import decimals_as_doubles
from tillroll.functions.periods import format_month, month_number, week_number
from tillroll.incremental.cohort_cells import merge_cohort_cells, saved_cells
from tillroll.operators.totals import sum_by_key
from tillroll.shop.cohorts import TRACKED_MONTHS, cohort_matrix
from tillroll.shop.sales import category_sales
from tillroll.sources.saved import MAIN_TABLE, SavedTables
from tillroll.sources.workspace import cached
from tillroll.streaming.distinct import get_new_rows
from tillroll.streaming.job import Reader, StreamJob

_MONTHLY_COUNTS_SCHEMA = "month_year string, total_user bigint, total_order bigint"
_DAILY_ORDERS_SCHEMA = (
    "order_day date, on_time_orders bigint, late_orders bigint, late_rows bigint"
)
_DAILY_REVENUE_SCHEMA = (
    "sale_day date, category string, item_count bigint, revenue decimal(38,2)"
)


def keep_monthly_users_orders(job: StreamJob, orders: DataFrame) -> Reader:
    """Maintain exact distinct counts of buyers and orders per month.

    Structured Streaming does not support exact distinct aggregations, so each ID is stored per
    month and counted when it is first seen.
    """

    def merge_batch(tables: SavedTables, batch: DataFrame) -> None:
        with _deduplicate_across_batches(
            tables, "counted_ids", batch, "month"
        ) as new_ids:
            increments = new_ids.groupBy(format_month("month")).agg(
                _count_kind("user_id"), _count_kind("order_id")
            )
            _apply_increments(
                tables, _MONTHLY_COUNTS_SCHEMA, ["month_year"], increments
            )

    ids = orders.select(
        month_number("created_at").alias("month"), "user_id", "order_id"
    ).unpivot("month", ["user_id", "order_id"], "kind", "id")
    open_tables = job.merge(
        ids.dropna(subset="id"), "monthly_users_orders", merge_batch
    )
    return lambda: open_tables().read(or_empty=_MONTHLY_COUNTS_SCHEMA)


def keep_late_order_counts(
    job: StreamJob, orders: DataFrame, grace_hours: int = 72
) -> Reader:
    """Maintain daily on-time and late order counts; copy late and undated rows to ``set_aside``.

    A row is late if it was loaded more than ``grace_hours`` after it was created, regardless of
    processing time. An order is on time if any of its rows for that day is on time.
    """
    is_late = col("loaded_at") > col("created_at") + timedelta(hours=grace_hours)
    reason = when(col("created_at").isNull(), "undated").when(is_late, "late")
    job.append(orders.withColumn("reason", reason).dropna(subset="reason"), "set_aside")

    def merge_batch(tables: SavedTables, batch: DataFrame) -> None:
        kinds = when(col("is_late"), lit(["order"])).otherwise(
            lit(["order", "on time"])
        )
        month = month_number("order_day").alias("month")
        dedup_keys = batch.select(
            month, "order_day", "order_id", explode(kinds).alias("kind")
        )
        late_rows = batch.filter("is_late").select(
            "order_day", lit("late row").alias("kind")
        )
        metrics = (
            _count_kind("on time"),
            _count_kind("order") - _count_kind("on time"),
            _count_kind("late row"),
        )
        with _deduplicate_across_batches(
            tables, "counted_orders", dedup_keys, "month"
        ) as new_keys:
            rows_to_count = new_keys.select("order_day", "kind").union(late_rows)
            increments = rows_to_count.groupBy("order_day").agg(*metrics)
            _apply_increments(tables, _DAILY_ORDERS_SCHEMA, ["order_day"], increments)

    dated_orders = orders.dropna(subset="created_at").select(
        to_date("created_at").alias("order_day"), "order_id", is_late.alias("is_late")
    )
    open_tables = job.merge(dated_orders, "daily_orders", merge_batch)
    return lambda: open_tables().read(or_empty=_DAILY_ORDERS_SCHEMA)


def keep_daily_category_revenue(
    job: StreamJob, items: DataFrame, products: DataFrame
) -> Reader:
    """Maintain item counts and revenue per day and category.

    Each batch is pre-aggregated by product before the join with ``products``, so a best seller
    cannot skew the join. The batch totals are then added to the stored totals.
    """

    def merge_batch(tables: SavedTables, batch: DataFrame) -> None:
        increments = category_sales(batch, products, to_date("created_at"))
        _apply_increments(
            tables, _DAILY_REVENUE_SCHEMA, ["sale_day", "category"], increments
        )

    dated_items = items.select("product_id", "created_at", "sale_price").dropna(
        subset="created_at"
    )
    open_tables = job.merge(dated_items, "daily_category_revenue", merge_batch)
    return lambda: decimals_as_doubles(
        open_tables().read(or_empty=_DAILY_REVENUE_SCHEMA)
    )


def keep_cohort_counts(job: StreamJob, orders: DataFrame) -> Reader:
    """Maintain the cohort matrix of user counts, reassigning users when earlier orders arrive."""
    open_tables = job.merge(
        orders.select("user_id", "created_at"), "cohorts", merge_cohort_cells
    )
    return lambda: cohort_matrix(saved_cells(open_tables()), TRACKED_MONTHS)


def land_distinct_items(job: StreamJob, items: DataFrame) -> Reader:
    """Append each item once, no matter how late a duplicate arrives.

    Rows are duplicates if they match on all columns except the load metadata.
    """

    def append_new_items(tables: SavedTables, incoming: DataFrame) -> None:
        with cached(
            incoming.distinct().withColumn("week", week_number("created_at"))
        ) as batch:
            tables.append(
                get_new_rows(tables, MAIN_TABLE, batch, "week"), partition_by="week"
            )

    item_rows = items.select("id", "order_id", "product_id", "created_at", "sale_price")
    open_tables = job.merge(item_rows, "items", append_new_items)
    return lambda: open_tables().read(or_empty=item_rows.schema).drop("week")


@contextmanager
def _deduplicate_across_batches(
    tables: SavedTables, name: str, rows: DataFrame, period: str
) -> Iterator[DataFrame]:
    """Append the distinct rows that are not yet in the table, and yield them."""
    with cached(rows.distinct()) as batch, cached(
        get_new_rows(tables, name, batch, period)
    ) as new_rows:
        tables.append(new_rows, name, period)
        yield new_rows


def _apply_increments(
    tables: SavedTables, schema: str, keys: list[str], increments: DataFrame
) -> None:
    existing = tables.read(or_empty=schema)
    tables.replace(sum_by_key(keys, existing, increments.toDF(*existing.columns)))


def _count_kind(kind: str) -> Column:
    return count_if(col("kind") == kind)
