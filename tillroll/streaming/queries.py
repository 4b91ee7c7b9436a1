"""Streaming jobs that read files as they arrive in the table directories under ``data_dir``.

Each job processes new files, ``files_per_batch`` at a time, and returns its result once it has
caught up. Reusing an ``output_dir`` resumes from its checkpoints. With ``every``, a trigger
interval such as ``"5 minutes"``, the job runs until it is stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import ALERTS_FROM
from tillroll.sources.catalog import (
    FILES_PER_BATCH,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STORE_LINES,
    read_table,
    stream_table,
)
from tillroll.streaming import shop_streams, store_streams
from tillroll.streaming.job import StreamJob
from tillroll.streaming.order_matching import match_items_to_orders


def stream_monthly_users_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly buyer and order counts."""
    orders = stream_table(spark, data_dir, ORDERS, files_per_batch)
    return StreamJob(spark, output_dir, every).run(
        shop_streams.keep_monthly_users_orders, orders
    )


def stream_late_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count orders per day, and copy late and undated rows to a separate table for backfill."""
    orders = stream_table(spark, data_dir, ORDERS, files_per_batch)
    return StreamJob(spark, output_dir, every).run(
        shop_streams.keep_late_order_counts, orders
    )


def stream_cohort_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the four-month cohort matrix of user counts."""
    orders = stream_table(spark, data_dir, ORDERS, files_per_batch)
    return StreamJob(spark, output_dir, every).run(
        shop_streams.keep_cohort_counts, orders
    )


def stream_daily_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily revenue per category."""
    items = stream_table(spark, data_dir, ITEMS, files_per_batch)
    products = read_table(spark, data_dir, PRODUCTS)
    job = StreamJob(spark, output_dir, every)
    return job.run(shop_streams.keep_daily_category_revenue, items, products)


def stream_item_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest items into a table, deduplicating redelivered rows."""
    items = stream_table(spark, data_dir, ITEMS, files_per_batch)
    return StreamJob(spark, output_dir, every).run(
        shop_streams.land_distinct_items, items
    )


def stream_order_item_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join each item to its order, regardless of which arrives first."""
    orders = stream_table(spark, data_dir, ORDERS, files_per_batch)
    items = stream_table(spark, data_dir, ITEMS, files_per_batch)
    return StreamJob(spark, output_dir, every).run(match_items_to_orders, orders, items)


def stream_store_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Cast incoming store lines and route each to the output table or to quarantine."""
    raw = stream_table(spark, data_dir, STORE_LINES, files_per_batch)
    return StreamJob(spark, output_dir, every).run(
        store_streams.ingest_store_lines, raw
    )


def stream_quantity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    since: date = ALERTS_FROM,
) -> DataFrame:
    """Flag incoming store lines whose quantity is an outlier for their product line."""
    raw = stream_table(spark, data_dir, STORE_LINES, files_per_batch)
    history = read_table(spark, data_dir, STORE_LINES)
    job = StreamJob(spark, output_dir, every)
    return job.run(store_streams.alert_on_quantities, raw, history, since)
