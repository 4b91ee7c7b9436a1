"""Incremental refresh jobs over the tables in a data directory.

Each job merges unprocessed input files into the tables in ``output_dir`` and is safe to rerun.
Without an ``output_dir``, it runs a full load into a new directory. Jobs with a ``cutoff`` merge
the new rows in two batches (those loaded before that date, then the rest) and report the changes
made by the second batch. Reruns return the same report until new data arrives.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import CUTOFF
from tillroll.functions.money import decimals_as_doubles
from tillroll.incremental import category_metrics, cohort_cells, customer_totals
from tillroll.incremental.current_orders import CURRENT_ORDERS, upsert_orders
from tillroll.incremental.loads import Batch, IncrementalRefresh
from tillroll.incremental.status_history import HISTORY, merge_status_history
from tillroll.sources.catalog import ITEMS, LEDGER, ORDERS, PRODUCTS, read_table
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import resolve_output_dir


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the order loads, batch by batch, into a table with one row per order."""
    path = resolve_output_dir(spark, output_dir)
    refresh = IncrementalRefresh(
        spark, data_dir, path, [ORDERS], batches, repeatable=True
    )
    *_, latest = refresh.run(
        lambda tables, batch: upsert_orders(tables, batch.new(ORDERS))
    )
    return CURRENT_ORDERS.read(latest)


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain each order's status history with validity intervals (SCD Type 2)."""
    path = resolve_output_dir(spark, output_dir)
    refresh = IncrementalRefresh(
        spark, data_dir, path, [ORDERS], batches, repeatable=True
    )
    *_, latest = refresh.run(
        lambda tables, batch: merge_status_history(tables, batch.new(ORDERS))
    )
    return HISTORY.read(latest)


def category_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Refresh dashboard metrics from new or late-arriving orders and items, and product changes."""
    path = resolve_output_dir(spark, output_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    merge = partial(category_metrics.refresh_category_metrics, products=products)
    before, after = IncrementalRefresh(
        spark, data_dir, path, [ITEMS, ORDERS], cutoff, [PRODUCTS]
    ).run(merge)
    return decimals_as_doubles(
        category_metrics.with_merge_outcome(before.read(), after.read())
    )


def cohort_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Update the stored cohort counts, reassigning users whose first order arrives late."""

    def merge(tables: SavedTables, batch: Batch) -> None:
        cohort_cells.merge_cohort_cells(tables, batch.new(ORDERS))

    refresh = IncrementalRefresh(
        spark, data_dir, resolve_output_dir(spark, output_dir), [ORDERS], cutoff
    )
    return cohort_cells.compare_cells(
        *map(cohort_cells.saved_cells, refresh.run(merge))
    )


def rfm_metrics_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Merge new loads into each customer's stored last order date, order count and spend."""

    def merge(tables: SavedTables, batch: Batch) -> None:
        customer_totals.merge_customer_totals(tables, batch.new(LEDGER))

    refresh = IncrementalRefresh(
        spark, data_dir, resolve_output_dir(spark, output_dir), [LEDGER], cutoff
    )
    before, after = map(customer_totals.TOTALS.read, refresh.run(merge))
    return decimals_as_doubles(customer_totals.with_outcome(before, after))
