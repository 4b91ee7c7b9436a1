"""Incremental updates to cohort matrix cells, with support for late-arriving first orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    sort_array,
)

from tillroll.functions.periods import format_month, month_number
from tillroll.incremental.keyed import KeyedTable
from tillroll.operators.totals import sum_by_key, negate_measures
from tillroll.shop.cohorts import TRACKED_MONTHS
from tillroll.shop.sales import purchases
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import cached

_CELL_KEY = ["cohort", "month_index"]
_USER_MONTHS = KeyedTable("user_id", "user_months")


def merge_cohort_cells(tables: SavedTables, orders: DataFrame) -> None:
    """Insert, update and delete cells for a batch of orders. Batches may arrive out of order.

    Only users in the batch are processed: their previous cells are decremented and their current
    cells incremented. A user's cohort can only move earlier, so the state is one small row per
    user, holding just the active months within the tracking window.
    """
    months = collect_set(month_number("created_at")).alias("months")
    with (
        cached(purchases(orders).groupBy("user_id").agg(months)) as incoming,
        cached(_find_changed_users(tables, incoming)) as changed_users,
    ):
        added = _aggregate_cells(changed_users, "months")
        removed = _aggregate_cells(changed_users, "known")
        cells = sum_by_key(
            _CELL_KEY, saved_cells(tables), added, negate_measures(_CELL_KEY, removed)
        )
        tables.replace(cells.filter(col("cnt") > 0))
        _USER_MONTHS.put(tables, changed_users.drop("known"))


def saved_cells(tables: SavedTables) -> DataFrame:
    """Read the stored active user count (``cnt``) per ``cohort`` and ``month_index``."""
    return tables.read(or_empty="cohort int, month_index int, cnt bigint")


def compare_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``cnt_before`` and ``cnt`` for every cell that has users in either version."""
    return (
        before.withColumnRenamed("cnt", "cnt_before")
        .join(after, _CELL_KEY, "full")
        .fillna(0, ["cnt_before", "cnt"])
        .select(
            format_month("cohort").alias("cohort_date"),
            "month_index",
            "cnt_before",
            "cnt",
        )
    )


def _find_changed_users(tables: SavedTables, incoming: DataFrame) -> DataFrame:
    """Return users whose tracked ``months`` differ from the previously stored ones (``known``)."""
    existing = _USER_MONTHS.rows_for(tables, incoming).withColumnRenamed(
        "months", "known"
    )
    merged_months = sort_array(array_union("months", coalesce("known", "months")))
    tracked_months = F.filter(
        "months", lambda month: month < col("months")[0] + TRACKED_MONTHS
    )
    return (
        incoming.join(existing, "user_id", "left")
        .withColumn("months", merged_months)
        .withColumn("months", tracked_months)
        .filter(~col("months").eqNullSafe(col("known")))
    )


def _aggregate_cells(users: DataFrame, months_col: str) -> DataFrame:
    return (
        users.select(
            col(months_col)[0].alias("cohort"), explode(months_col).alias("month")
        )
        .groupBy("cohort", (col("month") - col("cohort") + 1).alias("month_index"))
        .agg(count("*").alias("cnt"))
    )
