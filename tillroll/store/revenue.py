"""Store revenue reports by product line, period, deal size and country.

Every report accepts either the raw export or the clean table. Line amounts are rounded to cents and
summed exactly, so equal revenues tie. Descending rankings sort null revenue first, to surface
groups that have no parseable amounts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc_nulls_first,
    grouping,
    lit,
    when,
)

from tillroll.functions.money import ratio, to_money
from tillroll.functions.parsing import parse_money
from tillroll.functions.periods import format_month, month_number
from tillroll.operators.ranking import with_dense_rank
from tillroll.store.cleaning import add_date_parts, is_string_column, typed

_DIMENSION_CODES = {"productline": "p", "year_id": "y", "dealsize": "d"}


def line_amount(lines: DataFrame) -> Column:
    """Return ``sales`` as a decimal rounded to cents."""
    return (parse_money if is_string_column(lines, "sales") else to_money)(col("sales"))


def revenue_by_line_year_dealsize(lines: DataFrame) -> DataFrame:
    """Aggregate revenue by product line, year and deal size."""
    return _revenue_by(lines, *_DIMENSION_CODES).drop("line_count")


def revenue_subtotals(lines: DataFrame) -> DataFrame:
    """Build a drill-down cube of line counts and revenue by product line, year and deal size.

    ``grain`` encodes the grouping set, from ``pyd`` to ``---`` for the grand total, which
    distinguishes a rolled-up dimension from an actual null value.
    """
    grain_codes = [
        when(grouping(column) == 0, code).otherwise("-")
        for column, code in _DIMENSION_CODES.items()
    ]
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    return (
        _revenue_by(lines, *_DIMENSION_CODES)
        .cube(*_DIMENSION_CODES)
        .agg(
            concat(*grain_codes).alias("grain"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
        .select("grain", *_DIMENSION_CODES, "line_count", "revenue")
    )


def month_rank_per_year(lines: DataFrame, top: int | None = None) -> DataFrame:
    """Rank the months of each year by descending revenue, as column ``r``."""
    totals = _revenue_by(lines, "year_id", "month_id")
    return _rank_by_revenue(totals, ["year_id"], top).orderBy(
        asc_nulls_last("year_id"), "r", "month_id"
    )


def productline_rank_in_month(
    lines: DataFrame, month: int = 11, top: int | None = None
) -> DataFrame:
    """Rank product lines by revenue in one calendar month across all years, as column ``r``."""
    month_filter = col("month_id") == month
    if "month_id" not in lines.columns:
        # Reference an aggregate to block predicate pushdown, which would parse every date twice.
        month_filter = month_filter | (col("line_count") == 0)
    totals = _revenue_by(lines, "month_id", "productline").filter(month_filter)
    return _rank_by_revenue(totals, ["month_id"], top)


def best_productline_in_country(lines: DataFrame, country: str = "UK") -> DataFrame:
    """Return the top product line by revenue for each year in the given country, including ties."""
    totals = _revenue_by(lines, "year_id", "productline", "country")
    return _rank_by_revenue(
        totals.filter(col("country") == country), ["year_id"], top=1
    )


def best_productline_per_country(lines: DataFrame) -> DataFrame:
    """Return the top product line per country and year, with its revenue ``share``.

    Rows without a valid date or amount are ignored. All ties are returned.
    """
    country_year_window = Window.partitionBy("country", "year_id")
    return (
        _revenue_by(lines, "country", "year_id", "productline")
        .dropna(subset=["year_id", "revenue"])
        .withColumns(
            {
                "share": ratio(
                    col("revenue"), F.sum("revenue").over(country_year_window)
                ),
                "leads": col("revenue") == F.max("revenue").over(country_year_window),
            }
        )
        .filter("leads")
        .drop("leads", "line_count")
    )


def all_sources_monthly_revenue(
    items: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute monthly revenue and its share for the web shop, the store and the customer ledger.

    Rows without a valid date or amount are ignored.
    """

    def sum_by_month(
        source: str, df: DataFrame, event_time: Column, amount: Column
    ) -> DataFrame:
        return (
            df.select(month_number(event_time).alias("month"), amount.alias("amount"))
            .groupBy("month", lit(source).alias("source"))
            .agg(count("amount").alias("line_count"), F.sum("amount").alias("revenue"))
        )

    source_totals = [
        sum_by_month("web", items, col("created_at"), col("sale_price")),
        sum_by_month("store", lines, typed(lines, "orderdate"), line_amount(lines)),
        sum_by_month("ledger", ledger, col("order_date"), to_money(col("sales"))),
    ]
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return (
        reduce(DataFrame.unionByName, source_totals)
        .dropna(subset=["month", "revenue"])
        .withColumn("share", ratio(col("revenue"), month_total))
        .withColumn("month", format_month("month"))
    )


def _revenue_by(lines: DataFrame, *keys: str) -> DataFrame:
    with_date_parts = lines if "year_id" in lines.columns else add_date_parts(lines)
    return (
        with_date_parts.select(*keys, line_amount(lines).alias("amount"))
        .groupBy(*keys)
        .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
    )


def _rank_by_revenue(
    totals: DataFrame, partition_by: list[str], top: int | None
) -> DataFrame:
    return with_dense_rank(
        totals.drop("line_count"), "r", partition_by, [desc_nulls_first("revenue")], top
    )
