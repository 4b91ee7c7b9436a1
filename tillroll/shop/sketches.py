"""Approximate metrics from fixed-size sketches, for when exact aggregation is too expensive.

Each scan task emits one sketch per period, and a large table has hundreds of thousands of tasks but
few periods. Sketches are therefore merged in two stages: within task buckets, then across buckets.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    regexp_replace,
    spark_partition_id,
    when,
    year,
)

from tillroll.functions.periods import format_month, month_number
from tillroll.operators.distribution import QUANTILE_ACCURACY, QUARTILES, with_fences
from tillroll.shop.sales import order_values

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

_NUM_BUCKETS = 256


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of user and order ids for each month."""
    return (
        _with_bucket(orders.filter(col("created_at").isNotNull()))
        .groupBy(month_number("created_at").alias("month"), "lane")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
            hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
        )
        .groupBy(format_month("month").alias("month"))
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("users").alias("users"),
            hll_union_agg("orders").alias("orders"),
        )
    )


def roll_up_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and orders per month, per year and overall from monthly sketches.

    Distinct counts are not additive across months, but their sketches can be merged.
    """
    grain = when(col("month").isNotNull(), "month").when(
        col("year").isNotNull(), "year"
    )
    return (
        sketches.withColumn("year", regexp_replace("month", "-[0-9]{2}$", ""))
        .rollup("year", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
        .select(
            grain.otherwise("all").alias("grain"),
            coalesce("month", "year", lit("all")).alias("period"),
            "row_count",
            "approx_users",
            "approx_orders",
        )
    )


def approx_order_value_fences(
    items: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row with the approximate quartiles, p99 and outlier fences of order values."""
    quantiles = {**QUARTILES, "p99": 0.99}
    value = col("order_value").cast("double")
    summary = order_values(items).agg(
        count("*").alias("order_count"),
        percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    quantile_columns = [
        col("values")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return with_fences(
        summary.select("order_count", *quantile_columns), iqr_multiplier
    ).drop("iqr")


def approx_best_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products with at least ``min_share`` of a year's units, with approximate unit counts.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of total units,
    regardless of catalogue size. The sketch is sized to keep the error below 25% of ``min_share``,
    and products down to 75% of ``min_share`` are included to avoid false negatives.
    """
    num_counters = lit(ceil(4 * 3.5 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("product_id"), num_counters)
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_share))
    )
    return (
        _with_bucket(
            items.filter(col("product_id").isNotNull() & col("created_at").isNotNull())
        )
        .groupBy(year("created_at").alias("year_id"), "lane")
        .agg(sketch.alias("sketch"), count("*").alias("units"))
        .groupBy("year_id")
        .agg(merged.alias("sketch"), F.sum("units").alias("year_items"))
        .select(
            "year_id", inline(top_k).alias("product_id", "approx_units"), "year_items"
        )
        .filter(col("approx_units") >= 0.75 * min_share * col("year_items"))
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _NUM_BUCKETS)
