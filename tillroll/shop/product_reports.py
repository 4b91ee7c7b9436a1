"""Product profit rankings and ABC classification by revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions.money import ratio
from tillroll.functions.periods import format_month, month_number
from tillroll.operators.ordering import running_totals
from tillroll.operators.partitions import task_count
from tillroll.operators.ranking import with_dense_rank
from tillroll.shop.sales import catalogue, product_sales
from tillroll.sources.workspace import checkpoint


def monthly_product_profit_rank(
    items: DataFrame, products: DataFrame, top_n: int = 5, descending: bool = False
) -> DataFrame:
    """Return the products in the first ``top_n`` profit ranks per item month, including ties.

    The default ascending order finds the least profitable products, with null profits first.
    ``descending`` finds the most profitable, with null profits last. An item incurs its product's
    cost even if its sale price is null.
    """
    month = month_number("created_at")
    monthly_sales = product_sales(
        items, products, month, "name", "cost", tasks=task_count(items)
    )
    cost = col("cost") * col("units")
    profits = monthly_sales.select(
        col("period").alias("month_year"),
        "product_id",
        col("name").alias("product_name"),
        col("revenue").alias("sales"),
        cost.alias("cost"),
        (col("revenue") - cost).alias("profit"),
    )
    # High-precision decimals are slow to sort, so sort as double and use the decimal to break ties.
    direction = desc_nulls_last if descending else asc_nulls_first
    sort_keys = [direction(col("profit").cast("double")), direction("profit")]
    # Prune locally: a row in its month's overall top N must also be in its partition's top N.
    by_task = profits.withColumn("task", spark_partition_id())
    candidates = checkpoint(
        with_dense_rank(by_task, "rank", ["month_year", "task"], sort_keys, top_n)
    )
    # Rank distinct profits rather than products, since any number of products may tie. This leaves
    # at most ``top_n`` rows per month. The struct makes the join key null-safe.
    join_key = struct("month_year", "profit")
    distinct_profits = candidates.select("month_year", "profit").distinct()
    ranks = with_dense_rank(
        distinct_profits, "rank_per_month", ["month_year"], sort_keys, top_n
    )
    return (
        candidates.select(*profits.columns, join_key.alias("level"))
        .join(
            broadcast(ranks.select(join_key.alias("level"), "rank_per_month")), "level"
        )
        .drop("level")
        .withColumn("month_year", format_month("month_year"))
        .orderBy("month_year", "rank_per_month", "product_id")
    )


def product_abc_classes(
    items: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive revenue and classify them by cumulative revenue share.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of
    revenue, in B if less than ``b_percent``, and otherwise in C. Ties are broken by lowest id.
    """
    product_revenue = (
        items.groupBy("product_id")
        .agg(F.sum("sale_price").alias("revenue"))
        .filter(col("revenue") > 0)
        .join(catalogue(products), "product_id")
        .withColumn("products", lit(1))
    )
    ranked = running_totals(
        product_revenue, [desc("revenue"), "product_id"], ["products", "revenue"]
    )
    preceding_revenue = col("revenue_before")
    total_revenue = col("revenue_total")
    return ranked.select(
        "product_id",
        "revenue",
        (col("products_before") + 1).alias("revenue_rank"),
        ratio(preceding_revenue + col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        when(100 * preceding_revenue < a_percent * total_revenue, "A")
        .when(100 * preceding_revenue < b_percent * total_revenue, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
