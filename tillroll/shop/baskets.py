"""Market basket analysis. A basket is the set of products or categories in one order."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
)

from tillroll.functions.money import ratio
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.joins import HotKeyDetector, lookup_join
from tillroll.shop.sales import with_product
from tillroll.sources.workspace import checkpoint, checkpoint_with_stats


def product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` orders, with confidence and lift.

    ``confidence_ab`` is the fraction of baskets with product a that also contain b. ``lift`` is the
    ratio of their observed co-occurrence to that expected if they sold independently.
    """
    basket_items = checkpoint(
        items.select(col("order_id").alias("basket"), col("product_id").alias("item"))
        .filter(col("basket").isNotNull() & col("item").isNotNull())
        .distinct()
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    item_counts = checkpoint_with_stats(basket_items.groupBy("item").count())
    # Prune infrequent products: a pair cannot be more frequent than either of its products.
    frequent_items = item_counts.filter(col("count") >= min_baskets)
    candidates = checkpoint(
        lookup_join(basket_items, frequent_items, "item", "left_semi")
    )
    pairs = checkpoint(frequent_pairs(candidates, min_baskets))
    detector = HotKeyDetector(pairs, "item_a", "item_b")
    with_a = lookup_join(
        pairs, frequent_items.toDF("item_a", "with_a"), "item_a", probe=detector
    )
    with_both = lookup_join(
        with_a, frequent_items.toDF("item_b", "with_b"), "item_b", probe=detector
    )
    confidence_ab = col("baskets") / col("with_a")
    return with_both.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets",
        confidence_ab.alias("confidence_ab"),
        (col("baskets") / col("with_b")).alias("confidence_ba"),
        (confidence_ab * total_baskets / col("with_b")).alias("lift"),
    )


def frequent_category_sets(
    items: DataFrame, products: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return category sets of any size that occur in at least ``min_support`` of the baskets.

    FP-growth compresses the baskets into prefix trees within each task and extends only frequent
    itemsets, which avoids enumerating every subset of a basket.
    """
    line_items = items.select("order_id", "product_id").filter(
        col("order_id").isNotNull()
    )
    # Categories are deduplicated per basket, regardless of how many items the order has.
    baskets = checkpoint(
        with_product(
            line_items, products.filter(col("category").isNotNull()), "category"
        )
        .groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .select("items")
    )
    total_baskets = baskets.count()
    min_baskets = max(ceil(Fraction(str(min_support)) * total_baskets), 1)
    # FP-growth computes ceil(support * total) in floating point; subtract 0.5 to avoid overshooting.
    fp_growth = FPGrowth(minSupport=(min_baskets - 0.5) / max(total_baskets, 1))
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        ratio(col("freq"), lit(total_baskets)).alias("support"),
    )
