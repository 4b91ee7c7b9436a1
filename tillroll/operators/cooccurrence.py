"""Exact item co-occurrence counts that avoid self-joining the largest baskets.

Generating a basket's item pairs is quadratic in its size, and one basket, such as that of a
placeholder order number, can contain most of the catalogue. Prefix filtering (Chaudhuri, Ganti and
Kaushik, ICDE 2006) avoids this cost without losing pairs. If two items share ``t`` baskets, the
smallest of these is not among either item's ``t - 1`` largest baskets. Each item's ``t - 1``
largest baskets can therefore be deferred, and every frequent pair still co-occurs in another one.
The deferred baskets are then counted with lookup joins, for the candidate pairs only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillroll.operators.joins import lookup_join
from tillroll.operators.totals import sum_by_key
from tillroll.sources.workspace import checkpoint, checkpoint_with_stats

_PAIR_KEY = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 128
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose shared ``baskets`` count is at least ``min_baskets``.

    ``basket_items`` holds distinct, non-null ``(basket, item)`` rows and is read several times, so
    it should be checkpointed. ``block_size`` is the approximate maximum number of items per join
    key. It affects performance only: baskets up to that size are self-joined directly.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = checkpoint_with_stats(basket_sizes.filter(col("size") > block_size))
    if large_baskets.isEmpty():
        pairs = _count_cooccurrences(basket_items, basket_items, ["basket"])
    else:
        items_with_size = checkpoint(
            lookup_join(basket_items, large_baskets, "basket", "left")
        )
        pairs = _count_pairs_with_large_baskets(
            items_with_size, min_baskets, block_size
        )
    return pairs.filter(col("baskets") >= min_baskets)


def _count_cooccurrences(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        left.select(*join_keys, col("item").alias("item_a"))
        .join(right.select(*join_keys, col("item").alias("item_b")), join_keys)
        .filter(col("item_a") < col("item_b"))
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("baskets"))
    )


def _count_pairs_with_large_baskets(
    items_with_size: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs using prefix filtering. ``size`` is non-null only for items in large baskets."""
    small_basket_items = items_with_size.filter(col("size").isNull())
    large_basket_items = items_with_size.filter(col("size").isNotNull())
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = checkpoint_with_stats(
        large_basket_items.withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_baskets)
        .select("basket", "item")
    )
    remaining = large_basket_items.join(
        deferred, ["basket", "item"], "left_anti"
    ).select("basket", "item")
    candidate_pairs = checkpoint(
        sum_by_key(
            _PAIR_KEY,
            _count_cooccurrences(small_basket_items, small_basket_items, ["basket"]),
            _count_cooccurrences_in_blocks(checkpoint(remaining), block_size),
        )
    )
    return sum_by_key(
        _PAIR_KEY,
        candidate_pairs,
        _count_deferred_cooccurrences(
            candidate_pairs.select(*_PAIR_KEY), deferred, large_basket_items
        ),
    )


def _count_cooccurrences_in_blocks(
    basket_items: DataFrame, block_size: int
) -> DataFrame:
    """Count pairs by hashing each basket's items into blocks, with one join key per block pair."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    replicated = lookup_join(basket_items, block_counts, "basket").select(
        "basket",
        "item",
        pmod(xxhash64("item"), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    return _count_cooccurrences(
        replicated.withColumnsRenamed({"own": "block_a", "other": "block_b"}),
        replicated.withColumnsRenamed({"own": "block_b", "other": "block_a"}),
        ["basket", "block_a", "block_b"],
    )


def _count_deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Count each pair's shared baskets that were deferred for one or both items."""

    def find_shared_baskets(deferred_col: str, other_col: str) -> DataFrame:
        deferred_baskets = lookup_join(
            pairs, deferred.withColumnRenamed("item", deferred_col), deferred_col
        )
        other_items = basket_items.select("basket", col("item").alias(other_col))
        return deferred_baskets.join(other_items, ["basket", other_col], "left_semi")

    shared_baskets = find_shared_baskets("item_a", "item_b").unionByName(
        find_shared_baskets("item_b", "item_a")
    )
    return shared_baskets.groupBy(*_PAIR_KEY).agg(
        count_distinct("basket").alias("baskets")
    )
